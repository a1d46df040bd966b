"""Search and grouping of documents by their TF-IDF vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.operators.features import vector_indices, vector_values

# Search texts that are compared with all documents in one pass.
BLOCK = 512


def _best_matches(batches: Iterator[pa.RecordBatch], texts: list[tuple], top: int) -> Iterator[pa.RecordBatch]:
    """The ``top`` documents of a task for each search text ``(indices, values)``."""
    buckets = np.unique(np.concatenate([i for i, _ in texts]))
    weights = np.zeros((len(buckets), len(texts)))
    for k, (indices, values) in enumerate(texts):
        weights[np.searchsorted(buckets, indices), k] = values / np.linalg.norm(values)
    best: list[list[tuple]] = [[] for _ in texts]
    for batch in batches:
        ids = batch.column(0).to_pylist()
        scores = np.zeros((len(ids), len(texts)))
        for k, (indices, values) in enumerate(zip(batch.column(1), batch.column(2))):
            indices, values = indices.values.to_numpy(), values.values.to_numpy()
            at = np.minimum(np.searchsorted(buckets, indices), len(buckets) - 1)
            on = buckets[at] == indices
            scores[k] = values[on] @ weights[at[on]] / max(np.linalg.norm(values), 1e-300)
        scores = scores.round(6)
        for k, found in enumerate(best):
            least = -found[-1][0] if len(found) == top else 1e-6
            more = np.flatnonzero(scores[:, k] >= least)
            if len(more):
                best[k] = sorted(found + [(-scores[i, k], ids[i]) for i in more.tolist()])[:top]
    rows = [(k, doc, -score) for k, found in enumerate(best) for score, doc in found]
    columns = list(zip(*rows)) or [(), (), ()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64()])],
                                     names=["text", "doc", "score"])


def most_similar(docs: DataFrame, texts: DataFrame, doc_key: str = "doc_id", text_key: str = "item_id",
                 features_col: str = "features", top: int = 10) -> DataFrame:
    """``(text_key, rank, doc_key, score)``: the ``top`` documents most similar to each search text.

    ``score`` is the cosine of the two vectors to six decimals.  Documents
    without any similarity are left out; equal scores are ranked by
    ``doc_key``, an integer.  Every block of ``BLOCK`` search texts is compared
    with all documents in one pass, in which a task keeps ``top`` documents for
    each; pairs are never written out.  Vectors without weight match nothing.
    """
    spark = docs.sparkSession
    vectors = docs.where(F.col(doc_key).isNotNull()).select(
        F.col(doc_key).cast("bigint").alias("id"), vector_indices(features_col).alias("indices"),
        vector_values(features_col).alias("values"))
    texts = texts.select(text_key, vector_indices(features_col).alias("indices"), vector_values(features_col).alias("values"))
    texts = texts.where(F.exists("values", lambda v: v != 0))
    blocks = -(-texts.count() // BLOCK)
    key_type = texts.schema[text_key].dataType.simpleString()
    found = spark.createDataFrame([], f"block int, text bigint, name {key_type}, doc bigint, score double")
    for block in range(blocks):
        held = texts.where(F.pmod(F.xxhash64(text_key, "indices"), F.lit(blocks)) == block).collect()
        if held:
            entries = [(np.array(r["indices"]), np.array(r["values"])) for r in held]
            names = spark.createDataFrame([(k, r[0]) for k, r in enumerate(held)], f"text bigint, name {key_type}")
            matches = vectors.mapInArrow(lambda b, entries=entries: _best_matches(b, entries, top),
                                         "text bigint, doc bigint, score double")
            found = found.unionByName(matches.join(names, "text").withColumn("block", F.lit(block)))
    rank = F.row_number().over(Window.partitionBy("block", "text").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.col("name").alias(text_key), "rank", F.col("doc").alias(doc_key), "score")


def clusters(docs: DataFrame, k: int = 8, features_col: str = "features", seed: int = 1) -> DataFrame:
    """``docs`` with the number of its ``cluster`` for every document, by k-means on vectors of length 1.

    Documents without weight have no direction and are left out.
    """
    weighed = docs.where(F.exists(vector_values(features_col), lambda v: v != 0))
    unit = Normalizer(inputCol=features_col, outputCol="_unit").transform(weighed)
    model = KMeans(k=k, featuresCol="_unit", predictionCol="cluster", seed=seed, maxIter=100, tol=1e-6).fit(unit)
    return model.transform(unit).drop("_unit")
