"""Models learned from feature vectors: held-out class predictions and dense coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import Normalizer, StringIndexer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.operators.features import vector_indices, vector_values


def fit_classes(docs: DataFrame, label: str, features_col: str = "features") -> tuple[NaiveBayesModel, list[str]] | None:
    """A naive Bayes model of the classes in column ``label`` and their names, or None without labelled rows."""
    labelled = docs.where(F.col(label).isNotNull())
    if labelled.isEmpty():
        return None
    indexer = StringIndexer(inputCol=label, outputCol="_class", stringOrderType="alphabetAsc").fit(labelled)
    bayes = NaiveBayes(featuresCol=features_col, labelCol="_class", predictionCol="_predicted", smoothing=0.1)
    return bayes.fit(indexer.transform(labelled)), indexer.labels


def predict_classes(docs: DataFrame, fitted: tuple[NaiveBayesModel, list[str]]) -> DataFrame:
    """``docs`` with the name of the likeliest class as ``predicted``."""
    model, names = fitted
    name = F.array(*map(F.lit, names))[F.col("_predicted").cast("int")]
    return model.transform(docs).withColumn("predicted", name).drop("_predicted", "rawPrediction", "probability")


def held_out_predictions(docs: DataFrame, label: str, features_col: str = "features", folds: int = 5) -> DataFrame:
    """``docs`` with a class ``predicted`` by a model that saw neither the row nor its equals.

    Rows with equal vectors share a fold, and each fold is predicted by a model
    of the others.  Rows without a class are predicted only.  Where all rows
    with a class are in one fold, that fold gets the table's first class name,
    which is null if there is none.
    """
    fold = F.pmod(F.xxhash64(vector_indices(features_col), vector_values(features_col)), F.lit(folds))
    dealt = docs.withColumn("_fold", fold)
    first = docs.agg(F.min(label)).first()[0]
    predicted = []
    for k in range(folds):
        fitted, own = fit_classes(dealt.where(F.col("_fold") != k), label, features_col), dealt.where(F.col("_fold") == k)
        predicted.append(predict_classes(own, fitted) if fitted else own.withColumn("predicted", F.lit(first).cast("string")))
    result = predicted[0]
    for part in predicted[1:]:
        result = result.unionByName(part)
    return result.drop("_fold")


def main_directions(docs: DataFrame, width: int, size: int = 50, features_col: str = "features") -> np.ndarray:
    """``size`` perpendicular directions, one a column, that keep the most of all vectors scaled to length 1.

    They are the first right singular vectors of the table, found by passes in
    which each task returns ``width`` numbers.  The driver holds ``width`` x
    ``size`` numbers, however many rows there are.  If the vectors span fewer
    dimensions, the rest of the directions is arbitrary.
    """
    weighed = docs.where(F.exists(vector_values(features_col), lambda v: v != 0)).select(features_col)
    found = np.zeros((width, 0))
    unit = MLUtils.convertVectorColumnsFromML(
        Normalizer(inputCol=features_col, outputCol="_unit").transform(weighed).select("_unit"), "_unit").persist()
    try:
        rows = unit.count()
        if rows:
            found = RowMatrix(unit, rows, width).computeSVD(min(size, rows, width)).V.toArray()
    finally:
        unit.unpersist()
    others = np.random.default_rng(1).normal(size=(width, size - found.shape[1]))
    return np.linalg.qr(np.hstack([found, others]))[0]


def coordinates(docs: DataFrame, directions: np.ndarray, key: str = "doc_id", features_col: str = "features") -> DataFrame:
    """``(key, coords)``: the inner products of each vector, scaled to length 1, with the directions.

    A vector without weight has only zeros.
    """
    shared = docs.sparkSession.sparkContext.broadcast(directions)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = np.zeros((batch.num_rows, shared.value.shape[1]))
            for k, (indices, values) in enumerate(zip(batch.column(1), batch.column(2))):
                values = values.values.to_numpy()
                coords[k] = values @ shared.value[indices.values.to_numpy()] / max(np.linalg.norm(values), 1e-300)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * coords.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, coords.ravel())],
                                             names=[key, "coords"])

    vectors = docs.select(key, vector_indices(features_col).alias("indices"), vector_values(features_col).alias("values"))
    return vectors.mapInArrow(project, f"`{key}` {docs.schema[key].dataType.simpleString()}, coords array<double>")
