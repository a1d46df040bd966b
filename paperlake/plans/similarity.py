"""Jobs on the feature vectors of the documents table: search, clusters, classes and dense coordinates."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import IDF, IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import features as feat
from paperlake.operators.learning import coordinates, fit_classes, held_out_predictions, main_directions
from paperlake.operators.similarity import clusters, most_similar
from paperlake.session import materialize, scratch_path
from paperlake.sources.tables import read_table, spread


def weighted_documents(spark: SparkSession, data_dir: str, *others: str) -> tuple[DataFrame, IDFModel]:
    """``(doc_id, *others, features)`` of all documents with a text, stored once, and the model that weighs them."""
    texts = spread(read_table(spark, data_dir, "documents").where("text is not null").select("doc_id", *others, "text"))
    docs = feat.hash_terms(feat.tokenize(texts, "text")).select("doc_id", *others, "rawFeatures")
    counted, weighed = scratch_path(spark, "document-counts"), scratch_path(spark, "document-weights")
    docs.write.parquet(counted)
    counts = spark.read.parquet(counted)
    model = IDF(inputCol="rawFeatures", outputCol="features").fit(counts)
    model.transform(counts).select("doc_id", *others, "features").write.parquet(weighed)
    return spark.read.parquet(weighed), model


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most similar to each text of the benchmark table."""
    docs, model = weighted_documents(spark, data_dir)
    texts = read_table(spark, data_dir, "benchmark").where(F.col("text").isNotNull()).select("item_id", "text")
    texts = model.transform(feat.hash_terms(feat.tokenize(texts, "text")))
    return most_similar(docs, texts)


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight groups of documents with similar content."""
    return clusters(weighted_documents(spark, data_dir)[0]).select("doc_id", "cluster")


def classify_documents(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Each document's language as predicted by a model that has not seen it, to measure accuracy and find wrong labels.

    ``dest``, or a new folder, receives the ``accuracy`` of each language and a
    ``model`` of all labelled documents, with its ``classes``, for later ones.
    """
    dest = dest or scratch_path(spark, "document-classes")
    docs = weighted_documents(spark, data_dir, "lang")[0]
    rows = materialize(spark, held_out_predictions(docs, "lang").select("doc_id", "lang", "predicted"), "predictions")
    (rows.where("lang is not null").groupBy("lang")
     .agg(F.count("*").alias("documents"), F.avg((F.col("lang") == F.col("predicted")).cast("int")).alias("accuracy"))
     .write.parquet(f"{dest}/accuracy"))
    fitted = fit_classes(docs, "lang")
    if fitted:
        fitted[0].save(f"{dest}/model")
        spark.createDataFrame(list(enumerate(fitted[1])), "class int, name string").write.parquet(f"{dest}/classes")
    return rows


def dense_features(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Fifty numbers for each document that keep as much of its TF-IDF vector as possible.

    ``dest``, or a new folder, receives the directions that they are measured
    along, a row for each bucket, so that later documents can be compared.
    """
    docs = weighted_documents(spark, data_dir)[0]
    directions = main_directions(docs, feat.NUM_FEATURES)
    buckets = pa.table({"idx": pa.array(range(len(directions)), pa.int32()), "weights": pa.array(list(directions))})
    spark.createDataFrame(buckets).write.parquet(dest or scratch_path(spark, "directions"))
    return coordinates(docs, directions)
