"""From raw documents to packed training windows, in five stages.

Each stage takes what its predecessor kept and returns documents with the same
columns; the last one returns the pieces of the training windows.  Documents
without an id of their own get one in the first stage, so that no later stage
loses or repeats them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm.leaks import leaks
from paperlake.llm.near_duplicates import near_duplicates
from paperlake.llm.packing import pack
from paperlake.llm.repeated_bytes import without_repeated_bytes
from paperlake.llm.store import written
from paperlake.llm.weak_labels import classify, train
from paperlake.sources.tables import read_table


def with_ids(docs: DataFrame) -> DataFrame:
    """Give each row an id of its own: one row keeps an id that several have, and new ids are above all others."""
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    firsts = written(rows.groupBy("doc_id").agg(F.min("_row").alias("_first"), F.count("*").alias("n"))
                     .where("n > 1 or doc_id is null").select("doc_id", "_first"), "repeated_ids")
    if firsts.isEmpty():
        return docs
    most = docs.agg(F.max("doc_id")).first()[0] or 0
    own = F.col("doc_id").isNotNull() & (F.col("_first").isNull() | (F.col("_first") == F.col("_row")))
    return rows.join(firsts, "doc_id", "left").withColumn(
        "doc_id", F.when(own, F.col("doc_id")).otherwise(F.col("_row") + F.lit(most + 1))).select(*docs.columns)


def drop_unfit(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the weak-label classifier finds fit for training."""
    model = train(docs, read_table(spark, data_dir, "labels"))[0]
    return classify(with_ids(docs), model).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document may end up empty."""
    # In a struct, the other columns can't clash with those of the result.
    others = F.struct(F.lit(None).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text", "n_chars")])
    cut = without_repeated_bytes(docs.select("doc_id", "text", others.alias("others")), as_text=True, keep=["others"])
    changed = {"doc_id": F.col("doc_id"), "text": F.col("kept").alias("text"),
               "n_chars": F.length("kept").cast("long").alias("n_chars")}
    return cut.select(*[changed.get(c, F.col("others")[c].alias(c)) for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into training windows."""
    return pack(docs)


STAGES = [
    ("quality", drop_unfit),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
