"""Streams that keep IDF statistics current and weight arriving documents.

Document frequencies are kept as a *frequency table*: ``(idx, doc_freq)``
per bucket plus one row with ``idx = -1`` whose ``doc_freq`` is the number
of documents.  It is at most ``num_features + 1`` rows whatever the corpus
size, so the streaming aggregation's state and each published copy stay
small, and a model read from it can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import features as feat
from paperlake.sources.documents import read_documents
from paperlake.streaming.runner import file_stream, run_until_caught_up, table_schema
from paperlake.streaming.versions import Publisher

DOCUMENT_COUNT_IDX = -1


def frequency_rows(docs: DataFrame, text_col: str = "content",
                   num_features: int = feat.NUM_FEATURES) -> DataFrame:
    """One ``idx`` row per (document, bucket) plus one ``-1`` row per document."""
    tf = feat.hash_terms(feat.tokenize(docs.select(text_col), text_col, "__w"), "__w", "__tf", num_features)
    marks = F.concat(F.array(F.lit(DOCUMENT_COUNT_IDX)), feat.vector_indices("__tf"))
    return tf.select(F.explode(marks).alias("idx"))


def frequency_table(docs: DataFrame, text_col: str = "content",
                    num_features: int = feat.NUM_FEATURES) -> DataFrame:
    """Batch frequency table of ``docs``."""
    return (frequency_rows(docs, text_col, num_features)
            .groupBy("idx").agg(F.count(F.lit(1)).alias("doc_freq")))


def idf_from_frequencies(table: DataFrame) -> DataFrame:
    """``(idx, doc_freq, idf)`` from a frequency table."""
    n_docs = table.where(F.col("idx") == DOCUMENT_COUNT_IDX).select(F.max("doc_freq")).scalar()
    return (table.where(F.col("idx") != DOCUMENT_COUNT_IDX)
            .select(F.col("idx").cast("int"), F.col("doc_freq").cast("long"),
                    feat.idf(n_docs, "doc_freq").alias("idf")))


def stream_doc_freq(spark: SparkSession, source: str, pattern: str, root: str, dest: str,
                    checkpoint: str, max_files_per_trigger: int | None = None,
                    num_features: int = feat.NUM_FEATURES) -> None:
    """Keep the corpus frequency table current while text files arrive.

    The running counts live in the checkpointed state store; after each
    micro-batch the whole table (bounded by the width) is published as a new
    version of ``dest``, for :func:`paperlake.streaming.versions.read_published`.
    """
    stream = file_stream(spark, source, pattern, table_schema(spark, source, pattern),
                         max_files_per_trigger)
    docs = read_documents(stream, root)
    counts = frequency_rows(docs, "content", num_features).groupBy("idx").agg(
        F.count(F.lit(1)).alias("doc_freq"))

    publisher = Publisher(dest)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publisher.publish(batch)

    run_until_caught_up(counts, checkpoint, publish, output_mode="complete")


def stream_text_features(spark: SparkSession, model: DataFrame, source: str, pattern: str,
                         root: str, months_from: int, dest: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         num_features: int = feat.NUM_FEATURES) -> None:
    """Weight arriving documents with a fixed, previously fitted frequency table.

    The model's document count is one number, read once; its bucket rows
    (at most the width) are broadcast to the stream.  Rows are appended per
    micro-batch as ``(filename, idx, count, weight)``.
    """
    n_docs = model.where(F.col("idx") == DOCUMENT_COUNT_IDX).select("doc_freq").first()
    n_docs = n_docs[0] if n_docs else 0
    buckets = model.where(F.col("idx") != DOCUMENT_COUNT_IDX).select(F.col("idx").cast("int"), "doc_freq")
    stream = file_stream(spark, source, pattern, table_schema(spark, source, pattern),
                         max_files_per_trigger)
    docs = read_documents(stream.where(F.col("month").cast("int") >= months_from), root)
    counts = feat.bucket_counts(docs, "filename", "content", num_features)
    rows = feat.apply_idf(counts, buckets, F.lit(n_docs), num_features) \
        .select("filename", "idx", "count", "weight")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{dest}/rows/batch={batch_id}")

    run_until_caught_up(rows, checkpoint, append)
