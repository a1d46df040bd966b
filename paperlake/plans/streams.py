"""Stream jobs over a data folder, run until every landed file is processed.

Each job starts its stream with a new checkpoint and output folder under
``spark.checkpoint.dir``, runs it with ``availableNow`` and returns the rows
it wrote.  Restarting the library functions in :mod:`paperlake.streaming`
with the same checkpoint processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.plans.config import TEXT_ROOT, setting
from paperlake.session import scratch_path
from paperlake.sources.documents import read_documents
from paperlake.sources.tables import read_table, table_path
from paperlake.streaming import events as sev
from paperlake.streaming import features as sft
from paperlake.streaming import ingest as sin
from paperlake.streaming.versions import read_published


PARTS = "*.parquet"


def _landed(data_dir: str, name: str) -> str:
    """A pattern for the table's own path: Spark streams a single file only by a pattern."""
    return f"{table_path(data_dir, name)[:-1]}[t]"


def stream_untar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe regular members of every readable archive, unpacked as a stream."""
    dest = scratch_path(spark, "stream-untar")
    sin.stream_untar(spark, _landed(data_dir, "archives"), PARTS, dest, dest + "/_checkpoint")
    return sin.read_rows(spark, dest).select("archive", "member_index", "name", "size", "md5")


def stream_pdf_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox PDFs converted to cleaned text as a stream."""
    dest = scratch_path(spark, "stream-pdf-text")
    sin.stream_pdf_text(spark, _landed(data_dir, "loose_pdfs"), PARTS, dest, dest + "/_checkpoint")
    return sin.read_rows(spark, dest).select("key", "text_key", "text", "failed")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive members and inbox PDFs converted to text in one stream."""
    dest = scratch_path(spark, "stream-ingest")
    sin.stream_ingest(spark, _landed(data_dir, "archives"), PARTS, _landed(data_dir, "loose_pdfs"), PARTS,
                      dest, dest + "/_checkpoint")
    return sin.read_rows(spark, dest).select("source", "member_index", "key", "text", "failed")


def stream_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each notification record once, despite redelivery."""
    dest = scratch_path(spark, "stream-event-keys")
    sev.stream_event_keys(spark, _landed(data_dir, "object_events"), PARTS, dest, dest + "/_checkpoint")
    return sev.read_event_keys(spark, dest)


def stream_doc_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequencies kept current as text files arrive, as an IDF table."""
    dest = scratch_path(spark, "stream-doc-freq")
    sft.stream_doc_freq(spark, _landed(data_dir, "text_files"), PARTS, setting(spark, TEXT_ROOT),
                        dest + "/table", dest + "/_checkpoint")
    return sft.idf_from_frequencies(read_published(spark, dest + "/table"))


def stream_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """New text files weighted by a frequency table fitted once on earlier months."""
    dest = scratch_path(spark, "stream-text-features")
    root = setting(spark, TEXT_ROOT)
    files = read_table(spark, data_dir, "text_files")
    history = read_documents(files.where(F.col("month").cast("int") <= 1912), root)
    sft.frequency_table(history).write.parquet(dest + "/model")
    model = spark.read.parquet(dest + "/model")
    sft.stream_text_features(spark, model, _landed(data_dir, "text_files"), PARTS, root, 2001,
                             dest, dest + "/_checkpoint")
    return sin.read_rows(spark, dest)
