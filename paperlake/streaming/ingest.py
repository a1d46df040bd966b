"""Streams that unpack archives and convert PDFs as objects arrive.

Each function takes the folder the objects arrive in (Parquet files of
``key, content, ...`` rows), an output folder and a checkpoint folder, and
can be stopped and started again with the same checkpoint: a restart picks
up only files that were not yet processed.  Outputs under ``dest``:

* ``rows/``     the result rows, one folder per micro-batch
* ``objects/``  member bytes or texts, one file per object
* ``errors/``   error records (unreadable archives, failed PDFs)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.keys import has_extension
from paperlake.operators.archive import regular_members, unsafe_member_name, untar
from paperlake.operators.pdf import document_text, extract_pages
from paperlake.operators.sinks import write_objects, write_text_files
from paperlake.streaming.runner import batch_path, file_stream, run_until_caught_up, table_schema

MEMBER_COLUMNS = ["archive", "member_index", "name", "size", "md5"]


def _members_of(spark: SparkSession, batch: DataFrame, dest: str, batch_id: int) -> DataFrame:
    """Unpack a micro-batch of archives once into its member folder."""
    path = batch_path(f"{dest}/members", batch_id)
    untar(batch.select("key", "content"), with_content=True).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_untar(spark: SparkSession, source: str, pattern: str, dest: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Unpack archives as they land; store safe regular members and their rows."""
    stream = file_stream(spark, source, pattern, table_schema(spark, source, pattern),
                         max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        members = _members_of(spark, batch, dest, batch_id)
        members.where(F.col("error").isNotNull()).select("archive", "error") \
            .write.mode("overwrite").parquet(batch_path(f"{dest}/errors", batch_id))
        safe = regular_members(members).where(~unsafe_member_name("name"))
        stored = write_objects(safe.select(*MEMBER_COLUMNS, "content"), f"{dest}/objects")
        stored.select(*MEMBER_COLUMNS).write.mode("overwrite").parquet(batch_path(f"{dest}/rows", batch_id))

    run_until_caught_up(stream.select("key", "content"), checkpoint, process)


def _convert(spark: SparkSession, pdfs: DataFrame, dest: str, batch_id: int, carried: list[str]) -> None:
    """Extract and clean a micro-batch of PDFs; store texts, rows and errors."""
    path = batch_path(f"{dest}/rows", batch_id)
    document_text(extract_pages(pdfs.select(*carried, "key", "content"))) \
        .write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    write_text_files(rows.where(~F.col("failed")), f"{dest}/objects").write.mode("overwrite").parquet(
        batch_path(f"{dest}/written", batch_id))
    rows.where(F.col("failed")).select(*carried, "key", "error") \
        .write.mode("overwrite").parquet(batch_path(f"{dest}/errors", batch_id))


def stream_pdf_text(spark: SparkSession, source: str, pattern: str, dest: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Convert arriving PDFs (keys ending ``.pdf``, any case) to cleaned text."""
    stream = file_stream(spark, source, pattern, table_schema(spark, source, pattern),
                         max_files_per_trigger)
    pdfs = stream.where(has_extension("key", ".pdf")).select("key", "content")

    def process(batch: DataFrame, batch_id: int) -> None:
        _convert(spark, batch, dest, batch_id, [])

    run_until_caught_up(pdfs, checkpoint, process)


def stream_ingest(spark: SparkSession, archive_source: str, archive_pattern: str,
                  pdf_source: str, pdf_pattern: str, dest: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """One query over both buckets: unpacked archive PDFs and loose PDFs to text.

    Archive rows and PDF rows arrive in one micro-batch stream; each batch
    unpacks its archives once, then extracts every PDF -- safe regular
    members named ``*.pdf`` and loose objects named ``*.pdf`` -- together.
    """
    arch = file_stream(spark, archive_source, archive_pattern,
                       table_schema(spark, archive_source, archive_pattern), max_files_per_trigger)
    loose = file_stream(spark, pdf_source, pdf_pattern,
                        table_schema(spark, pdf_source, pdf_pattern), max_files_per_trigger)
    both = (arch.select(F.lit(True).alias("is_archive"), "key", "content")
            .unionByName(loose.select(F.lit(False).alias("is_archive"), "key", "content")))

    def process(batch: DataFrame, batch_id: int) -> None:
        members = _members_of(spark, batch.where(F.col("is_archive")), dest, batch_id)
        members.where(F.col("error").isNotNull()).select("archive", "error") \
            .write.mode("overwrite").parquet(batch_path(f"{dest}/archive_errors", batch_id))
        packed = (regular_members(members)
                  .where(~unsafe_member_name("name") & has_extension("name", ".pdf"))
                  .select(F.col("archive").alias("source"), "member_index",
                          F.col("name").alias("key"), "content"))
        inbox = (batch.where(~F.col("is_archive") & has_extension("key", ".pdf"))
                 .select(F.lit(None).cast("string").alias("source"),
                         F.lit(None).cast("int").alias("member_index"), "key", "content"))
        _convert(spark, packed.unionByName(inbox), dest, batch_id, ["source", "member_index"])

    run_until_caught_up(both, checkpoint, process)


def read_rows(spark: SparkSession, dest: str) -> DataFrame:
    """All result rows a stream has written so far (without the batch column)."""
    rows = spark.read.parquet(f"{dest}/rows")
    return rows.drop("batch")
