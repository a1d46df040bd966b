"""Jobs over landed objects: archives, loose PDFs and the texts made from them.

Unpacking is done once per job: the expanded members, with their bytes, are
written as a member table under ``spark.checkpoint.dir`` and every later
step (picking winners, storing files, extracting PDFs, error records) reads
that table.  Lineage is cut there, so a lost executor never forces an
archive to be unpacked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.keys import has_extension, swap_extension
from paperlake.operators import features as feat
from paperlake.operators.archive import (archive_inventory, latest_by_key, regular_members,
                                         unsafe_member_name, untar)
from paperlake.operators.pdf import (document_text, extract_pages, join_pages, page_rows,
                                     page_stats, pdf_objects)
from paperlake.operators.sinks import export_text_csv, write_objects, write_text_files
from paperlake.plans.config import SOURCE_PREFIX, setting
from paperlake.session import bound_arrow_batches, materialize, scratch_path
from paperlake.sources.objects import list_objects, read_objects
from paperlake.sources.tables import read_table, spread

MEMBER_FIELDS = ["archive", "member_index", "name", "size", "md5"]


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    bound_arrow_batches(spark)
    return read_table(spark, data_dir, "archives")


def loose_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    bound_arrow_batches(spark)
    return read_table(spark, data_dir, "loose_pdfs")


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows of every archive (metadata only)."""
    return untar(spread(archives(spark, data_dir).select("key", "content")))


def member_table(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Unpack archives once into a written member table, bytes included."""
    arch = archives(spark, data_dir) if source is None else source
    path = scratch_path(spark, "members")
    untar(spread(arch.select("key", "content")), with_content=True).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Listing and reading objects


def list_objects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive object under the source prefix, metadata only."""
    return list_objects(archives(spark, data_dir), setting(spark, SOURCE_PREFIX))


def read_objects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox objects matching ``*.pdf``, with their bytes and MD5."""
    return read_objects(loose_pdfs(spark, data_dir), "*.pdf")


def swap_extension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text key of each inbox object (``.pdf`` -> ``.txt``, any case)."""
    return loose_pdfs(spark, data_dir).select("key", swap_extension("key").alias("text_key"))


# ---------------------------------------------------------------------------
# Archives


def untar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member of every archive; one error row per unreadable archive."""
    return members(spark, data_dir)


def regular_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-file members only."""
    return regular_members(members(spark, data_dir)).select(*MEMBER_FIELDS)


def latest_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member name: the copy in the greatest (archive, position) wins."""
    files = regular_members(members(spark, data_dir)).select("name", "archive", "member_index", "md5")
    return latest_by_key(files, "name", payload=["archive", "member_index", "md5"]) \
        .select("name", "archive", "member_index", "md5", "copies")


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names stored at several archive positions, with the winning copy."""
    files = regular_members(members(spark, data_dir))
    winner = F.max_by(F.struct("archive", "member_index"), F.struct("archive", "member_index"))
    return (files.groupBy("name")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("md5").alias("distinct_contents"),
                 winner.alias("w"))
            .where(F.col("copies") >= 2)
            .select("name", "copies", "distinct_contents",
                    F.col("w.archive").alias("winner_archive"),
                    F.col("w.member_index").alias("winner_index")))


def archive_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: readability and what it holds."""
    return archive_inventory(archives(spark, data_dir).select("key"), members(spark, data_dir))


def winning_members(table: DataFrame, safe_only: bool) -> DataFrame:
    """Per member name, the regular file in the greatest (archive, position).

    Winners are chosen on metadata alone; the member bytes are then kept by
    removing the losing copies with an anti-join.  Repeated names are rare,
    and the losers are written first, so Spark sees how small they are and
    broadcasts them; member bytes are shuffled only if the losers are many.
    """
    files = regular_members(table)
    if safe_only:
        files = files.where(~unsafe_member_name("name"))
    meta = files.select("name", "archive", "member_index")
    winners = latest_by_key(meta, "name", payload=["archive", "member_index"])
    losers = meta.select("archive", "member_index").join(
        winners.select("archive", "member_index"), ["archive", "member_index"], "left_anti")
    losers = materialize(table.sparkSession, losers, "older-copies")
    return (files.join(losers, ["archive", "member_index"], "left_anti")
            .select("name", "archive", "member_index", "size", "md5", "content"))


def untar_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack every archive and store each winning safe member under its name.

    Unreadable archives go to an error table beside the stored members.
    Returns ``(name, archive, member_index, size, md5)`` per stored name.
    """
    table = member_table(spark, data_dir)
    dest = scratch_path(spark, "unpacked")
    table.where(F.col("error").isNotNull()).select("archive", "error") \
        .write.parquet(dest + "/_errors")
    winners = winning_members(table, safe_only=True)
    status = materialize(spark, write_objects(winners, dest), "unpacked-status")
    return status.select("name", "archive", "member_index", "size", "md5")


def write_objects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the winning copy of every member name, refusing unsafe names."""
    table = member_table(spark, data_dir)
    winners = winning_members(table, safe_only=False).select("name", "content")
    status = materialize(spark, write_objects(winners, scratch_path(spark, "objects")), "objects-status")
    return status.select("name", "written", "bytes")


# ---------------------------------------------------------------------------
# PDFs


def inbox_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(pdf_objects(loose_pdfs(spark, data_dir)).select("key", "content"))


def pdf_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page texts of every inbox PDF, or one error row per unreadable object."""
    return page_rows(extract_pages(inbox_pdfs(spark, data_dir)))


def join_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each readable inbox PDF's pages joined, each ending in a form feed."""
    ext = extract_pages(inbox_pdfs(spark, data_dir))
    return ext.where(F.col("error").isNull()).select("key", join_pages("pages").alias("text"))


def pdf_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page count, empty pages and characters per readable inbox PDF."""
    return page_stats(extract_pages(inbox_pdfs(spark, data_dir)))


def convert_pdfs(spark: SparkSession, pdfs: DataFrame, name: str) -> DataFrame:
    """Extract and clean ``(key, content)`` PDFs, store the texts, return the status.

    Texts are stored as UTF-8 objects under their text keys; failures go to
    an error table.  The returned status ``(key, text_key, text, failed,
    error)`` is materialized once.
    """
    status = materialize(spark, document_text(extract_pages(pdfs)), f"{name}-status")
    dest = scratch_path(spark, name)
    write_text_files(status.where(~F.col("failed")), dest).write.parquet(dest + "/_written")
    status.where(F.col("failed")).select("key", "error").write.parquet(dest + "/_errors")
    return status


def pdf_to_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every inbox PDF to cleaned UTF-8 text stored under its ``.txt`` key."""
    status = convert_pdfs(spark, inbox_pdfs(spark, data_dir), "texts")
    return status.select("key", "text_key", "text", "failed")


def export_text_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the extracted inbox texts as fully quoted CSV; return the dumped rows."""
    status = convert_pdfs(spark, inbox_pdfs(spark, data_dir), "texts")
    texts = status.where(~F.col("failed")).select("key", "text")
    export_text_csv(texts, scratch_path(spark, "texts-csv"))
    return texts


def archive_pdfs(table: DataFrame) -> DataFrame:
    """Winning safe members named ``*.pdf`` (any case): ``(source, key, content)``."""
    winners = winning_members(table, safe_only=True)
    return winners.where(has_extension("name", ".pdf")).select(
        F.col("archive").alias("source"), F.col("name").alias("key"), "content")


def extraction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object the ingest could not use: unreadable archives and failed PDFs."""
    table = member_table(spark, data_dir)
    bad_archives = table.where(F.col("error").isNotNull()).select(
        F.lit("archive").alias("stage"), F.lit(None).cast("string").alias("source"),
        F.col("archive").alias("key"), "error")
    packed = archive_pdfs(table)
    loose = inbox_pdfs(spark, data_dir).select(F.lit(None).cast("string").alias("source"), "key", "content")
    extracted = extract_pages(packed.unionByName(loose))
    failed = extracted.where(F.col("error").isNotNull()).select(
        F.lit("pdf").alias("stage"), "source", "key", "error")
    return bad_archives.unionByName(failed)


def archives_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole product: archives and inbox PDFs to hashed TF-IDF features.

    Members are unpacked once, the latest copy of each name wins, PDFs are
    extracted and cleaned, failures are recorded (unreadable archives in an
    error table of their own), and the feature table is written.  Returns
    ``(doc_key, idx, count, weight)``.
    """
    table = member_table(spark, data_dir)
    materialize(spark, table.where(F.col("error").isNotNull()).select("archive", "error"), "product-archive-errors")
    packed = archive_pdfs(table).select("key", "content")
    pdfs = packed.unionByName(inbox_pdfs(spark, data_dir))
    status = convert_pdfs(spark, pdfs, "product-texts")
    docs = spread(status.where(~F.col("failed")).select(F.col("key").alias("doc_key"),
                                                         F.col("text").alias("content")))
    dest = scratch_path(spark, "product-features")
    feat.write_featurized(docs, dest, ["doc_key", "content", "words", "rawFeatures", "features"],
                          "content", feat.NUM_FEATURES)
    return feat.vector_rows(spark.read.parquet(dest), "doc_key")
