"""What became of every source archive, from the bucket listing to converted PDFs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.keys import has_extension
from paperlake.operators.archive import unsafe_member_name, untar
from paperlake.operators.pdf import extract_pages
from paperlake.plans.ingest import archives
from paperlake.plans.listing import listing_keys
from paperlake.session import materialize
from paperlake.sources.tables import spread


def trace_archives(listed: DataFrame, landed: DataFrame, unreadable: DataFrame, converted: DataFrame) -> DataFrame:
    """``(key, listed, landed, pdfs, failed, state)`` for every archive that is listed or landed.

    ``converted`` has a row ``(key, failed)`` for each PDF of an archive, the
    others the ``key`` of an archive; repeated keys count once.  An archive is
    ``missing``, ``unreadable``, ``partial`` if some of its PDFs failed, or
    ``done``.  The first two have no PDFs to count, hence nulls.

    All findings meet in one aggregation, which is combined before the shuffle,
    so an archive of very many PDFs costs no more than any other.
    """
    no_pdf = F.lit(None).cast("boolean").alias("failed")
    found = converted.select("key", F.lit("pdf").alias("finding"), "failed")
    for finding, keys in (("listed", listed), ("landed", landed), ("unreadable", unreadable)):
        found = found.unionByName(keys.select("key", F.lit(finding).alias("finding"), no_pdf))
    is_a = F.col("finding").__eq__
    per_archive = found.groupBy("key").agg(
        F.bool_or(is_a("listed")).alias("listed"), F.bool_or(is_a("landed")).alias("landed"),
        F.bool_or(is_a("unreadable")).alias("unreadable"),
        F.count_if(is_a("pdf")).alias("pdfs"), F.count_if("failed").alias("failed"))
    readable = F.col("landed") & ~F.col("unreadable")
    state = (F.when(~F.col("landed"), "missing").when(F.col("unreadable"), "unreadable")
             .when(F.col("failed") > 0, "partial").otherwise("done"))
    return per_archive.select("key", "listed", "landed", F.when(readable, F.col("pdfs")).alias("pdfs"),
                              F.when(readable, F.col("failed")).alias("failed"), state.alias("state"))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which archives are missing, unreadable or hold PDFs that fail to convert, and so need another run.

    Archives are unpacked once, into a table of their errors and PDFs.
    """
    landed = archives(spark, data_dir)
    pdf = (F.col("kind") == "file") & has_extension("name", ".pdf") & ~unsafe_member_name("name")
    members = materialize(spark, untar(spread(landed.select("key", "content")), with_content=True)
                          .where(F.col("error").isNotNull() | pdf)
                          .select("archive", "name", "content", "error"), "audited-members")
    pdfs = members.where("error is null").select("archive", F.col("name").alias("key"), "content")
    converted = extract_pages(spread(pdfs)).select(F.col("archive").alias("key"), F.col("error").isNotNull().alias("failed"))
    return trace_archives(listing_keys(spark, data_dir).where(F.col("key").endswith(".tar")), landed,
                          members.where("error is not null").select(F.col("archive").alias("key")), converted)
