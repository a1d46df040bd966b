"""Jobs over the source bucket listing: key parsing, sharding and copying.

The listing is the human-readable output of a recursive bucket listing, one
line per row.  A shard is the ninth character from the end of a key; for
keys ending ``YYMM_NNN.tar`` it is the tens digit of the month, so shards
``1`` and ``2`` select months 01, 02, 11 and 12.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.keys import in_shard, listing_key, numbered_key, shard_char, strip_prefix
from paperlake.operators.sinks import copy_objects
from paperlake.plans.config import SOURCE_PREFIX, setting
from paperlake.plans.ingest import archives
from paperlake.session import materialize, scratch_path
from paperlake.sources.tables import read_table, spread

SHARD_VALUES = ("1", "2")


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_lines")


def listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, key)`` for every listing line; key null without ``pdf``."""
    return listing(spark, data_dir).select("line_no", listing_key("line", "pdf").alias("key"))


def filter_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing keys whose shard character is 1 or 2."""
    keys = listing_keys(spark, data_dir)
    return keys.where(F.col("key").isNotNull() & in_shard("key", SHARD_VALUES))


def strip_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination keys: the listing key without a leading ``pdf/``."""
    keys = listing_keys(spark, data_dir).where(F.col("key").isNotNull())
    return keys.select("line_no", "key", strip_prefix("key", setting(spark, SOURCE_PREFIX)).alias("dest_key"))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listed keys per shard character, and whether the copy selects it."""
    keys = listing_keys(spark, data_dir).where(F.col("key").isNotNull()).select("key").distinct()
    return (keys.groupBy(shard_char("key").alias("shard"))
            .agg(F.count(F.lit(1)).alias("keys"))
            .select("shard", "keys", F.coalesce(F.col("shard").isin(*SHARD_VALUES), F.lit(False)).alias("selected")))


def shard_copy(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Copy one shard of the source bucket without its ``pdf/`` prefix.

    The copies go to ``dest``, where a second run writes the same objects again,
    or to a new folder.

    Repeated listing lines are copied once; keys missing from the bucket are
    reported, never fatal.  The selected keys are written first: Spark then
    knows how small they are and broadcasts them instead of shuffling object
    bytes.  The status table is materialized once, so the copy runs once per
    job.
    """
    selected = (listing_keys(spark, data_dir)
                .where(F.col("key").isNotNull() & in_shard("key", SHARD_VALUES))
                .select(F.col("key").alias("source_key")).distinct()
                .withColumn("dest_key", strip_prefix("source_key", setting(spark, SOURCE_PREFIX))))
    selected = materialize(spark, selected, "shard-keys")
    objects = archives(spark, data_dir).select(F.col("key").alias("source_key"), "content")
    present = objects.join(selected, "source_key")
    copied = copy_objects(present.select(F.col("source_key").alias("key"), "dest_key", "content"),
                          dest or scratch_path(spark, "shard-copy"))
    status = materialize(spark, copied, "shard-copy-status")
    return (selected
            .join(status.select(F.col("key").alias("source_key"), "bytes", "ok"), "source_key", "left")
            .select("source_key", "dest_key",
                    F.coalesce(F.col("ok"), F.lit(False)).alias("copied"),
                    F.when(F.col("ok"), F.col("bytes")).cast("long").alias("bytes")))


def copy_objects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every archive under ``mirror/``; one status row per object."""
    manifest = spread(archives(spark, data_dir).select(
        "key", F.concat(F.lit("mirror/"), F.col("key")).alias("dest_key"), "content"))
    status = copy_objects(manifest, scratch_path(spark, "mirror"))
    return materialize(spark, status, "mirror-status")


def numbered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """PDF keys built from document ids, zero-padded to four characters."""
    docs = read_table(spark, data_dir, "documents").select("doc_id")
    return docs.select("doc_id", numbered_key("doc_id").alias("key"))


def listing_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing line with the key cut out of it."""
    return listing_keys(spark, data_dir)
