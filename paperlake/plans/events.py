"""Jobs over the notification queue: parsing, de-duplication, validation,
reconciliation with the stores and event-driven ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.events import body_records, created, event_records, validation_reason
from paperlake.functions.keys import has_extension

from paperlake.operators.sinks import write_objects
from paperlake.plans.config import ARCHIVE_BUCKET, INBOX_BUCKET, setting
from paperlake.plans.ingest import (archives, convert_pdfs, loose_pdfs, materialize, member_table,
                                    winning_members)
from paperlake.session import scratch_path
from paperlake.sources.tables import read_table


def object_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_events")


def event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every parseable message, keys URL-decoded."""
    return event_records(object_events(spark, data_dir))


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id: deliveries, first and last receipt, parseable."""
    ev = object_events(spark, data_dir)
    return (ev.select("message_id", "received", body_records("body").isNotNull().alias("ok"))
            .groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("received").alias("first_received"),
                 F.max("received").alias("last_received"),
                 F.bool_or("ok").alias("parseable")))


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be processed, with the reason; also written aside."""
    ev = object_events(spark, data_dir)
    rows = (ev.select("message_id", "received", validation_reason("body").alias("reason"))
            .where(F.col("reason").isNotNull()))
    return materialize(spark, rows, "quarantine")


def stored_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(bucket, key)`` of every stored archive and inbox object."""
    arch = archives(spark, data_dir).select(F.lit(setting(spark, ARCHIVE_BUCKET)).alias("bucket"), "key")
    inbox = loose_pdfs(spark, data_dir).select(F.lit(setting(spark, INBOX_BUCKET)).alias("bucket"), "key")
    return arch.unionByName(inbox)


def event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced versus stored objects of both buckets."""
    announced = (created(event_keys(spark, data_dir))
                 .where(F.col("bucket").isNotNull() & F.col("key").isNotNull())
                 .groupBy("bucket", "key")
                 .agg(F.count_distinct("message_id").alias("messages")))
    stored = stored_objects(spark, data_dir).withColumn("present", F.lit(True))
    joined = announced.join(stored, ["bucket", "key"], "full_outer")
    return joined.select(
        "bucket", "key",
        F.col("messages").isNotNull().alias("notified"),
        F.coalesce("present", F.lit(False)).alias("present"),
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"))


def event_driven_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack or convert every announced object exactly once.

    Redelivered and doubled messages collapse to one ``(bucket, key)``;
    malformed messages are quarantined.  Announced archives are unpacked
    (winning members stored), announced inbox PDFs converted (texts stored).
    Returns ``(bucket, key, present, outcome)``.
    """
    arch_bucket, inbox_bucket = setting(spark, ARCHIVE_BUCKET), setting(spark, INBOX_BUCKET)
    ev = object_events(spark, data_dir)
    ev.select("message_id", "received", validation_reason("body").alias("reason")) \
        .where(F.col("reason").isNotNull()).write.parquet(scratch_path(spark, "ingest-quarantine"))
    announced = materialize(spark, created(event_records(ev))
                            .where(F.col("bucket").isin(arch_bucket, inbox_bucket) & F.col("key").isNotNull())
                            .select("bucket", "key").distinct(), "announced")

    wanted_archives = announced.where(F.col("bucket") == arch_bucket).select("key")
    arch = archives(spark, data_dir).join(wanted_archives, "key", "left_semi")
    table = member_table(spark, data_dir, source=arch)
    winners = winning_members(table, safe_only=True)
    write_objects(winners, scratch_path(spark, "ingest-members")).write.parquet(
        scratch_path(spark, "ingest-members-status"))
    arch_outcome = (arch.select("key")
                    .join(table.where(F.col("error").isNotNull()).select(F.col("archive").alias("key"))
                          .distinct().withColumn("bad", F.lit(True)), "key", "left")
                    .select(F.lit(arch_bucket).alias("bucket"), "key",
                            F.when(F.col("bad"), F.lit("unreadable")).otherwise(F.lit("unpacked")).alias("outcome")))

    wanted_inbox = announced.where(F.col("bucket") == inbox_bucket).select("key")
    inbox = loose_pdfs(spark, data_dir).select("key", "content").join(wanted_inbox, "key", "left_semi")
    converted = convert_pdfs(spark, inbox.where(has_extension("key", ".pdf")), "ingest-texts")
    inbox_outcome = (inbox.select("key")
                     .join(converted.select("key", "failed"), "key", "left")
                     .select(F.lit(inbox_bucket).alias("bucket"), "key",
                             F.when(F.col("failed").isNull(), F.lit("skipped"))
                             .when(F.col("failed"), F.lit("failed"))
                             .otherwise(F.lit("converted")).alias("outcome")))

    outcomes = arch_outcome.unionByName(inbox_outcome)
    return (announced.join(outcomes, ["bucket", "key"], "left")
            .select("bucket", "key", F.col("outcome").isNotNull().alias("present"),
                    F.coalesce("outcome", F.lit("missing")).alias("outcome")))


