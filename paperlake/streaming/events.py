"""The notification queue as a stream of object records, each record once.

The stream keeps no state: every micro-batch stores the earliest delivery of
each of its messages, and :func:`read_event_keys` picks the earliest one over
all batches.  A redelivery that is processed before the first delivery
therefore changes nothing.  Unparseable messages go to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.events import event_records, validation_reason
from paperlake.streaming.ingest import read_rows
from paperlake.streaming.runner import batch_path, file_stream, run_until_caught_up, table_schema


def first_deliveries(messages: DataFrame) -> DataFrame:
    """``(message_id, received, body)`` of each message's earliest delivery."""
    return (messages.groupBy("message_id").agg(F.min(F.struct("received", "body")).alias("first"))
            .select("message_id", "first.received", "first.body"))


def stream_event_keys(spark: SparkSession, source: str, pattern: str, dest: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Store the usable messages that arrived, and set the others aside."""
    stream = file_stream(spark, source, pattern, table_schema(spark, source, pattern),
                         max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select("message_id", "received", "body", validation_reason("body").alias("reason"))
        unusable = F.coalesce(F.col("reason").isin("invalid_json", "no_records"), F.lit(False))
        first_deliveries(tagged.where(~unusable)).write.mode("overwrite").parquet(batch_path(f"{dest}/rows", batch_id))
        (tagged.where(unusable).select("message_id", "received", "reason")
         .write.mode("overwrite").parquet(batch_path(f"{dest}/quarantine", batch_id)))

    run_until_caught_up(stream, checkpoint, process)


def read_event_keys(spark: SparkSession, dest: str) -> DataFrame:
    """Records of every message once, with the time of its earliest delivery."""
    return event_records(first_deliveries(read_rows(spark, dest))).select(
        "message_id", "record_pos", "bucket", "key", "event_name", "event_time",
        F.col("received").alias("first_received"))
