"""Shared plumbing: file-table streams and run-until-caught-up execution."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paperlake.session import bound_arrow_batches


def file_stream(spark: SparkSession, folder: str, pattern: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files matching ``pattern`` in ``folder``."""
    bound_arrow_batches(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_schema(spark: SparkSession, folder: str, pattern: str):
    return spark.read.option("pathGlobFilter", pattern).parquet(folder).schema


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        process_batch: Callable[[DataFrame, int], None],
                        output_mode: str = "append") -> None:
    """Process everything that has arrived, then stop (``availableNow``)."""
    query = (stream.writeStream
             .outputMode(output_mode)
             .foreachBatch(process_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def batch_path(dest: str, batch_id: int) -> str:
    return f"{dest.rstrip('/')}/batch={batch_id}"
