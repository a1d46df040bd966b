"""Access to the landed tables of a data folder (one Parquet dataset each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; later selects prune its columns."""
    return spark.read.parquet(table_path(data_dir, name))


# Partitions to deal input rows into before CPU-heavy steps; unset, the scan's own splits stay.
INPUT_PARTITIONS = "spark.paperlake.input.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan into as many partitions as ``spark.paperlake.input.partitions`` says.

    A single large row group is read by one task.  For a table of few row
    groups, set this to the number of cores, so that tokenizing, extraction
    and copying use them all.  Without the setting nothing is shuffled, which
    is right for large tables of many files.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
