"""Intermediate tables in the shared folder of ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paperlake.files import filesystem
from paperlake.session import scratch_path

# Makes Spark delete a query's shuffle files when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save(df: DataFrame, name: str, codec: str = "snappy") -> str:
    """Write ``df`` as a new table and return its path; the shuffle files behind it go at once."""
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        df.select("*").write.parquet(path, compression=codec)  # a new DataFrame, as the setting counts when it is made
    finally:
        conf.unset(_CLEANUP) if before is None else conf.set(_CLEANUP, before)
    return path


def remove(path: str) -> None:
    """Delete a table that :func:`save` wrote and nothing reads any more."""
    store, inner = filesystem(path)
    store.delete_dir(inner)


def written(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` once and return a DataFrame that reads it back.

    This cuts the lineage at a table that every executor can read, so that a
    lost executor costs its running tasks only.
    """
    return df.sparkSession.read.schema(df.schema).parquet(save(df, name, codec))
