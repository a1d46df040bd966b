"""Object stores as tables of ``(key, size, modified, content)``.

Landed objects are kept as tables whose rows are objects.  Listing selects
metadata columns only, so the Parquet scan never reads ``content``.  The same
functions run over a real folder through Spark's ``binaryFile`` source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.keys import glob_regex, last_segment


def list_objects(objects: DataFrame, prefix: str = "") -> DataFrame:
    """``(key, size, modified)`` of every object whose key starts with prefix."""
    return (objects
            .where(F.col("key").startswith(prefix))
            .select("key", F.col("size").cast("long").alias("size"), "modified"))


def hidden_segment(key) -> Column:
    """True when some ``/``-separated segment starts with ``_`` or ``.``."""
    k = F.col(key) if isinstance(key, str) else key
    return k.rlike(r"(^|/)[_.]")


def read_objects(objects: DataFrame, pattern: str = "*.pdf") -> DataFrame:
    """``(key, content, md5)`` of objects whose last key segment matches.

    The glob is case-sensitive.  Empty objects and objects under hidden
    segments are skipped, as a ``binaryFile`` scan skips them.
    """
    return (objects
            .where(last_segment("key").rlike(glob_regex(pattern))
                   & (F.col("size") > 0)
                   & ~hidden_segment("key"))
            .select("key", "content", F.md5("content").alias("md5")))


def list_object_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List a real folder recursively: ``(key, size, modified)``, no contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    base = root.rstrip("/") + "/"
    df = reader.load(root)
    rel = F.regexp_replace(F.col("path"), r"^(file:)?/*", "/")
    root_path = "/" + base.split(":", 1)[-1].lstrip("/") if base.startswith("file:") else base
    return df.select(
        F.when(rel.startswith(root_path), F.substr(rel, F.lit(len(root_path) + 1)))
        .otherwise(F.col("path")).alias("key"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"))


def read_object_files(spark: SparkSession, root: str, glob: str = "*.pdf") -> DataFrame:
    """Read matching files of a real folder as ``(key, content, md5)``."""
    base = root.rstrip("/") + "/"
    df = (spark.read.format("binaryFile")
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob)
          .load(root))
    rel = F.regexp_replace(F.col("path"), r"^file:/*", "/")
    root_path = "/" + base.split(":", 1)[-1].lstrip("/") if base.startswith("file:") else base
    key = F.when(rel.startswith(root_path), F.substr(rel, F.lit(len(root_path) + 1))).otherwise(F.col("path"))
    return df.select(key.alias("key"), "content", F.md5("content").alias("md5"))
