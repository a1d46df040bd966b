"""Deployment settings of the jobs, read from the Spark session.

Each setting can be overridden with ``spark.conf.set(name, value)``; the
defaults describe the stores the landed tables were taken from.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Root URI of the extracted-text store; documents sit one folder below it.
TEXT_ROOT = ("spark.paperlake.text.root", "s3://fulltext-store-7f3a/txt/")
# Bucket that receives tar archives, and the inbox bucket for loose PDFs.
ARCHIVE_BUCKET = ("spark.paperlake.bucket.archives", "tar-landing-c41d")
INBOX_BUCKET = ("spark.paperlake.bucket.inbox", "pdf-inbox-9b2e")
# Prefix of archive keys in the source bucket listing.
SOURCE_PREFIX = ("spark.paperlake.source.prefix", "pdf/")


def setting(spark: SparkSession, item: tuple[str, str]) -> str:
    name, default = item
    return spark.conf.get(name, default)
