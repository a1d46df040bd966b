"""Files outside Spark's readers and writers, on local disks, HDFS or object stores."""

from __future__ import annotations

import os

from pyarrow import fs

# Spark's names for S3 connectors and the scheme that Arrow knows.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(uri: str) -> str:
    """The address as Arrow spells it: ``s3a://`` and ``s3n://`` become ``s3://``."""
    scheme, mark, rest = uri.partition("://")
    return f"{_SCHEMES.get(scheme, scheme)}{mark}{rest}"


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of an address and the path within it."""
    if "://" in uri:
        return fs.FileSystem.from_uri(arrow_uri(uri))
    path = uri[len("file:"):] if uri.startswith("file:") else uri
    return fs.LocalFileSystem(), os.path.abspath(path)
