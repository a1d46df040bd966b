"""The text corpus: one document per ``*.txt`` file one folder below a root.

A whole-file scan of a text folder gives one row per stored file with its
``path`` and ``content``.  The corpus keeps the files a ``*/*.txt`` glob
under the root reads: exactly ``folder/name.txt`` below the root,
neither part starting with ``_`` or ``.`` (Hadoop treats such names as
hidden), and not empty (zero-byte files produce no row in a text scan).
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One folder level, then a file name ending in ".txt"; no part hidden.
# (``\z`` is the very end; Java's ``$`` would also match before a final
# line terminator.)
DOCUMENT_NAME = r"^[^/_.][^/]*/[^/_.][^/]*\.txt\z"

# Scheme and host of an address.
_STORE = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def is_document(path, length, root: str, pattern: str = DOCUMENT_NAME) -> Column:
    """True for stored files that belong to the text corpus."""
    p = F.col(path) if isinstance(path, str) else path
    ln = F.col(length) if isinstance(length, str) else length
    rel = F.substr(p, F.lit(len(root) + 1))
    # The prefix and length tests are separate conjuncts so that Parquet
    # receives them as pushed filters and can skip row groups.
    return p.startswith(root) & (ln > 0) & rel.rlike(pattern)


def read_documents(files: DataFrame, root: str, pattern: str = DOCUMENT_NAME) -> DataFrame:
    """``(filename, content)`` for each corpus file of a whole-file scan.

    ``files`` has ``path``, ``length`` and ``content`` columns, as a
    ``binaryFile``/``wholetext`` scan gives them.  The filter is on path and
    length only, so Parquet pushes it down and skips content of other rows.
    """
    return (files
            .where(is_document("path", "length", root, pattern))
            .select(F.col("path").alias("filename"), F.col("content")))


def sample_by_suffix(documents: DataFrame, suffix: str = "9.txt") -> DataFrame:
    """Documents whose file name ends in ``suffix`` (case-sensitive).

    With sequential numeric names, ``9.txt`` keeps about one in ten.
    """
    return documents.where(F.col("filename").endswith(suffix))


def stored_name(uri, root: str) -> Column:
    """The path below ``root`` exactly as the file is named.

    A scan gives percent-encoded addresses, so ``a b.txt`` comes as
    ``a%20b.txt`` and a file of that very name as ``a%2520b.txt``.  A plus sign
    stands for itself there.
    """
    base = posixpath.normpath(re.sub(_STORE, "", root))
    if not base.startswith("/"):
        raise ValueError(f"the folder needs an absolute path or address, not {root!r}")
    uri = F.col(uri) if isinstance(uri, str) else uri
    path = F.regexp_replace(uri, _STORE, "")
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(base.rstrip("/")) + 2))


def read_text_folder(spark: SparkSession, root: str, pattern: str = DOCUMENT_NAME) -> DataFrame:
    """``(content, filename)`` of the documents in a live folder, one row per file with its whole text.

    ``filename`` is the path below ``root`` as the file is named.  Documents are
    the same files as in :func:`read_documents`.  ``wholetext`` is passed to
    ``text()`` itself; as an option it would give one row per line.  Address
    and size come from the scan's metadata, so other files aren't read.
    """
    files = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.txt")
             .text(root, wholetext=True))
    named = files.where("_metadata.file_size > 0").withColumn("filename", stored_name("_metadata.file_path", root))
    return select_content(named.where(F.col("filename").rlike(pattern)))


def select_content(df: DataFrame, col: str = "value") -> DataFrame:
    """Rename a text column to ``content``."""
    return df.select(F.col(col).alias("content"), *[c for c in df.columns if c != col])
