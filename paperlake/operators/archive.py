"""Expanding tar archives into member rows.

``untar`` runs Python's ``tarfile`` inside ``mapInArrow``: each archive is
read whole by one task (an archive cannot be split), and members leave the
task in Arrow batches bounded by bytes.  Only ``key`` and ``content`` cross
into Python; select and filter before calling it, because Spark does not
push projections or filters through ``mapInArrow``.

An archive is read after transparent gzip, bzip2 or xz decompression.  It is
unreadable -- and yields one error row and nothing else -- when it is not a
tar stream, ends inside a member's header or data, or its compressed stream
ends early.  A stream of only end-of-archive zero blocks is a readable,
empty archive.  Nested archives are members like any other file.
"""

from __future__ import annotations

import bz2
import gzip
import hashlib
import io
import lzma
import tarfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBER_COLUMNS = [
    ("archive", pa.string()), ("member_index", pa.int32()), ("name", pa.string()),
    ("kind", pa.string()), ("size", pa.int64()), ("md5", pa.string()), ("error", pa.string()),
]
MEMBER_SCHEMA = ("archive string, member_index int, name string, kind string, "
                 "size long, md5 string, error string")

# Flush an output batch after this many member bytes or rows.
BATCH_BYTES = 32 * 1024 * 1024
BATCH_ROWS = 4096


class ArchiveError(Exception):
    """The archive cannot be read to its end."""


def decompress(data: bytes) -> bytes:
    """Undo gzip, bzip2 or xz compression, recognised by magic bytes."""
    try:
        if data[:2] == b"\x1f\x8b":
            return gzip.decompress(data)
        if data[:3] == b"BZh":
            return bz2.decompress(data)
        if data[:6] == b"\xfd7zXZ\x00":
            return lzma.decompress(data)
    except Exception as exc:
        raise ArchiveError(f"compressed stream is damaged or ends early: {exc}") from exc
    return data


def member_kind(member: tarfile.TarInfo) -> str:
    if member.isreg():
        return "file"
    if member.isdir():
        return "dir"
    if member.issym() or member.islnk():
        return "link"
    return "other"


def read_members(data: bytes) -> tuple[bytes, list[tarfile.TarInfo]]:
    """Check that an archive reads to its end; return its tar bytes and members."""
    raw = decompress(bytes(data))
    try:
        with tarfile.open(fileobj=io.BytesIO(raw), mode="r:", errors="replace") as tar:
            members = tar.getmembers()
            end = tar.offset
    except (tarfile.TarError, EOFError, OSError) as exc:
        raise ArchiveError(f"not a readable tar stream: {exc}") from exc
    for m in members:
        # A sparse file stores its filled parts only.
        stored = sum(size for _, size in m.sparse) if m.issparse() else m.size
        if m.isreg() and m.offset_data + stored > len(raw):
            raise ArchiveError(f"archive ends inside the data of {m.name!r}")
    tail = raw[end:end + tarfile.BLOCKSIZE]
    if tail.strip(b"\0"):
        raise ArchiveError("archive ends inside a member header")
    return raw, members


def member_bytes(raw: bytes, member: tarfile.TarInfo) -> bytes:
    if member.issparse():
        with tarfile.open(fileobj=io.BytesIO(raw), mode="r:") as tar:
            return tar.extractfile(member).read()
    return raw[member.offset_data:member.offset_data + member.size]


def _member_rows(key: str, data: bytes | None, with_content: bool):
    """The rows of one archive, one at a time."""
    try:
        if data is None:
            raise ArchiveError("no content")
        raw, members = read_members(data)
    except ArchiveError as exc:
        yield [key, None, None, None, None, None, str(exc) or "unreadable archive"] + [None] * with_content
        return
    for index, m in enumerate(members):
        kind = member_kind(m)
        body = member_bytes(raw, m) if kind == "file" else None
        yield [key, index, m.name.rstrip("/"), kind, len(body) if body is not None else 0,
               hashlib.md5(body).hexdigest() if body is not None else None, None] + [body] * with_content


def _untar(with_content: bool):
    names = [n for n, _ in MEMBER_COLUMNS] + (["content"] if with_content else [])
    types = [t for _, t in MEMBER_COLUMNS] + ([pa.binary()] if with_content else [])

    def flush(cols):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], names=names)

    def expand(batches):
        cols = [[] for _ in names]
        held = 0
        for batch in batches:
            keys = batch.column("key").to_pylist()
            contents = batch.column("content")
            for i, key in enumerate(keys):
                for row in _member_rows(key, contents[i].as_py(), with_content):
                    for c, v in zip(cols, row):
                        c.append(v)
                    if with_content and row[-1] is not None:
                        held += len(row[-1])
                    if held >= BATCH_BYTES or len(cols[0]) >= BATCH_ROWS:
                        yield flush(cols)
                        cols = [[] for _ in names]
                        held = 0
        if cols[0]:
            yield flush(cols)
    return expand


def untar(archives: DataFrame, with_content: bool = False) -> DataFrame:
    """One row per member of every archive, or one error row per unreadable one.

    ``archives`` has ``key`` and ``content``.  Output columns are
    ``archive, member_index, name, kind, size, md5, error`` and, with
    ``with_content``, the member bytes of files as ``content``.
    """
    schema = MEMBER_SCHEMA + (", content binary" if with_content else "")
    return archives.select("key", "content").mapInArrow(_untar(with_content), schema)


def regular_members(members: DataFrame) -> DataFrame:
    """Regular files only: directories, links, others and error rows dropped."""
    return members.where(F.col("kind") == "file")


def unsafe_member_name(name) -> Column:
    """Absolute names and names with a ``..`` segment."""
    n = F.col(name) if isinstance(name, str) else name
    return n.startswith("/") | n.rlike(r"(^|/)\.\.(/|\z)")


def latest_by_key(members: DataFrame, key: str = "name",
                  order=("archive", "member_index"), payload=None) -> DataFrame:
    """Resolve repeated keys: the row with the greatest ``order`` wins.

    One row per key with the winner's columns and ``copies``.  ``max_by``
    is partially aggregated, so each task ships one candidate per key and a
    key repeated across a third of all rows costs no more than any other.
    """
    payload = list(payload) if payload else [c for c in members.columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order])
    winner = F.max_by(F.struct(*[F.col(c) for c in payload]), ordering)
    return (members.groupBy(key)
            .agg(winner.alias("__w"), F.count(F.lit(1)).alias("copies"))
            .select(key, *[F.col("__w")[c].alias(c) for c in payload], "copies"))


def archive_inventory(archives: DataFrame, members: DataFrame) -> DataFrame:
    """Per archive: readability and counts of member kinds, PDFs, unsafe names, bytes."""
    is_file = F.col("kind") == "file"
    per_archive = members.groupBy("archive").agg(
        F.max(F.col("error").isNotNull()).alias("failed"),
        F.count("member_index").alias("members"),
        F.count(F.when(is_file, 1)).alias("files"),
        F.count(F.when(F.col("kind") == "dir", 1)).alias("dirs"),
        F.count(F.when(F.col("kind") == "link", 1)).alias("links"),
        F.count(F.when(is_file & F.lower(F.col("name")).endswith(".pdf"), 1)).alias("pdf_files"),
        F.count(F.when(is_file & unsafe_member_name("name"), 1)).alias("unsafe_names"),
        F.sum(F.when(is_file, F.col("size")).otherwise(0)).alias("file_bytes"))
    readable = ~F.coalesce(F.col("failed"), F.lit(False))
    counts = ["members", "files", "dirs", "links", "pdf_files", "unsafe_names", "file_bytes"]
    return (archives.select(F.col("key").alias("archive"))
            .join(per_archive, "archive", "left")
            .select("archive", readable.alias("readable"),
                    *[F.when(readable, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
                      for c in counts]))
