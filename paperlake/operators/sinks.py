"""Sinks: the feature table, one file per row, object copies and CSV dumps.

``write_objects`` and ``copy_objects`` write outside Spark's commit protocol,
one file per row, from executors through ``pyarrow.fs`` (local paths, HDFS
or object stores).  Each file is written under a hidden temporary name in
its destination folder and renamed into place, so a reader never sees a
partial file and a retried task rewrites identical bytes under the same
name.  Apply ``latest_by_key`` first so that every name is written once.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame

from paperlake.files import filesystem

def write_features(table: DataFrame, dest: str, columns: list[str] | None = None,
                   mode: str = "errorifexists") -> None:
    """Write a feature table as Parquet, failing if ``dest`` already exists."""
    out = table.select(*columns) if columns else table
    out.write.mode(mode).parquet(dest)


def safe_name(name: str | None) -> bool:
    """Relative names without ``..`` segments stay inside a root."""
    if not name or name.startswith("/"):
        return False
    return ".." not in name.split("/")


def _put(store, base: str, name: str, data: bytes) -> None:
    final = posixpath.join(base, name)
    parent = posixpath.dirname(final)
    store.create_dir(parent, recursive=True)
    tmp = posixpath.join(parent, f".{uuid.uuid4().hex}.tmp")
    try:
        with store.open_output_stream(tmp) as out:
            out.write(data)
        store.move(tmp, final)
    except BaseException:
        try:
            store.delete_file(tmp)
        except Exception:
            pass
        raise


def _read(store, path: str) -> bytes:
    with store.open_input_stream(path) as f:
        return f.read()


def _object_writer(dest_root: str, carried: list[str]):
    def write(batches):
        store, base = filesystem(dest_root)
        for batch in batches:
            names = batch.column("name").to_pylist()
            contents = batch.column("content").to_pylist()
            written, sizes = [], []
            for name, data in zip(names, contents):
                sizes.append(None if data is None else len(data))
                if data is None or not safe_name(name):
                    written.append(False)
                    continue
                _put(store, base, name, data)
                written.append(True)
            arrays = [batch.column(c) for c in carried]
            arrays += [pa.array(names, pa.string()), pa.array(written, pa.bool_()),
                       pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=carried + ["name", "written", "bytes"])
    return write


def write_objects(rows: DataFrame, dest_root: str) -> DataFrame:
    """Store each ``(name, content)`` row as the file ``dest_root/name``.

    Returns the row's other columns with ``name, written, bytes``;
    ``written`` is false for empty, absolute and ``..`` names, which are
    never written.  Files are written when the result is computed, so
    materialize it once (for example by writing it as a status table).
    """
    carried = [c for c in rows.columns if c not in ("name", "content")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in rows.schema.fields if f.name in carried)
    schema = (schema + ", " if schema else "") + "name string, written boolean, bytes long"
    return rows.select(*carried, "name", "content").mapInArrow(
        _object_writer(dest_root, carried), schema)


def write_text_files(texts: DataFrame, dest_root: str, key_col: str = "text_key",
                     text_col: str = "text") -> DataFrame:
    """Store each text as a UTF-8 file named by ``key_col`` under ``dest_root``.

    Rows with a null text are not written.  Returns the write status rows of
    :func:`write_objects`.
    """
    from pyspark.sql import functions as F

    rows = texts.where(F.col(text_col).isNotNull()).select(
        F.col(key_col).alias("name"), F.encode(F.col(text_col), "UTF-8").alias("content"))
    return write_objects(rows, dest_root)


def _object_copier(dest_root: str, source_root: str | None):
    def copy(batches):
        dst_fs, dst_base = filesystem(dest_root)
        src = filesystem(source_root) if source_root else None
        for batch in batches:
            keys = batch.column("key").to_pylist()
            dest_keys = batch.column("dest_key").to_pylist()
            contents = (batch.column("content").to_pylist() if "content" in batch.schema.names
                        else [None] * len(keys))
            sizes, oks = [], []
            for key, dest_key, data in zip(keys, dest_keys, contents):
                try:
                    if data is None and src is not None:
                        data = _read(src[0], posixpath.join(src[1], key))
                    if data is None:
                        raise FileNotFoundError(key)
                    if not safe_name(dest_key):
                        raise ValueError(f"unsafe destination {dest_key!r}")
                    _put(dst_fs, dst_base, dest_key, data)
                    back = _read(dst_fs, posixpath.join(dst_base, dest_key))
                    ok = hashlib.md5(back).digest() == hashlib.md5(data).digest()
                    sizes.append(len(back))
                    oks.append(ok)
                except Exception:
                    sizes.append(None)
                    oks.append(False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(dest_keys, pa.string()),
                 pa.array(sizes, pa.int64()), pa.array(oks, pa.bool_())],
                names=["key", "dest_key", "bytes", "ok"])
    return copy


def copy_objects(manifest: DataFrame, dest_root: str, source_root: str | None = None) -> DataFrame:
    """Copy each ``(key, dest_key)`` object; one ``(key, dest_key, bytes, ok)`` row each.

    Bytes come from the manifest's ``content`` column when present, else
    from ``source_root/key``.  A failing copy gives ``ok = false`` instead
    of failing the job; ``ok`` is true only when the stored copy reads back
    with the source's MD5.
    """
    cols = ["key", "dest_key"] + (["content"] if "content" in manifest.columns else [])
    return manifest.select(*cols).mapInArrow(
        _object_copier(dest_root, source_root), "key string, dest_key string, bytes long, ok boolean")


def export_text_csv(texts: DataFrame, dest: str) -> None:
    """Write ``(key, text)`` as fully quoted UTF-8 CSV, one record per document.

    Every field is quoted, inner quotes doubled, and leading or trailing
    white space kept (the CSV writer trims it unless told otherwise).
    """
    (texts.select("key", "text").write
     .option("quoteAll", True).option("quote", '"').option("escape", '"')
     .option("header", False).option("encoding", "UTF-8").option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .mode("errorifexists").csv(dest))


def read_text_csv(spark, path: str) -> DataFrame:
    """Read back a CSV written by :func:`export_text_csv`.

    Records end in a bare newline, so CR LF inside a quoted field stays as
    written; no value stands for null, so an empty quoted field is "".
    """
    return (spark.read.schema("key string, text string")
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("lineSep", "\n").option("nullValue", "\u0001")
            .option("header", False).option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))



