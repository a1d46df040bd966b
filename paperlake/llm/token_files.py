"""Token ids in flat binary files that readers map into memory.

A corpus is a set of parts in ascending document order.  Each part has

* ``NAME.bin``: the token ids of its documents one after another, unsigned
  16-bit integers if the vocabulary allows it and 32-bit ones otherwise;
* ``NAME.idx``: signed 64-bit integers, the ids of its ``n`` documents and
  then ``n + 1`` token offsets into the part;

and the manifest, a Parquet table, has one row per part with the number of
tokens in all parts before it.  All integers are little-endian.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.files import filesystem
from paperlake.llm.encoding import encoder, tokenizer_path
from paperlake.llm.store import written
from paperlake.session import scratch_path


def _write_parts(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str,
                 end_id: int) -> Iterator[pa.RecordBatch]:
    coder = encoder(tokenizer)
    dtype = np.dtype("<u2" if max(coder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
    store, base = filesystem(folder)
    name, ids, offsets = f"part-{uuid.uuid4().hex}", [], [0]
    end = np.array([end_id], dtype).tobytes()
    with store.open_output_stream(f"{base}/{name}.bin") as out:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.frombuffer(coder.encode(text.as_py()), "<u4").astype(dtype)
                out.write(tokens.tobytes() + end)
                ids.append(doc_id)
                offsets.append(offsets[-1] + len(tokens) + 1)
    with store.open_output_stream(f"{base}/{name}.idx") as out:
        out.write(np.array(ids + offsets, "<i8").tobytes())
    if ids:
        yield pa.RecordBatch.from_pylist([{
            "part": TaskContext.get().partitionId(), "file": f"{folder}/{name}", "width": dtype.itemsize,
            "documents": len(ids), "tokens": offsets[-1]}])


def write_token_files(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode every text and store the ids; returns the manifest.

    ``end_id`` closes each document.  Null and empty texts have only that id.
    Ids must be integers; rows without one are left out, and rows with the
    same id are documents of their own.  A part gets a fresh name in each
    attempt, and the manifest names those of the attempts that succeeded, so
    a repeated task leaves at most an unused file.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "tokens")
    store, base = filesystem(folder)
    store.create_dir(base, recursive=True)
    path = tokenizer_path(tokenizer)
    ordered = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
               .where("id is not null").repartitionByRange("id").sortWithinPartitions("id"))
    parts = written(ordered.mapInArrow(lambda b: _write_parts(b, folder, path, end_id),
                                       "part bigint, file string, width bigint, documents bigint, tokens bigint"), "parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _mapped(path: str, dtype: str) -> np.ndarray:
    """The integers of a file: mapped if it is local, else read from its store."""
    store, inner = filesystem(path)
    if not isinstance(store, fs.LocalFileSystem):
        with store.open_input_file(inner) as f:
            return np.frombuffer(f.read_buffer(), dtype)
    return np.memmap(inner, dtype, "r") if store.get_file_info(inner).size else np.zeros(0, dtype)


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            index, n = _mapped(f"{part['file']}.idx", "<i8"), part["documents"]
            ids, offsets = index[:n], index[n:]
            tokens = _mapped(f"{part['file']}.bin", f"<u{part['width']}")
            for a in range(0, n, 256):
                ends = offsets[a:a + 257]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a:a + 256]), pa.array(ends[:-1] + part["start"]), pa.array(np.diff(ends)),
                     pa.array([tokens[x:y].astype("<u4").tobytes() for x, y in zip(ends[:-1], ends[1:])], pa.binary())],
                    names=["id", "start", "n_tokens", "token_ids"])


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``(id, start, n_tokens, token_ids)`` of every document in the files.

    ``start`` counts the ids of all documents before it; ``token_ids`` holds
    little-endian unsigned 32-bit integers.
    """
    return manifest.repartition("file").mapInArrow(
        _read_parts, "id bigint, start bigint, n_tokens bigint, token_ids binary")
