"""Remove byte strings that a document with a smaller id holds already.

Every string of ``length`` bytes has a smallest 16-byte hash inside it, and
equal strings have the same one.  Neighbouring strings with the same smallest
hash make a segment, so all places of a repeated string lie in segments of one
key, and only keys of several documents go on.

The segments of a key are then searched together: their suffixes are sorted,
and the Burrows-Wheeler transform extends all intervals of equal prefixes
backwards by one byte a step, breadth first.  Steps yield the common prefixes
by rising length and stop at ``length``; what is then still one interval is a
repeated string, and the smallest id in it is its owner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from paperlake.llm.store import remove, save, written
from paperlake.llm.words import mix, text_bytes

LENGTH = 50
_KEY_BYTES = 16
_SLICE = 1 << 20
# Bytes searched at once, small enough for a core's cache, and bytes combined in a task.
_BLOCK = 1 << 17
_HELD = 1 << 24


def smallest_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes the smallest hash of 16 bytes in it."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    found = []
    for start in range(0, len(data) - length + 1, _SLICE):
        x = data[start:start + _SLICE + length - 1].astype(np.uint64)
        for shift in (1, 2, 4):
            x = x[:-shift] | x[shift:] << np.uint64(8 * shift)
        x = mix(x[:-8] * np.uint64(0x9E3779B97F4A7C15) + (x[8:] ^ x[8:] >> np.uint64(29)))
        window, width = length - _KEY_BYTES + 1, 1
        while 2 * width <= window:
            x = np.minimum(x[:-width], x[width:])
            width *= 2
        found.append(np.minimum(x[:len(x) - (window - width)], x[window - width:]))
    return np.concatenate(found)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of equal values."""
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return edges, np.append(edges[1:], len(values)) if len(values) else edges


def _keys(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            data, offsets = text_bytes(part.column(1))
            smallest = (smallest_hashes(data[a:b], length) for a, b in zip(offsets, offsets[1:]))
            keys = [np.unique(x[_runs(x)[0]]) for x in smallest]
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), pa.array(np.concatenate(keys).view(np.int64))], names=["id", "key"])


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The segments of each text whose key other documents have too.

    Places come without bytes and key, which their digest stands for.  The bytes of equal segments are combined in the
    task and come once, without a place, under the smallest id seen.
    """

    def rows(*columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
            names=["id", "key", "digest", "at", "part"])

    def combined() -> pa.RecordBatch:
        keys, digests = zip(*held)
        ids, parts = zip(*held.values())
        return rows(ids, keys, digests, [None] * len(ids), parts)

    held: dict[tuple[int, int], tuple[int, bytes]] = {}
    size = 0
    for batch in batches:
        for doc, text, shared in zip(*batch.columns):
            doc, text = doc.as_py(), (text.as_py() or "").encode()
            smallest = smallest_hashes(np.frombuffer(text, np.uint8), length).view(np.int64)
            begins, ends = _runs(smallest)
            on = np.isin(smallest[begins], shared.values.to_numpy())
            keys, places, digests = smallest[begins[on]].tolist(), begins[on].tolist(), []
            for key, a, b in zip(keys, places, ends[on].tolist()):
                part = text[a:b + length - 1]
                digest = xxh3_64_intdigest(part) - (1 << 63)
                digests.append(digest)
                seen = held.get((key, digest))
                if seen is None:
                    size += len(part)
                if seen is None or doc < seen[0]:
                    held[key, digest] = doc, part
            yield rows([doc] * len(keys), [None] * len(keys), digests, places, [None] * len(keys))
            if size > _HELD:
                yield combined()
                held, size = {}, 0
    if held:
        yield combined()


def _sorted_suffixes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Suffixes in the order of at least their first ``length`` symbols, by doubling the sorted length."""
    n, width = len(symbols), 7
    padded = np.concatenate([symbols, np.zeros(width, symbols.dtype)]).astype(np.int64)
    rank = np.zeros(n, np.int64)
    for k in range(width):
        rank = rank << 9 | padded[k:k + n]
    while True:
        order = np.argsort(rank)
        if width >= length:
            return order
        ranked = rank[order]
        dense = np.empty(n, np.int64)
        dense[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        after = np.zeros(n, np.int64)
        after[:-width] = dense[width:] + 1
        rank = dense * (n + 1) + after
        width *= 2


def first_owners(parts: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes in each part, the least owner of an equal string.

    All parts' strings follow each other; the second array counts those of each part.
    """
    sizes = np.array([len(p) for p in parts])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    symbols = np.zeros(int((sizes + 1).sum()), np.uint16)
    inside = np.ones(len(symbols), bool)
    inside[begins + sizes] = False
    symbols[inside] = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint16) + 1
    order = _sorted_suffixes(symbols, length)
    transform = symbols[order - 1]
    # Row j begins with one symbol, and goes on like row next[j]: the backward step of all rows at once.
    following = np.argsort(transform, kind="stable")
    first = transform[following]
    new = np.concatenate([[True], first[1:] != first[:-1]])
    border = new
    for _ in range(length - 1):
        interval = np.cumsum(border, dtype=np.int32)[following]
        border = new.copy()
        border[1:] |= interval[1:] != interval[:-1]
    edges = np.flatnonzero(border)
    owner = np.repeat(owners, sizes + 1)[order]
    least = np.empty(len(order), owners.dtype)
    least[order] = np.repeat(np.minimum.reduceat(owner, edges), np.diff(edges, append=len(order)))
    counts = sizes - length + 1
    return least[np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())], counts


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Owners of the strings in each segment; a block holds whole keys, in order."""

    def searched() -> pa.RecordBatch:
        owner, counts = first_owners([p for p, _ in held.values()], np.array([o for _, o in held.values()]), length)
        ends = np.cumsum(counts)
        begins = ends - counts
        new = np.concatenate([[True], owner[1:] != owner[:-1]])
        new[begins] = True
        edges = np.flatnonzero(new)
        offsets = np.searchsorted(edges, np.append(begins, len(owner)))
        base = np.repeat(begins, np.diff(offsets))
        runs = pa.StructArray.from_arrays(
            [pa.array(edges - base), pa.array(np.append(edges[1:], len(owner)) - base), pa.array(owner[edges])],
            names=["begin", "end", "owner"])
        return pa.RecordBatch.from_arrays(
            [pa.array([digest for _, digest in held], pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)], names=["digest", "runs"])

    held: dict[tuple[int, int], tuple[bytes, int]] = {}
    size, last = 0, None
    for batch in batches:
        for key, digest, part, owner in zip(*(c.to_pylist() for c in batch.columns)):
            if size > _BLOCK and key != last:
                yield searched()
                held, size = {}, 0
            last, seen = key, held.get((key, digest))
            if seen is None:
                size += len(part)
            if seen is None or owner < seen[1]:
                held[key, digest] = part, owner
    if held:
        yield searched()


def _cut(batches: Iterator[pa.RecordBatch], length: int, as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        sizes = pc.fill_null(pc.list_value_length(batch.column(2)), 0).to_numpy(zero_copy_only=False)
        places = batch.column(2).flatten()
        begins, ends = (places.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        last = np.cumsum(sizes)
        for doc, text, a, b in zip(batch.column(0).to_pylist(), batch.column(1), last - sizes, last):
            data = (text.as_py() or "").encode()
            order = np.argsort(begins[a:b])
            first, end = begins[a:b][order], np.maximum.accumulate(ends[a:b][order] + length - 1)
            apart = first[1:] > end[:-1]
            merged = list(zip(first[np.append(True, apart)].tolist(), end[np.append(apart, True)].tolist())) if b > a else []
            edges = [0, *(x for s in merged for x in s), len(data)]
            kept = b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2]))
            out.append({"id": doc, "n_bytes": len(data), "spans": [{"start": i, "end": j} for i, j in merged],
                        "kept": kept.decode(errors="ignore") if as_text else kept})
        if out:
            cut = pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("id", pa.int64()), ("n_bytes", pa.int64()),
                ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ("kept", pa.string() if as_text else pa.binary())]))
            yield pa.RecordBatch.from_arrays([*cut.columns, *batch.columns[3:]],
                                             names=[*cut.schema.names, *batch.schema.names[3:]])


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           length: int = LENGTH, as_text: bool = False, keep: list[str] = ()) -> DataFrame:
    """``(id, n_bytes, spans, kept)`` and the columns ``keep`` for every row.

    ``spans`` are the removed byte ranges and ``kept`` the remaining UTF-8
    bytes, or with ``as_text`` their text without characters that were cut.  A
    byte goes if a string of ``length`` bytes over it also starts in a document
    with a smaller id; strings are judged on the texts as given and never cross
    documents.  ``length`` is from 17 to 64.

    Null and empty texts have no bytes.  Ids must be integers; rows without
    one are compared with nothing and stay whole.  Repeated rows come out as often
    as they came in; rows with one id must have equal texts.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                       *[F.col(c).alias(f"_{k}") for k, c in enumerate(keep)])
    own = rows.where("id is not null").select("id", "text")
    keys = own.mapInArrow(lambda b: _keys(b, length), "id bigint, key bigint").repartition("key")
    shared = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key")
    wanted = save(keys.join(shared, "key").groupBy("id").agg(F.collect_set("key").alias("keys")), "shared_keys")
    segments = written(own.join(docs.sparkSession.read.parquet(wanted), "id").mapInArrow(
        lambda b: _segments(b, length), "id bigint, key bigint, digest bigint, at bigint, part binary"), "segments", "zstd")
    remove(wanted)
    distinct = (segments.where("part is not null").select("key", "digest", "part", "id")
                .repartition("key").sortWithinPartitions("key"))
    owners = written(distinct.mapInArrow(
        lambda b: _search(b, length),
        "digest bigint, runs array<struct<begin: bigint, end: bigint, owner: bigint>>"), "owners")
    spans = (segments.where("at is not null").select("id", "at", "digest").join(owners, "digest")
             .select("id", "at", F.inline("runs")).where("owner < id")
             .groupBy("id").agg(F.collect_list(F.struct((F.col("at") + F.col("begin")).alias("a"),
                                                        (F.col("at") + F.col("end")).alias("b"))).alias("spans")))
    found = rows.join(written(spans, "spans"), "id", "left").select("id", "text", "spans", *rows.columns[2:])
    schema = ("id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, "
              f"kept {'string' if as_text else 'binary'}")
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[2:]]
    cut = found.mapInArrow(lambda b: _cut(b, length, as_text), ", ".join([schema, *kept]))
    return cut.select(F.col("id").alias(id_col), "n_bytes", "spans", "kept",
                      *[F.col(f"_{k}").alias(c) for k, c in enumerate(keep)])
