"""Pack documents into training windows by the sum-of-squares rule.

Each piece goes to the fill level that keeps the sum of the squared numbers
of partially filled windows smallest.  That steers the open windows to many
different levels, so that later pieces find one they complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.encoding import encoder, tokenizer_path

WINDOW = 2048
_SCHEMA = ("{id} {type}, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
           "sequence_id bigint, offset bigint")


class SquaresPacker:
    """Online packing of pieces ``(document, start, ids, document length)``.

    ``levels[h]`` counts the open windows that hold ``h`` tokens.  At most
    ``most_open`` windows stay open; beyond that, and at the end, the emptiest
    ones are poured into the gaps of the fullest, which cuts pieces but wastes
    nothing.  What is then left in one window is cut at powers of two.
    """

    def __init__(self, window: int = WINDOW, most_open: int = 1024):
        self.window, self.most_open, self.n_open = window, most_open, 0
        self.levels = np.zeros(window, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(window)]

    def add(self, doc, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place a document; yields the windows that it fills."""
        for start in range(0, len(ids), self.window):
            piece = (doc, start, ids[start:start + self.window], len(ids))
            yield from self._place(piece, len(piece[2]))
        if self.n_open > self.most_open:
            yield from self.finish()

    def _place(self, piece: tuple, n: int) -> Iterator[list[tuple]]:
        if n == self.window:
            yield [piece]
            return
        levels = self.levels
        at = np.flatnonzero(levels[:self.window - n + 1])
        to = at + n
        change = np.where(to < self.window, 2 * levels[to % self.window] + 1, 0) + 1 - 2 * levels[at]
        best = int(change.argmin()) if len(at) else -1
        if best >= 0 and change[best] <= 2 * levels[n] + 1:
            level = int(at[best])
            held = self.open[level].pop()
            levels[level] -= 1
            self.n_open -= 1
        else:
            level, held = 0, []
        held.append(piece)
        if level + n == self.window:
            yield held
        else:
            self.open[level + n].append(held)
            levels[level + n] += 1
            self.n_open += 1

    def finish(self) -> Iterator[list[tuple]]:
        """Close every open window."""
        held = [w for level in reversed(self.open) for w in level]
        self.open = [[] for _ in range(self.window)]
        self.levels[:] = 0
        self.n_open = 0
        while len(held) > 1:
            target = held.pop(0)
            gap = self.window - sum(len(p[2]) for p in target)
            while gap and held:
                taken, rest = _cut(held[-1], gap)
                target += taken
                gap -= sum(len(p[2]) for p in taken)
                if rest:
                    held[-1] = rest
                else:
                    held.pop()
            if gap:
                held = [target]
                break
            yield target
        rest = held[0] if held else []
        while rest:
            n = sum(len(p[2]) for p in rest)
            taken, rest = _cut(rest, min(self.window, 1 << n.bit_length() - 1))
            yield taken


def _cut(pieces: list[tuple], n: int) -> tuple[list[tuple], list[tuple]]:
    """The first ``n`` tokens of a window's pieces, and the rest."""
    taken = []
    for k, (doc, start, ids, total) in enumerate(pieces):
        if len(ids) > n:
            return (taken + [(doc, start, ids[:n], total)] * bool(n),
                    [(doc, start + n, ids[n:], total), *pieces[k + 1:]])
        taken.append((doc, start, ids, total))
        n -= len(ids)
    return taken, []


def _pack(batches: Iterator[pa.RecordBatch], names: list[str], tokenizer: str, end_id: int,
          window: int) -> Iterator[pa.RecordBatch]:
    encode, packer = encoder(tokenizer).encode, SquaresPacker(window)
    end = np.array([end_id], "<u4")
    sequence = TaskContext.get().partitionId() << 33
    id_type, rows, size = pa.null(), [], 0

    def flush():
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], id_type), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
             pa.array(columns[3], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[4:])], names=names)

    def windows():
        nonlocal id_type
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from packer.add(doc, np.concatenate([np.frombuffer(encode(text.as_py()), "<u4"), end]))
        yield from packer.finish()

    for held in windows():
        offset = 0
        for doc, start, ids, total in held:
            rows.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
            offset += len(ids)
        size += offset
        sequence += 1
        if size > 1 << 20:
            yield flush()
            rows, size = [], 0
    if rows:
        yield flush()


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
         end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document in a training window.

    ``start`` and ``length`` place the piece in its document, ``sequence_id``
    and ``offset`` in its window; ``token_ids`` holds little-endian unsigned
    32-bit ids and ``doc_tokens`` the document's length with ``end_id``.

    Every partition packs its own documents as they stream by, so nothing is
    shuffled and no task holds more than its open windows.  Null and empty
    texts are packed as their end id alone.  Rows with a null or a repeated
    id are documents of their own.  Other columns are not read.
    """
    path = tokenizer_path(tokenizer)
    names = [id_col, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    schema = _SCHEMA.format(id=f"`{id_col}`", type=docs.schema[id_col].dataType.simpleString())
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        lambda b: _pack(b, names, path, end_id, window), schema)
