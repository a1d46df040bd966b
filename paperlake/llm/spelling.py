"""Group the spelling variants of a corpus's words under their most frequent form.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Then the characters that they share at their beginning and at their
end add up to the longer one's length less one, so they share half of it at one
of the two.  Words that share a half are compared with each other as dense
tiles: two padded matrices of code points give the common beginnings and ends of
all their pairs at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from paperlake.llm.store import written

WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
# Words that a tile holds at most, on average; a half that more words share has several tiles.
TILE = 512
# Tiles of fewer words are compared together.
SMALL = 96
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _count(batches: Iterator[pa.RecordBatch], pattern: str, length: int) -> Iterator[pa.RecordBatch]:
    word = re.compile(pattern)
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column(0):
            lower = (text.as_py() or "").encode().translate(_LOWER).decode()
            counts.update(map(re.Match.group, word.finditer(lower)))
        kept = {w: n for w, n in counts.items() if len(w) >= length}
        yield pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                         names=["word", "n"])


def word_counts(docs: DataFrame, text_col: str = "text", pattern: str = WORD, length: int = LEAST_LENGTH,
                count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)`` of the words, with A-Z as a-z, of at least ``length`` characters and ``count`` occurrences.

    Null and empty texts hold no words.
    """
    return (docs.select(text_col).mapInArrow(lambda b: _count(b, pattern, length), "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count))


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many characters every row of ``a`` has in common with every row of ``b`` from the left."""
    total = np.zeros((len(a), len(b)), np.uint8 if a.shape[1] < 128 else np.int32)
    same = np.ones(total.shape, bool)
    for x, y in zip(a.T, b.T):
        same &= x[:, None] == y
        total += same
    return total


class Words:
    """One side of a tile: words of ``length`` characters or one less, as padded matrices of code points.

    One matrix holds them from the left and one from the right.
    """

    def __init__(self, words: list[str], counts: list[int], length: int):
        self.words, self.counts, self.length = np.array(words, f"U{length}"), np.array(counts), length
        codes = self.words.view(np.uint32).reshape(len(words), length)
        codes = codes.astype(np.uint8) if codes.max() < 256 else codes
        self.full = codes[:, -1] != 0
        self.begin, self.end = codes, np.where(self.full[:, None], codes[:, ::-1], np.roll(codes[:, ::-1], -1, axis=1))

    def part(self, on: np.ndarray) -> Words:
        part = copy(self)
        part.words, part.counts, part.full, part.begin, part.end = (
            x[on] for x in (self.words, self.counts, self.full, self.begin, self.end))
        return part


def near(a: Words, b: Words, at_end: bool) -> np.ndarray:
    """Which words of ``a``, all of full length, are near which words of ``b``.

    Only pairs that share half of the longer word count: the first half, or with
    ``at_end`` the last half and not also the first.
    """
    begin, end = _shared(a.begin, b.begin), _shared(a.end, b.end)
    half = a.length // 2
    return (begin + end >= a.length - 1) & ((begin < half) & (end >= half) if at_end else begin >= half)


class _Best:
    """Near words found so far: how many, and the most frequent one, for each word and tile."""

    def __init__(self):
        self.columns: list[list[np.ndarray]] = [[], [], [], []]

    def add(self, words: Words, others: Words, found: np.ndarray) -> None:
        """``others`` are in the order in which they are preferred."""
        on = found.any(axis=1)
        if on.any():
            first = found[on].argmax(axis=1)
            for column, values in zip(self.columns, (words.words[on], found[on].sum(axis=1), others.words[first],
                                                     others.counts[first])):
                column.append(values)

    def compare(self, left: Words, right: Words | None, at_end: bool) -> None:
        """Find the near pairs between two sides, or within one."""
        sides = [(left, right), (right, left)] if right else [(left, left)]
        for a, b in sides:
            long, short = a.part(a.full), b.part(~b.full)
            if len(long.words) and len(short.words):
                found = near(long, short, at_end)
                self.add(long, short, found)
                self.add(short, long, found.T)
        a, b = (x.part(x.full) for x in sides[0])
        if len(a.words) and len(b.words):
            found = near(a, b, at_end)
            if right:
                self.add(b, a, found.T)
            else:
                np.fill_diagonal(found, False)
            self.add(a, b, found)

    def batch(self) -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        arrays = [pa.array(np.concatenate([x.astype(object) if t == pa.string() else x for x in c]) if c else [], t)
                  for c, t in zip(self.columns, types)]
        self.columns = [[], [], [], []]
        return pa.RecordBatch.from_arrays(arrays, names=["word", "n_near", "form", "form_n"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sides of every tile; rows come sorted by tile.

    Small tiles that stand for a whole half each are compared together.
    """
    best, now, held = _Best(), None, []

    def flush() -> None:
        length, at_end, *_, x, y = now
        held.sort(key=lambda r: (-r[2], r[1]))
        sides = [[r[1:] for r in held if r[0] == second] for second in ((False, True) if x != y else (False,))]
        if all(sides) and len(held) > 1:
            best.compare(*[Words(*zip(*side), length) for side in sides], *[None] * (x == y), at_end)
        held.clear()

    for batch in batches:
        for *key, second, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if key != now:
                together = now and key[:2] == now[:2] and key[3] == key[4] and now[3] == now[4] and len(held) < SMALL
                if held and not together:
                    flush()
                now = key
            held.append((second, word, n))
        yield best.batch()
    if held:
        flush()
    yield best.batch()


def _half(word: Column, length: Column, at_end: Column) -> Column:
    size = F.floor(length / 2).cast("int")
    return F.when(at_end, F.right(word, size)).otherwise(F.left(word, size))


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """``(word, n_near, form, form_n)`` for the words of ``words(word, n)`` that have near ones.

    ``form`` is the near word of the greatest ``n``, the first in code-point
    order among equals.
    """
    longer = F.explode(F.array(*[F.struct((F.length("word") + k).alias("length"), F.lit(end).alias("at_end"))
                                 for k in (0, 1) for end in (False, True)]))
    halves = words.select("word", "n", longer.alias("x")).select("word", "n", "x.*").withColumn(
        "half", _half(F.col("word"), F.col("length"), F.col("at_end")))
    key = ["length", "at_end", "half"]
    sizes = halves.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1").withColumn(
        "tiles", F.ceil(F.col("size") / tile).cast("int"))
    own = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    # A tile meets itself and every other tile of its half once.
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(
        F.least(t, "own").alias("a"), F.greatest(t, "own").alias("b"), (t < F.col("own")).alias("second"))))
    tiles = (halves.join(sizes, key).withColumn("own", own).select(*key, pairs.alias("x"), "word", "n")
             .select(*key, "x.*", "word", "n"))
    by = [*key, "a", "b"]
    ordered = tiles.repartition(*by).sortWithinPartitions(*by)
    found = ordered.mapInArrow(_compare, "word string, n_near bigint, form string, form_n bigint")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(
        F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")).select(
            "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of ``forms(word, root)`` lead to in the end.

    Every round doubles the steps taken, and a form is at least twice as
    frequent as its word, so there are few.
    """
    while True:
        seen = Observation()
        on = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = written(forms.join(on, "root", "left").observe(seen, F.count("next").alias("moved")).select(
            "word", F.coalesce("next", "root").alias("root")), "roots")
        if not seen.get["moved"]:
            return forms


def spelling_variants(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words(word, n)``.

    ``n_near`` counts the near words.  The most frequent one is the word's
    ``form`` if it is at least twice as frequent, else ``form`` and ``form_n``
    are null.  ``root`` is the last word that forms lead to, or the word itself.

    Words must be distinct and not null, as from :func:`word_counts`; a table
    without rows gives none.
    """
    words = written(words.select("word", "n"), "words")
    found = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= 2 * F.col("n")
    found = written(found.select("word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce(
        "n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")), "near_words")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
