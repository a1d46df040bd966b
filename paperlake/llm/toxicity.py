"""Score texts for toxicity by a weighted lexicon, learned from labelled documents.

Texts are folded first: letters of other scripts that look like Latin ones and
digits that stand for letters become those letters.  The lexicon holds whole
words and stems with their weights, and phrases in which a word is harmless.  An
Aho-Corasick automaton finds all of them in one pass over a text, and the sum of
the weights is divided by the text's length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log
from unicodedata import normalize

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm.store import written

# Characters that look like a Latin letter, or stand for one, by that letter.  As i, l and 1 look alike, all become i.
LOOKALIKES = {"a": "аα4@", "b": "вβ8", "c": "сϲ", "d": "ԁ", "e": "еєε3", "h": "һн", "i": "іιӏıl1|", "j": "ј", "k": "кκ",
              "m": "м", "n": "пη", "o": "оοσ0", "p": "рρ", "s": "ѕ5$", "t": "тτ7", "u": "υ", "v": "ѵν", "w": "ԝω",
              "x": "хχ", "y": "уγ"}
_INVISIBLE = "­​‌‍⁠﻿"
_FOLDED = str.maketrans({c: letter for letter, cs in LOOKALIKES.items() for c in cs} | dict.fromkeys(_INVISIBLE))
_WORD = re.compile(r"[^\W\d_]+")

_CACHED_WORDS = 500_000

# Letters of a stem; longer words that begin with them share its weight.
STEM = 4
# Most entries of the lexicon, and most harmless phrases: both go to every task.
ENTRIES = 10_000
# A word must be so many times as frequent in toxic documents as in others.
LEAST_RATIO = 8.0
# About how many labelled documents to learn from at most; their ids and labels go to every task.
TRAINING_ROWS = 50_000
# Words added to a text's length, so that one match in a very short text doesn't decide by itself.
SHORT = 20


class Folder(dict):
    """Folds texts; the mapping itself is a cache of words as they are written."""

    def __missing__(self, written: str) -> str:
        folded = " ".join(_WORD.findall(normalize("NFKC", written).lower().translate(_FOLDED)))
        if len(written) <= 40:
            self[written] = folded
        return folded

    def fold(self, text: str | None) -> str:
        """The words of a text in the form in which they are compared, with a space between them."""
        if len(self) > _CACHED_WORDS:
            self.clear()
        return " ".join(filter(None, map(self.__getitem__, (text or "").split())))


def _terms(word: str) -> tuple[str, ...]:
    """Lexicon entries for a word: with a space after it the word itself, without one a stem."""
    return (word + " ", word[:STEM]) if len(word) > STEM else (word + " ",)


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each term is."""
    folder = Folder()
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[toxic].update({t for w in set(folder.fold(text.as_py()).split()) for t in _terms(w)})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(
            pa.array([c[t] for t in terms], pa.int64()) for c in reversed(counts))], names=["term", "toxic", "other"])


def _surroundings(batches: Iterator[pa.RecordBatch], terms: frozenset[str]) -> Iterator[pa.RecordBatch]:
    """The words around every occurrence of the terms."""
    folder = Folder()
    for batch in batches:
        found: Counter[tuple] = Counter()
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = ["", *folder.fold(text.as_py()).split(), ""]
            known = {w: ts for w in set(words) if (ts := terms.intersection(_terms(w)))}
            found.update((t, before, w, after, toxic) for before, w, after in zip(words, words[1:], words[2:])
                         if w in known for t in known[w])
        columns = list(zip(*found)) or [()] * 5
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns[:4]), pa.array(columns[4], pa.int32())],
                                         names=["term", "before", "word", "after", "toxic"])


def _log_ratio(toxic: int, other: int, all_toxic: int, all_other: int) -> float:
    return log((toxic + 0.5) / (all_toxic + 1) * (all_other + 1) / (other + 0.5))


def _evidence(toxic: Column, other: Column, share: float) -> Column:
    """How unlikely it is by chance that a term is in so many toxic documents, as a natural logarithm."""
    n = toxic + other
    return toxic * F.ln(toxic / (n * share)) + F.when(other > 0, other * F.ln(other / (n * (1 - share)))).otherwise(0)


def training_labels(labels: DataFrame, id_col: str, rows: int) -> DataFrame:
    """``(id_col, toxic)`` of about ``rows`` labelled documents, chosen by a hash of their id, or of all if fewer."""
    marks = written(labels.where(F.col(id_col).isNotNull() & F.col("toxic").isNotNull()).groupBy(id_col).agg(
        F.max("toxic").cast("int").alias("toxic")), "marks")
    share = rows / max(marks.count(), 1)
    return marks if share >= 1 else marks.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) < 1_000_003 * share)


def learn(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict:
    """Learn the lexicon from the documents that ``marks(id_col, toxic)`` marks as 1 or 0.

    A term joins it if it is ``LEAST_RATIO`` times as frequent in toxic
    documents, and in more of them than chance would give any of all terms.
    Places with the same words on both sides count once, so that copies of one
    text don't vote for its rare words.  A phrase of two words that is not more
    frequent in toxic documents makes a term in it harmless.

    ``marks`` must be small, as :func:`training_labels` makes it.  Ids without
    a document teach nothing.  Without toxic or without other documents the
    lexicon is empty.
    """
    rows = written(docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(marks), id_col)
                   .select("_text", "toxic"), "labelled")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return {"terms": {}, "harmless": []}
    share = toxic / (toxic + other)
    counts = written(rows.mapInArrow(_documents_with, "term string, toxic bigint, other bigint").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic > 0"), "terms")
    enough = log(max(counts.count(), 1)) + 1

    def telling(table: DataFrame) -> DataFrame:
        ratio = (F.col("toxic") + 0.5) / (toxic + 1) * (other + 1) / (F.col("other") + 0.5)
        found = _evidence(F.col("toxic"), F.col("other"), share)
        return table.where((ratio >= LEAST_RATIO) & (found >= enough)).orderBy(F.desc(found), "term").limit(ENTRIES)

    likely = frozenset(r["term"] for r in telling(counts).collect())
    places = written(rows.mapInArrow(lambda b: _surroundings(b, likely), "term string, before string, word string, "
                                     "after string, toxic int").distinct(), "places")
    sums = [F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")]
    terms = {r["term"]: _log_ratio(r["toxic"], r["other"], toxic, other)
             for r in telling(places.groupBy("term").agg(*sums)).collect()}
    phrase = F.explode(F.array(F.struct("before", F.col("word").alias("after"), F.lit(1).alias("at")),
                               F.struct(F.col("word").alias("before"), "after", F.lit(0).alias("at"))))
    harmless = (places.select("toxic", phrase.alias("x"), "before", "after").distinct().groupBy("x").agg(*sums)
                .where((F.col("other") >= 3) & (F.col("other") * toxic >= F.col("toxic") * other))
                .where("x.before != '' and x.after != ''").orderBy(F.desc("other"), "x").limit(ENTRIES))
    return {"terms": terms, "harmless": [tuple(r["x"]) for r in harmless.collect()]}


def automaton(lexicon: dict) -> ahocorasick.Automaton:
    """Finds terms and harmless phrases in folded words, each between spaces.

    A match has its weight, or None for a harmless phrase, and how far before its end the term's word begins.
    """
    found = ahocorasick.Automaton()
    for term, weight in lexicon["terms"].items():
        found.add_word(" " + term, (weight, len(term) - 1))
    for before, after, at in lexicon["harmless"]:
        found.add_word(f" {before} {after} ", (None, len(after) + (0 if at else len(before) + 1)))
    found.make_automaton()
    return found


def weight_of(folded: str, matcher: ahocorasick.Automaton) -> float:
    """Weight of all matches outside harmless phrases for every hundred words of a folded text."""
    hits = [(end - back, weight) for end, (weight, back) in matcher.iter(f" {folded} ")]
    harmless = {at for at, weight in hits if weight is None}
    return 100 * sum(weight for at, weight in hits if at not in harmless) / (folded.count(" ") + 1 + SHORT)


def weigh(docs: DataFrame, lexicon: dict, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``text_col`` replaced by ``weight``; null and empty texts weigh nothing."""
    others = [c for c in docs.columns if c not in (text_col, "weight")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, folder = automaton(lexicon), Folder()
        for batch in batches:
            weights = [weight_of(folder.fold(t.as_py()), matcher) if lexicon["terms"] else 0.0 for t in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(weights, pa.float64())], names=[*others, "weight"])

    kept = [F.col(f"`{c}`") for c in others]
    return docs.select(*kept, F.col(f"`{text_col}`")).mapInArrow(run, docs.select(*kept).schema.add("weight", "double"))


def _cut(weights: DataFrame) -> float:
    """The weight that best separates toxic from other documents of ``weights(weight, toxic)``.

    Weights are counted in steps of an eighth of a power of two.  Of equally good
    cuts the one just below the toxic documents counts: where no labelled
    document is, matches are more often a coincidence.
    """
    step = F.when(F.col("weight") > 0.01, F.floor(F.log2("weight") * 8)).otherwise(-60).cast("int")
    counts = weights.groupBy(step.alias("step")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("step")
    missed, wrong, best = 0, 0, (float("inf"), 0)
    for row in reversed(counts.collect()):
        wrong += row["n"] - row["toxic"]
        missed -= row["toxic"]
        if row["step"] > -60:
            best = min(best, (wrong + missed, -row["step"]))
    return 2.0 ** (-best[1] / 8 - 0.25)


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with the column ``text_col`` replaced by ``score``, from 0 to 1; from 0.5 on a text counts as toxic.

    The lexicon and the weight that stands for 0.5 are learned from about
    ``training_rows`` of the documents that ``labels(id_col, toxic)`` marks as 1
    or 0; see :func:`learn`.  Null ids and null labels teach nothing.

    Every row is kept, with null and repeated ids and other columns as they are.
    Null and empty texts score 0, as do all where nothing could be learned.
    Long texts are matched as a whole.
    """
    marks = training_labels(labels, id_col, training_rows)
    lexicon = learn(docs, marks, id_col, text_col)
    weighed = written(weigh(docs, lexicon, text_col), "weights")
    marks = marks.withColumnRenamed("toxic", "_toxic")
    cut = _cut(weighed.join(F.broadcast(marks), id_col).select("weight", F.col("_toxic").alias("toxic")))
    return weighed.withColumn("score", F.col("weight") / (F.col("weight") + cut)).drop("weight")
