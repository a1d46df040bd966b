"""Toxicity, spelling variants and Merkle proofs against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from paperlake.llm.merkle import folded, membership_proofs, record_digest
from paperlake.llm.spelling import near_words, spelling_variants, word_counts
from paperlake.llm.toxicity import Folder, automaton, toxicity, weight_of


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


@pytest.mark.parametrize("tile", [4, 512])
def test_near_words_equal_all_pairs(spark, tile):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))): rng.randint(3, 40) for _ in range(400)}
    words |= {"a" * 300: 5, "a" * 299 + "b": 9, "a" * 301: 9}
    table = spark.createDataFrame(list(words.items()), "word string, n bigint")
    found = {r.word: (r.n_near, r.form, r.form_n) for r in near_words(table, tile).collect()}
    expected = {}
    for word in words:
        others = [w for w in words if near(word, w)]
        if others:
            best = min(others, key=lambda w: (-words[w], w))
            expected[word] = len(others), best, words[best]
    assert found == expected


def test_spelling_variants_lead_to_the_most_frequent_form(spark):
    texts = ["Colour " * 20 + "colou colou colou COLOR color color color color color color", "Étude étude étude", None, "", "colouur " * 3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(word_counts(docs)).collect()}
    assert found == {"colour": (None, "colour", 20, 3, None), "color": ("colour", "colour", 7, 2, 20),
                     "colou": ("colour", "colour", 3, 2, 20), "colouur": ("colour", "colour", 3, 1, 20)}
    assert spelling_variants(word_counts(docs.where("false"))).count() == 0


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [2, 8])
def test_proofs_lead_to_the_root(spark, levels):
    rows = [(i, lang, f"text {i}") for lang, n in [("de", 1), ("en", 37), (None, 2), ("", 3), ("é", 64)] for i in range(n)]
    rows += [(None, "en", None), (5, "en", "text 5")]
    docs = spark.createDataFrame(rows, "id bigint, lang string, text string").repartition(5)
    docs = docs.withColumn("leaf", record_digest(F.col("id"), F.col("text"))).withColumn("digest", F.lit("x"))
    found = membership_proofs(docs, "lang", "id", "leaf", keep=["id", "lang", "digest"], levels=levels).withColumn(
        "same", folded(F.col("leaf"), F.col("path")) == F.col("root")).withColumn(
        "other", folded(F.lit("0" * 64), F.col("path")) == F.col("root")).collect()
    groups: dict = {}
    for i, lang, text in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))
        groups.setdefault(lang, []).append(((i is not None, i or 0), leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: root_of([leaf for _, leaf in sorted(groups[g])]) for g in order}
    assert len(found) == len(rows) and all(r.same and not r.other for r in found)
    assert {r.root for r in found} == {root_of([subroots[g] for g in order])}
    assert all(r.subroot == subroots[r.lang] and r.digest == "x" for r in found)


def test_no_proofs_of_an_empty_table(spark):
    none = spark.createDataFrame([], "id bigint, lang string, leaf string")
    assert membership_proofs(none, "lang", "id", "leaf", keep=["id"]).count() == 0


def test_lexicon_sees_through_disguises_and_spares_harmless_phrases():
    matcher = automaton({"terms": {"trash ": 2.0, "idio": 3.0}, "harmless": [("trash", "can", 0)]})
    folder = Folder()

    def weight(text: str) -> float:
        folded_text = folder.fold(text)
        return weight_of(folded_text, matcher) * (len(folded_text.split()) + 20) / 100

    assert weight("You TRASH, 1d10t!") == weight("you trаsh idіots") == pytest.approx(5)
    assert weight("a trash can and trashy things") == weight("") == 0
    assert weight("trash can trash") == pytest.approx(2)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("bcdfgaeou", k=rng.randint(2, 9))) for _ in range(300)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(20, 200))
        for _ in range(len(text) // 15 + 1 if i % 5 == 0 else 0):
            text.insert(rng.randrange(len(text)), rng.choice(["zorgul", "z0rgul", "Vexnip"]))
        rows.append((i, " ".join(text), "x"))
    rows += [(600, None, "x"), (601, "", "x"), (None, "zorgul", "x"), (5, rows[5][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, weight string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (401, None)],
                                   "doc_id bigint, toxic int")
    found = toxicity(docs.drop("weight"), labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    wrong = [r for r in found if r.doc_id is not None and (r.score >= 0.5) != (r.doc_id % 5 == 0 and r.doc_id < 600)]
    assert len(wrong) <= 2
    unknown = toxicity(docs, labels.where("false")).collect()
    assert {r.score for r in unknown} == {0.0}
