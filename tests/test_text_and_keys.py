"""Golden cases for clean-up, tokens, buckets and key expressions."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paperlake.functions import keys, text
from paperlake.operators import features as feat


def one_col(spark, values, name="t", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_cleanup_golden(spark):
    cases = {
        "eﬀect ﬁeld ﬂux": "effect field flux",
        "eﬃcient baﬄe": "efficient baffle",
        "laﬅ laﬆ": "laft last",
        '"it\'s"': "its",
        "“it’s”": "“it’s”",
    }
    df = one_col(spark, list(cases) + [None])
    out = dict(df.select("t", text.clean_text("t").alias("c")).collect())
    for src, want in cases.items():
        assert out[src] == want
    assert out[None] is None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet="abﬀﬁﬂﬃﬄﬅﬆ\"' \n“’", max_size=12), min_size=30, max_size=30))
def test_cleanup_idempotent_and_commuting(spark, values):
    df = one_col(spark, values)
    once = text.clean_text("t")
    rows = df.select(
        once.alias("once"),
        text.clean_text(once).alias("twice"),
        text.expand_ligatures(text.strip_quotes("t")).alias("other_order"),
        text.expand_ligatures("t").alias("expanded"),
        F.col("t")).collect()
    for r in rows:
        assert r.once == r.twice == r.other_order
        assert '"' not in r.once and "'" not in r.once
        assert len(r.expanded) >= len(r.t)


def test_tokens_golden(spark):
    cases = {
        "A b": ["a", "b"],
        "a\n\nb": ["a", "", "b"],
        " a": ["", "a"],
        "a \n\n\f": ["a"],
        "": [""],
        "\f": [],
        "Hi, there.": ["hi,", "there."],
        "ex-\nample": ["ex-", "ample"],
        "a\xa0b": ["a\xa0b"],
        "ΟΔΟΣ": ["οδος"],
        "İx": ["i̇x"],
        "a\x0bb\rc": ["a", "b", "c"],
    }
    df = feat.tokenize(one_col(spark, list(cases), "content"))
    got = {r.content: r.words for r in df.collect()}
    assert got == cases


def test_bucket_golden(spark):
    golden = {"": 52572, "a": 41571, "b": 17909, "c": 9384, "the": 30353, "data": 29663,
              "spark": 42486, "physics": 16922, "é": 33439}
    df = feat.term_bucket(one_col(spark, list(golden), "term"), "term", "idx")
    assert {r.term: r.idx for r in df.collect()} == golden


def test_three_document_corpus(spark):
    docs = spark.createDataFrame([(1, "a a b"), (2, "a c"), (3, "A b  b")], "id int, content string")
    rows = feat.tfidf_rows(docs, "id", "content").collect()
    got = {(r.id, r.idx): (r["count"], round(r.weight, 6)) for r in rows}
    assert got == {
        (1, 17909): (1, 0.287682), (1, 41571): (2, 0.0),
        (2, 9384): (1, 0.693147), (2, 41571): (1, 0.0),
        (3, 17909): (2, 0.575364), (3, 41571): (1, 0.0), (3, 52572): (1, 0.693147),
    }
    table = feat.featurize(docs).orderBy("id").collect()
    assert [round(v, 6) for v in table[2].features.values] == [0.575364, 0.0, 0.693147]


def test_vocabulary_tie_break_and_counts(spark, workdir):
    docs = spark.createDataFrame([("a a b",), ("a c",), ("A b  b",)], "content string")
    toks = feat.tokenize(docs)
    vocab = feat.fit_vocabulary(feat.term_stats(toks), size=10, min_df=2)
    assert [(r.idx, r.term, r.term_count, r.doc_freq) for r in vocab.orderBy("idx").collect()] == [
        (0, "a", 4, 3), (1, "b", 3, 2)]
    counted = feat.count_vectors(toks, vocab, f"{workdir}/model").collect()
    got = sorted([(int(i), float(v)) for i, v in zip(r.rawFeatures.indices, r.rawFeatures.values)]
                 for r in counted)
    assert got == sorted([[(0, 2.0), (1, 1.0)], [(0, 1.0)], [(0, 1.0), (1, 2.0)]])


def test_vocabulary_independent_of_partitioning(spark):
    words = ["x%d" % (i % 37) for i in range(2000)]
    docs = spark.createDataFrame([(" ".join(words[i:i + 50]),) for i in range(0, 2000, 25)], "content string")
    results = []
    for parts in (1, 3, 7):
        toks = feat.tokenize(docs.repartition(parts))
        results.append([tuple(r) for r in feat.fit_vocabulary(feat.term_stats(toks), 20, 2)
                        .orderBy("idx").collect()])
    assert results[0] == results[1] == results[2]


def test_key_golden(spark):
    df = one_col(spark, ["2020-06-01 00:00:00  1.0 MiB pdf/corpus_pdf_1001_001.tar", "Total Objects: 3", ""], "line")
    got = [r.k for r in df.select(keys.listing_key("line").alias("k")).collect()]
    assert got == ["pdf/corpus_pdf_1001_001.tar", None, None]
    df = one_col(spark, ["pdf/corpus_pdf_1001_001.tar", "x/pdf/y", "pdf/x.tar"], "key")
    rows = df.select(keys.strip_prefix("key").alias("d"), keys.shard_char("key").alias("s"),
                     keys.in_shard("key").alias("sel")).collect()
    assert [r.d for r in rows] == ["corpus_pdf_1001_001.tar", "x/pdf/y", "x.tar"]
    assert [r.s for r in rows] == ["1", None, "p"]
    assert [r.sel for r in rows] == [True, False, False]
    df = one_col(spark, ["1001/1001.0001.PDF", "a b/é.pdf", "x.pdf.txt", "a.pdf"], "key")
    assert [r.t for r in df.select(keys.swap_extension("key").alias("t")).collect()] == \
        ["1001/1001.0001.txt", "a b/é.txt", None, "a.txt"]
    df = one_col(spark, [7, 12345, -5, 0], "id", "long")
    assert [r.k for r in df.select(keys.numbered_key("id").alias("k")).collect()] == \
        ["1008/1008.0007.pdf", "1010/1010.12345.pdf", "1008/1008.-005.pdf", "1001/1001.0000.pdf"]


def test_unsafe_names(spark):
    names = ["a/b.pdf", "/abs.pdf", "../up.pdf", "a/../b", "a/..b", "..", "", "a/.."]
    df = one_col(spark, names, "name")
    got = dict(df.select("name", keys.is_unsafe_name("name").alias("u")).collect())
    assert got == {"a/b.pdf": False, "/abs.pdf": True, "../up.pdf": True, "a/../b": True,
                   "a/..b": False, "..": True, "": True, "a/..": True}


def test_heavy_hitters_with_pruning(spark):
    import collections
    import random

    from paperlake.operators.sketches import heavy_hitters

    rng = random.Random(7)
    # Made-up Zipf-like token stream: a few heavy terms and a long tail.
    docs = [" ".join(f"t{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(400)) for _ in range(300)]
    toks = feat.tokenize(spark.createDataFrame([(d,) for d in docs], "content string").repartition(4))
    exact = collections.Counter(t for d in docs for t in d.split(" "))
    total = sum(exact.values())
    share, error = 0.01, 0.002
    got = {r.term: r.est_count for r in heavy_hitters(toks, "words", share=share, error=error).collect()}
    for term, n in exact.items():
        if n >= share * total:
            assert term in got
        if n < (share - 2 * error) * total:
            assert term not in got
    for term, est in got.items():
        assert abs(est - exact[term]) <= error * total


def test_builtin_tokens_equal_ml_tokenizer(spark):
    # Made-up texts around the separators and case-mapping edge cases.
    texts = ["", " ", "\f", "a", "A b", "a\n\nb", " a", "a \n\n\f", "a \u2028", "a\u2028 ", "ΟΔΟΣ ΣΟΦΟΣ.",
             "İstanbul", "a\x0bb\rc", "x\u0085", "tab\tend\t", "\r\n", "a\xa0b ", "ﬁ Ligature", "\n\na"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, content string")
    built = {r.i: r.words for r in feat.tokenize(df).collect()}
    ml = {r.i: r.words for r in feat.tokenize_with_ml(df).collect()}
    assert built == ml


def test_vocabulary_feature_table_writer(spark, workdir):
    import os

    docs = spark.createDataFrame([("d1", "a a b"), ("d2", "a c"), ("d3", "A b  b")], "filename string, content string")
    dest, vocab = os.path.join(workdir, "features"), os.path.join(workdir, "vocab")
    feat.tfidf(docs, dest, ["filename", "words", "rawFeatures", "features"], method="vocabulary",
               num_features=10, min_df=2, vocabulary_dest=vocab)
    rows = {r.filename: r for r in spark.read.parquet(dest).collect()}
    assert [(r.idx, r.term) for r in spark.read.parquet(vocab).orderBy("idx").collect()] == [(0, "a"), (1, "b")]
    assert dict(zip(rows["d1"].rawFeatures.indices, rows["d1"].rawFeatures.values)) == {0: 2.0, 1: 1.0}
    assert [round(v, 6) for v in rows["d3"].features.values] == [0.0, 0.575364]
    long_rows = feat.vector_rows(spark.read.parquet(dest), "filename").join(spark.read.parquet(vocab), "idx").collect()
    got = {(r.filename, r.term): (r["count"], round(r.weight, 6)) for r in long_rows}
    assert got == {("d1", "a"): (2, 0.0), ("d1", "b"): (1, 0.287682), ("d2", "a"): (1, 0.0),
                   ("d3", "a"): (1, 0.0), ("d3", "b"): (2, 0.575364)}
