"""Properties the jobs must satisfy on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from paperlake.plans import events, ingest, streams, text_corpus


def test_counts_sum_to_tokens_and_features_agree(spark, sf001):
    rows = text_corpus.featurize_corpus(spark, sf001)
    sums = rows.groupBy("filename").agg(F.sum("count").alias("n"))
    lengths = text_corpus.document_lengths(spark, sf001)
    bad = lengths.join(sums, "filename", "left").where(F.coalesce("n", F.lit(0)) != F.col("tokens"))
    assert bad.count() == 0
    table = text_corpus.feature_table(spark, sf001)
    assert table.where(F.aggregate("raw_values", F.lit(0.0), lambda a, v: a + v) != F.size("words")).count() == 0
    assert table.where(F.col("raw_indices") != F.col("feature_indices")).count() == 0


def test_cleaned_and_sampled_counts_match(spark, sf001):
    full = text_corpus.featurize_corpus(spark, sf001).select("filename", "idx", "count")
    clean_docs = text_corpus.read_documents_job(spark, sf001).where(~F.col("content").rlike("[ﬀ-ﬆ\"']"))
    cleaned = text_corpus.tfidf_cleaned(spark, sf001).join(clean_docs.select("filename"), "filename")
    assert cleaned.select("filename", "idx", "count").exceptAll(
        full.join(clean_docs.select("filename"), "filename")).count() == 0
    sample = text_corpus.featurize_sample(spark, sf001)
    assert sample.count() > 0
    assert sample.select("filename", "idx", "count").exceptAll(full).count() == 0


def test_applied_weight_per_bucket(spark, sf001):
    rows = text_corpus.apply_idf_job(spark, sf001)
    per_idx = rows.groupBy("idx").agg(F.countDistinct(F.round(F.col("weight") / F.col("count"), 9)).alias("k"))
    assert per_idx.where("k > 1").count() == 0


def test_sketches_within_bounds(spark, sf001):
    toks = text_corpus.tokenize_job(spark, sf001)
    total = toks.count()
    exact = {r.token: r["count"] for r in toks.groupBy("token").count().collect()}
    est = {r.term: r.est_count for r in text_corpus.frequent_terms_approx(spark, sf001).collect()}
    for term, n in exact.items():
        if n >= 0.001 * total:
            assert term in est
        if n < 0.0009 * total:
            assert term not in est
    for term, e in est.items():
        assert abs(e - exact[term]) <= 0.0001 * total
    estimate = text_corpus.distinct_terms_estimate(spark, sf001).first().estimate
    assert abs(estimate - len(exact)) <= 0.05 * len(exact)


def test_quantile_ranks(spark, sf001):
    lengths = text_corpus.document_lengths(spark, sf001).select("filename", "tokens")
    files = spark.read.parquet(f"{sf001}/text_files.parquet").select(F.col("path").alias("filename"), "month")
    by_month = {}
    for r in lengths.join(files, "filename").collect():
        by_month.setdefault(r.month, []).append(r.tokens)
    for r in text_corpus.doc_length_quantiles(spark, sf001).collect():
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.documents == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - math.ceil(q * n)) <= 0.01 * n for k in ranks)


def test_vocabulary_rows(spark, sf001):
    rows = text_corpus.featurize_corpus_vocabulary(spark, sf001)
    vocab = text_corpus.fit_vocabulary_job(spark, sf001)
    assert rows.where(F.col("weight") < 0).count() == 0
    assert rows.join(vocab, ["idx", "term"], "left_anti").count() == 0
    top = text_corpus.top_terms_per_document(spark, sf001)
    dense = top.groupBy("filename").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("c"))
    assert dense.where((F.col("m") != F.col("c")) | (F.col("m") > 10)).count() == 0


def test_ingest_laws(spark, sf001):
    inv = ingest.archive_inventory_job(spark, sf001)
    assert inv.where("files + dirs + links > members").count() == 0
    dup = ingest.duplicate_members(spark, sf001)
    assert dup.where("distinct_contents > copies").count() == 0
    stats = ingest.pdf_page_stats(spark, sf001)
    assert stats.where("empty_pages > pages OR ((chars = 0) != (empty_pages = pages))").count() == 0
    texts = ingest.pdf_to_text_files(spark, sf001)
    streamed = streams.stream_pdf_text(spark, sf001)
    assert texts.exceptAll(streamed).count() == 0 and streamed.exceptAll(texts).count() == 0
    joined = ingest.join_pages_job(spark, sf001)
    pages = ingest.pdf_pages_job(spark, sf001).where("error IS NULL").groupBy("key").count()
    ff = joined.select("key", (F.length("text") - F.length(F.regexp_replace("text", "\f", ""))).alias("ff"))
    assert ff.join(pages, "key").where("ff != count").count() == 0
    recon = events.event_reconciliation(spark, sf001)
    assert recon.where("notified != (messages > 0)").count() == 0
    ingest_rows = streams.stream_ingest(spark, sf001).where("source IS NULL").select("key", "text", "failed")
    assert ingest_rows.exceptAll(texts.select("key", "text", "failed")).count() == 0


def test_winners_match_latest_by_key(spark, sf001):
    from paperlake.operators.archive import latest_by_key, regular_members, unsafe_member_name

    table = ingest.member_table(spark, sf001)
    winners = ingest.winning_members(table, safe_only=True).select("name", "archive", "member_index")
    files = regular_members(table).where(~unsafe_member_name("name")).select("name", "archive", "member_index")
    expected = latest_by_key(files, "name", payload=["archive", "member_index"]).drop("copies")
    assert winners.count() == expected.count()
    assert winners.exceptAll(expected).count() == 0
    stored = ingest.untar_archives(spark, sf001)
    assert stored.select("name", "archive", "member_index").exceptAll(expected).count() == 0


def test_single_pass_profiles_match_direct_counts(spark, sf001):
    toks = text_corpus.corpus_tokens(spark, sf001)
    pairs = text_corpus.hashing_tf_job(spark, sf001)
    fit = text_corpus.fit_idf_job(spark, sf001)
    stats = text_corpus.corpus_stats(spark, sf001).first()
    assert stats.documents == toks.count()
    assert stats.empty_documents == toks.where(F.size("words") == 0).count()
    assert stats.tokens == toks.select(F.sum(F.size("words"))).first()[0]
    assert stats.empty_tokens == toks.select(F.explode("words").alias("t")).where("t = ''").count()
    assert stats.distinct_terms == toks.select(F.explode("words")).distinct().count()
    assert stats.buckets_used == fit.count() and stats.pairs == pairs.count()
    assert stats.max_doc_freq == fit.agg(F.max("doc_freq")).first()[0]
    tdf = text_corpus.term_document_frequency(spark, sf001)
    expected = (tdf.groupBy("idx").agg(F.count(F.lit(1)).alias("n_terms"),
                                       F.sum("term_count").cast("long").alias("term_count"))
                .where("n_terms >= 2").join(fit.select("idx", "doc_freq"), "idx"))
    got = text_corpus.bucket_collisions(spark, sf001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_event_driven_ingest_outcomes(spark, sf001):
    rows = events.event_driven_ingest(spark, sf001)
    assert rows.groupBy("bucket", "key").count().where("count > 1").count() == 0
    assert rows.where("present = (outcome = 'missing')").count() == 0
    inventory = {r.archive: r.readable for r in ingest.archive_inventory_job(spark, sf001).collect()}
    converted = {r.key: r.failed for r in ingest.pdf_to_text_files(spark, sf001).collect()}
    for r in rows.where("present").collect():
        if r.outcome in ("unpacked", "unreadable"):
            assert inventory[r.key] == (r.outcome == "unpacked")
        elif r.outcome == "skipped":
            assert not r.key.lower().endswith(".pdf")
        else:
            assert converted[r.key] == (r.outcome == "failed")
    announced = (events.event_keys(spark, sf001)
                 .where(F.col("event_name").startswith("ObjectCreated:")
                        & F.col("bucket").isin("tar-landing-c41d", "pdf-inbox-9b2e")
                        & F.col("key").isNotNull())
                 .select("bucket", "key").distinct())
    assert rows.count() == announced.count()
