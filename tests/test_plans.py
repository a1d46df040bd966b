"""Physical plans: pushdown, pruning, broadcasts and no Python in the feature path."""

from __future__ import annotations

import contextlib
import io

from paperlake.operators import features as feat
from paperlake.plans import ingest, text_corpus
from paperlake.session import checkpoint_root
from tests.helpers import assert_same_rows, spark_rows


def formatted(df) -> str:
    """The text of ``df.explain("formatted")``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_feature_rows_stay_in_the_jvm(spark, sf0001):
    docs = text_corpus.read_documents_job(spark, sf0001)
    rows = feat.tfidf_rows(docs, "filename")
    plan = formatted(rows)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_listing_reads_no_contents(spark, sf0001):
    plan = formatted(ingest.list_objects_job(spark, sf0001))
    assert "ReadSchema: struct<key:string,size:bigint,modified:timestamp>" in plan
    assert "StringStartsWith(key,pdf/)" in plan


def test_corpus_filters_reach_the_scan(spark, sf0001):
    plan = formatted(text_corpus.read_documents_job(spark, sf0001))
    assert "StringStartsWith(path," in plan and "GreaterThan(length,0)" in plan


def test_bucket_table_is_broadcast(spark):
    counts = spark.createDataFrame([("d", 1, 2)], "doc string, idx int, count long")
    model = spark.createDataFrame([(1, 1)], "idx int, doc_freq long")
    plan = formatted(feat.apply_idf(counts, model, 1))
    assert "BroadcastHashJoin" in plan


def test_object_bytes_stay_out_of_shuffles(spark, sf001):
    """With few older copies, the join that removes them broadcasts and moves no content."""
    table = ingest.member_table(spark, sf001)
    plan = formatted(ingest.winning_members(table, safe_only=True))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_unreadable_archives_are_recorded_with_the_features(spark, sf001):
    ingest.archives_to_features(spark, sf001).count()
    written = spark.read.parquet(f"{checkpoint_root(spark)}/paperlake/product-archive-errors-*")
    expected = ingest.member_table(spark, sf001).where("error is not null").select("archive", "error")
    assert_same_rows(spark_rows(written.distinct()), spark_rows(expected))
