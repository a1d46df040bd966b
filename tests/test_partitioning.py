"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from paperlake.operators import features as feat
from paperlake.operators.archive import untar
from paperlake.plans import text_corpus
from tests.helpers import assert_same_rows, spark_rows


def test_feature_rows_independent_of_partitioning(spark, sf001):
    docs = text_corpus.read_documents_job(spark, sf001)
    results = []
    for parts in (1, 5, 16):
        rows = feat.tfidf_rows(docs.repartition(parts), "filename")
        stats = feat.term_stats(feat.tokenize(docs.repartition(parts)))
        results.append((spark_rows(rows), spark_rows(stats)))
    for other in results[1:]:
        assert_same_rows(other[0], results[0][0])
        assert_same_rows(other[1], results[0][1])


def test_members_independent_of_partitioning(spark, sf001):
    archives = spark.read.parquet(f"{sf001}/archives.parquet").select("key", "content")
    one = spark_rows(untar(archives.coalesce(1)))
    many = spark_rows(untar(archives.repartition(7)))
    assert_same_rows(many, one)
