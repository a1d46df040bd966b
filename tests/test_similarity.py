"""Search and clusters compared with dense arithmetic over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from paperlake.operators import similarity
from paperlake.plans import similarity as jobs


def dense(rows, key: str) -> tuple[list, np.ndarray]:
    vectors = np.zeros((len(rows), 65536), np.float32)
    for vector, row in zip(vectors, rows):
        vector[row.features.indices] = row.features.values
    return [r[key] for r in rows], vectors


def test_search_equals_all_pairs(spark, sf001, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 16)
    docs, model = jobs.weighted_documents(spark, sf001)
    ids, vectors = dense(docs.collect(), "doc_id")
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-30)[:, None]
    found: dict[int, list] = {}
    for r in jobs.search_documents(spark, sf001).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    texts = jobs.read_table(spark, sf001, "benchmark").where("text is not null")
    texts = model.transform(jobs.feat.hash_terms(jobs.feat.tokenize(texts, "text"))).collect()
    assert {t.item_id for t in texts} == set(found)
    for item, text in zip(*dense(texts, "item_id")):
        scores = vectors @ (text / np.linalg.norm(text))
        assert [rank for rank, _, _ in found[item]] == list(range(1, len(found[item]) + 1))
        assert [(-s, d) for _, d, s in found[item]] == sorted((-s, d) for _, d, s in found[item])
        assert np.allclose([s for *_, s in found[item]], np.sort(scores)[::-1][:len(found[item])], atol=2e-6)
        assert all(abs(scores[ids.index(d)] - s) < 2e-6 for _, d, s in found[item])


def test_search_ranks_ties_by_id_and_leaves_out_strangers(spark):
    one, two = Vectors.sparse(9, {1: 2.0}), Vectors.sparse(9, {1: 1.0, 4: 1.0})
    docs = spark.createDataFrame([(3, one), (1, one), (2, two), (5, Vectors.sparse(9, {7: 1.0})), (None, one)],
                                 ["doc_id", "features"])
    texts = spark.createDataFrame([(7, one), (7, Vectors.sparse(9, {})), (8, Vectors.sparse(9, {2: 1.0}))],
                                  ["item_id", "features"])
    rows = similarity.most_similar(docs, texts).collect()
    assert sorted(map(tuple, rows)) == [(7, 1, 1, 1.0), (7, 2, 3, 1.0), (7, 3, 2, 0.707107)]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_clusters_are_compact(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    docs, _ = jobs.weighted_documents(spark, data_dir)
    ids, vectors = dense(docs.collect(), "doc_id")
    lengths = np.linalg.norm(vectors, axis=1)
    found = {r.doc_id: r.cluster for r in jobs.cluster_documents(spark, data_dir).collect()}
    assert set(found) == {i for i, n in zip(ids, lengths) if n > 0}
    unit = vectors[lengths > 0] / lengths[lengths > 0][:, None]
    own = np.array([found[i] for i, n in zip(ids, lengths) if n > 0])
    centres = np.stack([unit[own == k].mean(axis=0) for k in range(8)])
    away = np.stack([((unit - c) ** 2).sum(axis=1) for c in centres], axis=1)
    mine = away[np.arange(len(own)), own]
    assert (mine > away.min(axis=1) + 1e-6).mean() <= 0.01
    assert mine.sum() <= 0.95 * ((unit - unit.mean(axis=0)) ** 2).sum()
