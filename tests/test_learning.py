"""Held-out predictions and dense coordinates, against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from paperlake.operators.learning import coordinates, held_out_predictions, main_directions
from paperlake.plans import similarity


def vectors(spark, rows):
    return spark.createDataFrame([(k, lang, Vectors.sparse(30, v)) for k, (lang, v) in enumerate(rows)]).toDF(
        "doc_id", "lang", "features")


def test_own_label_never_counts(spark):
    rows = [("ab"[k % 2], {k % 2: 3.0, 2 + k // 2: 1.0}) for k in range(40)] + [(None, {1: 2.0}), (None, {})]
    right = {r.doc_id: r.predicted for r in held_out_predictions(vectors(spark, rows), "lang").collect()}
    assert [right[k] for k in range(41)] == ["ab"[k % 2] for k in range(40)] + ["b"]
    assert right[41] in ("a", "b")
    # The same text twice, both times with a wrong label.
    wrong = [("b", rows[0][1])] + rows[1:] + [("b", rows[0][1])]
    found = {r.doc_id: r.predicted for r in held_out_predictions(vectors(spark, wrong), "lang").collect()}
    assert found[0] == found[42] == "a"


def test_predictions_with_few_labels(spark):
    one = held_out_predictions(vectors(spark, [("a", {1: 1.0}), (None, {1: 1.0}), (None, {2: 1.0})]), "lang")
    assert {r.predicted for r in one.collect()} == {"a"}
    assert held_out_predictions(one.drop("predicted").limit(0), "lang").count() == 0


def test_coordinates_of_small_and_empty_tables(spark):
    docs = vectors(spark, [("a", {1: 3.0, 2: 4.0}), ("a", {1: 3.0, 2: 4.0}), ("b", {7: 2.0}), (None, {}), (None, {3: 0.0})])
    directions = main_directions(docs, 30, 5)
    assert np.allclose(directions.T @ directions, np.eye(5))
    found = {r.doc_id: np.array(r.coords) for r in coordinates(docs, directions).collect()}
    assert [round(float(found[k] @ found[k]), 9) for k in range(5)] == [1, 1, 1, 0, 0]
    assert np.allclose(found[0], found[1]) and abs(found[0] @ found[2]) < 1e-9
    assert main_directions(docs.limit(0), 30, 5).shape == (30, 5)


def test_coordinates_keep_the_most_possible(spark, sf0001):
    docs = similarity.weighted_documents(spark, sf0001)[0]
    table = np.zeros((docs.count(), 1 << 16))
    for row, r in zip(table, docs.collect()):
        row[r.features.indices] = r.features.values / max(np.linalg.norm(r.features.values), 1e-300)
    most = np.linalg.eigvalsh(table @ table.T)[-50:].sum()
    kept = similarity.dense_features(spark, sf0001).select(
        F.sum(F.aggregate("coords", F.lit(0.0), lambda total, x: total + x * x))).first()[0]
    assert 0.98 * most <= kept <= most + 1e-6
