"""Multivariate quality rules: robust outliers among document statistics.

Documents of one language and source are compared by a vector of transformed
statistics.  The centre and spread of a group come from the minimum covariance
determinant (MCD): the majority of documents that lies closest together, found
by concentration steps.  Documents far from it by Mahalanobis distance go.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.store import written

SYMBOLS = "#*$%&|<>"
# Transformed statistics, the width of a cell of the grid that summarizes them,
# and the least standard deviation that a group is given.
MEASURES = {"word_length": (0.1, 0.12), "symbol_share": (0.05, 0.05), "line_repeats": (0.05, 0.1),
            "word_repeats": (0.05, 0.1)}
# Squared distance that one in a million normal vectors of four parts exceeds.
FARTHEST = 33.4
KEPT_SHARE = 0.75
STEPS = 5


def _bound(value: Column, use) -> Column:
    """``use`` a computed array by name, so that it is computed once a row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which occurs at least twice."""

    def count(windows: Column) -> Column:
        again = F.filter(F.transform(windows, lambda x, i: F.when(
            (i > 0) & (x["h"] == F.get(windows, i - 1)["h"]), F.array(x["i"], F.get(windows, i - 1)["i"]))),
            lambda x: x.isNotNull())
        return _bound(F.array_distinct(F.flatten(again)), lambda at: F.size(F.array_distinct(F.flatten(
            F.array(at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2))))))

    def windows(w: Column) -> Column:
        return F.sort_array(F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))

    return F.when(F.size(words) < 4, 0).otherwise(_bound(_bound(words, windows), count))


def statistics(text: Column) -> dict[str, Column]:
    """Word, symbol, line and repetition counts of whole texts; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts, ``base_failed`` and the transformed statistics."""
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    docs = docs.select("*", words.alias("_words"), *[c.alias(k) for k, c in statistics(F.col(text_col)).items()])
    docs = docs.withColumn("n_words", F.size("_words").cast("long"))
    docs = docs.withColumn("n_repeat_words", _repeated_words(F.col("_words")).cast("long")).drop("_words")
    some = F.greatest("n_words", F.lit(1))
    return docs.select(
        "*", ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.log((F.col("word_chars") + 1) / some).alias("word_length"),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbol_share"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("line_repeats"),
        (F.col("n_repeat_words") / some).alias("word_repeats"))


def _cells(docs: DataFrame, group: list[str]) -> DataFrame:
    """Counts, sums and products of the vectors in each cell of a grid.

    Their number is bounded by the grid and not by the documents, so a group
    with most of the corpus is as easy to work on as any other.
    """
    names = list(MEASURES)
    products = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
    return docs.groupBy(*group, *[F.floor(F.least(F.col(m), F.lit(8.0)) / w).alias(f"cell_{m}")
                                  for m, (w, _) in MEASURES.items()]).agg(
        F.count("*").alias("n"), *[F.sum(m).alias(f"s_{m}") for m in names],
        *[F.sum(F.col(a) * F.col(b)).alias(f"p_{a}_{b}") for a, b in products])


def _estimate(cells: DataFrame, group: list[str]) -> DataFrame:
    """Mean and the Cholesky factor of the covariance of each group of cells."""
    names = list(MEASURES)
    sums = [c for c in cells.columns if c == "n" or c.startswith(("s_", "p_"))]
    fit = cells.groupBy(*group).agg(*[F.sum(c).alias(c) for c in sums])
    fit = fit.select(*group, *[(F.col(f"s_{m}") / F.col("n")).alias(f"mean_{m}") for m in names],
                     *[(F.col(c) / F.col("n")).alias(c) for c in sums if c.startswith("p_")])
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            value = F.col(f"p_{a}_{b}") - F.col(f"mean_{a}") * F.col(f"mean_{b}")
            value = reduce(lambda x, k: x - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}"), names[:j], value)
            least = F.lit(MEASURES[a][1] ** 2)
            fit = fit.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(value, least)) if a == b
                                 else value / F.col(f"l_{b}_{b}"))
    return fit.select(*group, *[c for c in fit.columns if c.startswith(("mean_", "l_"))])


def _distance(point: dict[str, Column]) -> Column:
    """Squared Mahalanobis distance by forward substitution."""
    solved: dict[str, Column] = {}
    for a in MEASURES:
        value = reduce(lambda x, k: x - F.col(f"l_{a}_{k}") * solved[k], solved, point[a] - F.col(f"mean_{a}"))
        solved[a] = value / F.col(f"l_{a}_{a}")
    return reduce(lambda x, y: x + y, [v * v for v in solved.values()])


def robust_estimates(docs: DataFrame, group: list[str]) -> DataFrame:
    """MCD centre and spread of each group, from vectors made by :func:`measured`.

    Concentration steps start at the group's median cell by distance from the
    plain estimate and each keep the closest ``KEPT_SHARE`` of the documents.
    """
    cells = written(_cells(docs, group), "cells")
    fit = _estimate(cells, group)
    centre = {m: F.col(f"s_{m}") / F.col("n") for m in MEASURES}
    same = reduce(lambda x, y: x & y, [F.col(f"f.{g}").eqNullSafe(F.col(f"c.{g}")) for g in group])
    for _ in range(STEPS):
        near = cells.alias("c").join(fit.alias("f"), same).select("c.*", _distance(centre).alias("away"))
        order = Window.partitionBy(*group).orderBy("away", *[f"cell_{m}" for m in MEASURES])
        near = near.select("*", (F.sum("n").over(order) - F.col("n")).alias("before"),
                           F.sum("n").over(Window.partitionBy(*group)).alias("all"))
        fit = written(_estimate(near.where(F.col("before") < KEPT_SHARE * F.col("all")), group), "estimates")
    return fit


def outliers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             source_col: str = "source", farthest: float = FARTHEST) -> DataFrame:
    """Counts, squared distance and verdict of every row of ``docs``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half
    of their words in repeated three-word windows; they take no part in the
    estimates.  ``kept`` is false for them and for documents whose squared
    distance exceeds ``farthest``.

    Null texts count as empty.  Null languages and sources form groups of
    their own.  Rows with null or repeated ids are judged one by one.  Other
    columns are not read.
    """
    own = docs.select(F.col(id_col).alias(id_col), F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source"),
                      F.col(text_col).alias("_text"))
    rows = written(measured(own, "_text").drop("_text"), "measures")
    fit = robust_estimates(rows.where("not base_failed"), ["_lang", "_source"])
    same = F.col("f._lang").eqNullSafe(F.col("r._lang")) & F.col("f._source").eqNullSafe(F.col("r._source"))
    away = F.when(~F.col("base_failed"), _distance({m: F.col(m) for m in MEASURES}))
    return (rows.alias("r").join(fit.alias("f"), same, "left")
            .select(f"r.{id_col}", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    away.alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= farthest)))
