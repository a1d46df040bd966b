"""Bounded-memory summaries computed per task and merged with Spark.

``heavy_hitters`` uses Spark's ``approx_top_k`` aggregate, a frequent-items
sketch kept per task (at most ``tracked`` counters) and merged across tasks
in the JVM.  Its estimates are within ``3.5 / tracked`` of the total count
of the true counts, in either direction; ``tracked`` is chosen so that this
is below the requested ``error``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(tokens: DataFrame, words_col: str = "words", share: float = 0.001,
                  error: float = 0.00005) -> DataFrame:
    """``(term, est_count)`` of terms holding about ``share`` of all tokens.

    Estimates are within ``error * T`` of the true counts (``T`` = all
    tokens).  A term is reported when its estimate reaches
    ``(share - error) * T``: every term at or above ``share * T`` is
    reported and none below ``(share - 2 * error) * T``.  One pass over the
    tokens; each task keeps one sketch, and the single merged sketch is
    bounded by ``tracked`` counters whatever the corpus size.
    """
    threshold = share - error
    k = int(math.ceil(1.0 / threshold))
    tracked = max(k, int(math.ceil(4.0 / error)))
    summary = (tokens.select(F.explode_outer(words_col).alias("term")).where("term is not null")
               .agg(F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top"),
                    F.count(F.lit(1)).alias("total")))
    return (summary.select(F.inline("top"), "total")
            .where(F.col("count") >= F.lit(threshold) * F.col("total"))
            .select(F.col("item").alias("term"), F.col("count").cast("double").alias("est_count")))
