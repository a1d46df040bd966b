"""Terms that become more frequent from one period to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _surprise(observed, row_total, column_total, total):
    """One cell's part of the log-likelihood ratio; an empty cell adds nothing."""
    return F.when(observed > 0, observed * F.ln(observed * total / (row_total * column_total))).otherwise(0.0)


def rising_terms(docs: DataFrame, period: str = "month", words: str = "words", top: int = 10) -> DataFrame:
    """``(period, rank, term, docs, earlier_docs, score)``: each period's ``top`` rising terms.

    A term rises if a greater share of the period's documents holds it than of
    all earlier documents.  The score is the log-likelihood ratio of the two
    shares, rounded to six decimals; equal scores rank by term.  The first
    period has nothing before it and gives no rows, and later periods never
    change those of an earlier one.

    Documents are counted per period and term first.  What follows handles a
    row per term and period, however many documents share a term, and Spark
    keeps each task's best terms only before it ranks them.
    """
    held = (docs.select(period, F.explode(F.array_distinct(words)).alias("term"))
            .groupBy(period, "term").agg(F.count("*").alias("docs")))
    before = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    # One row a period, few enough for a single task.
    sizes = (docs.groupBy(period).agg(F.count("*").alias("size"))
             .withColumn("earlier_size", F.sum("size").over(before)).where("earlier_size > 0"))
    earlier = F.coalesce(F.sum("docs").over(before.partitionBy("term")), F.lit(0))
    a, c, n, m = (F.col(name) for name in ("docs", "earlier_docs", "size", "earlier_size"))
    score = 2 * (_surprise(a, n, a + c, n + m) + _surprise(n - a, n, n + m - a - c, n + m)
                 + _surprise(c, m, a + c, n + m) + _surprise(m - c, m, n + m - a - c, n + m))
    best = Window.partitionBy(period).orderBy(F.desc("score"), "term")
    return (held.withColumn("earlier_docs", earlier).join(sizes, period).where(a * m > c * n)
            .withColumn("score", F.round(score, 6)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top).select(period, "rank", "term", "docs", "earlier_docs", "score"))
