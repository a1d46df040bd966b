"""Train a document classifier from overlapping heuristic labellers.

Each labeller votes "unfit", "fit" or abstains.  Expectation-maximisation
estimates how accurate each one is from their agreements alone, over all
documents, and gives every combination of votes a posterior probability.
Those probabilities are the labels of a linear model over hashed features,
which then scores all documents, also those on which the labellers abstain.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm.store import written
from paperlake.session import scratch_path

# Common English insults; labelled examples teach the model those of other languages.
INSULTS = ["clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash",
           "worthless"]

FEATURES = 1 << 16
TRAINING_ROWS = 20_000


def words_of(text: Column) -> Column:
    """The words of a text: runs without ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def votes(text: Column, quality: Column, toxic: Column) -> dict[str, Column]:
    """Each labeller's vote: 1 unfit, 0 fit, -1 no opinion.

    ``quality`` and ``toxic`` are annotators' flags where there are any.
    """
    text = F.coalesce(text, F.lit(""))
    letters = F.greatest(F.length(F.regexp_replace(text, r"[^\p{L}]+", "")), F.lit(1))
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / letters
    marks = (F.length(text) - F.length(F.translate(text, "#*$%&|<>!", ""))) / F.greatest(F.length(text), F.lit(1))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(x) > 20)
    repeated = 1 - F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1))

    def unfit(when: Column) -> Column:
        return F.when(when, 1).otherwise(-1)

    return {
        "annotated_quality": F.when(quality == 0, 1).when((quality == 1) & (F.coalesce(toxic, F.lit(0)) == 0), 0)
        .otherwise(-1),
        "annotated_toxic": unfit(F.coalesce(toxic, F.lit(0)) == 1),
        "shouting": F.when(capitals > 0.5, 1).when(capitals < 0.15, 0).otherwise(-1),
        "symbols": F.when(marks > 0.04, 1).when(marks < 0.01, 0).otherwise(-1),
        "repetition": F.when(repeated > 0.3, 1).when(repeated == 0, 0).otherwise(-1),
        "insults": unfit(F.lower(text).rlike(rf"\b({'|'.join(INSULTS)})\b")),
        "stuttering": unfit(text.rlike(r"(?:^|\s)(\S+)(?: \1){4}")),
        "no_prose": unfit(~text.rlike(r"[.!?]")),
    }


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit vote tables by expectation-maximisation.

    ``patterns`` has a row per distinct combination of votes and ``counts``
    how many documents cast it.  Returns ``P(vote | class)`` by labeller, class
    and vote (-1, 0, 1), the share of unfit documents, and the posterior
    probability of "unfit" for each pattern.  The first guess is that any vote
    against a document is right, as each labeller looks for another fault.
    """
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    unfit = np.where((patterns == 1).any(axis=1), 0.9, 0.05)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - unfit), counts * unfit])
        share = (weight[1].sum() + 1) / (counts.sum() + 2)
        tables = np.einsum("cp,plv->lcv", weight, cast) + 0.1
        tables /= tables.sum(axis=2, keepdims=True)
        score = np.einsum("plv,lcv->pc", cast, np.log(tables)) + np.log([1 - share, share])
        unfit = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -500, 500)))
    return tables, share, unfit


def features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``features``: hashed words, word beginnings and word ends, at unit length."""

    def terms(words: Column) -> Column:
        return F.flatten(F.array(
            F.array_distinct(F.transform(words, lambda w: F.concat(F.lit("^"), F.lower(F.substring(w, 1, 4))))),
            F.array_distinct(F.transform(words, lambda w: F.concat(F.lit("$"), F.right(w, F.lit(2))))),
            F.array_distinct(F.transform(words, lambda w: F.concat(F.lit("="), F.lower(w))))))

    # The array around the words lets all three uses share one split, also in a filter.
    words = F.array_distinct(words_of(F.col(text_col)))
    docs = docs.withColumn("terms", F.transform(F.array(words), terms)[0])
    docs = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="counts").transform(docs)
    return Normalizer(inputCol="counts", outputCol="features").transform(docs).drop("terms", "counts")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          training_rows: int = TRAINING_ROWS) -> tuple[LogisticRegressionModel | None, dict[str, np.ndarray]]:
    """Estimate the labellers on all documents and fit the scorer.

    ``labels`` has ``id_col``, ``quality`` and ``toxic`` (0, 1 or null) for some
    documents.  The labellers' tables come from the counts of vote patterns of
    all documents: at most three to the number of labellers.  The scorer is
    fitted on about ``training_rows`` documents, chosen by a hash of their id:
    annotated ones, or any where no quality is annotated.  Returns the model,
    or None if there is no document to learn from, and each labeller's table.
    Rows with a null id are not learned from.
    """
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    text = F.col("text")
    cast = votes(text, F.col("quality"), F.col("toxic"))
    unmarked = votes(text, F.lit(None), F.lit(None))
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    plain = written(own.select("id", *[v.cast("tinyint").alias(k) for k, v in unmarked.items()]), "votes")
    annotated = {k: cast[k].cast("tinyint").alias(k) for k in ("annotated_quality", "annotated_toxic")}
    names = list(cast)
    voted = plain.drop(*annotated).join(marks, "id", "left").select(
        "id", F.col("id").isNotNull().alias("named"), F.col("quality").isNotNull().alias("marked"),
        *[annotated.get(k, F.col(k)) for k in names])
    seen = voted.groupBy(*names).agg(F.count("*").alias("n"), *[
        F.sum(F.col(k).cast("long")).alias(k) for k in ("marked", "named")]).collect()
    patterns = np.array([[r[k] for k in names] for r in seen]).reshape(len(seen), len(names))
    tables, _, unfit = posteriors(patterns, np.array([r["n"] for r in seen], float))
    group = "marked" if any(r["marked"] for r in seen) else "named"
    size = sum(r[group] for r in seen)
    if not size:
        return None, dict(zip(names, tables))

    key = F.concat_ws(",", *names)
    known = F.create_map(*chain.from_iterable(
        (F.lit(",".join(map(str, p))), F.lit(float(u))) for p, u in zip(patterns.tolist(), unfit)))
    chosen = (voted.where(group)
              .where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003.0 * training_rows / size)
              .select("id", known[key].alias("unfit")))
    rows = features(own.join(chosen, "id").drop("id")).select("features", "unfit")
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("unfit").alias("weight")),
                              F.struct(F.lit(0.0).alias("label"), (1 - F.col("unfit")).alias("weight"))))
    rows = written(rows.select("features", sides.alias("side")).select("features", "side.*").where("weight > 0.01"),
                   "training")
    model = LogisticRegression(weightCol="weight", regParam=1e-5, maxIter=60, standardization=False).fit(rows)
    # A fitted model holds on to its session and so may not reach the executors; a stored one does not.
    path = scratch_path(docs.sparkSession, "classifier")
    model.save(path)
    return LogisticRegressionModel.load(path), dict(zip(names, tables))


def classify(docs: DataFrame, model: LogisticRegressionModel | None, text_col: str = "text",
             limit: float = 0.5) -> DataFrame:
    """``docs`` with the model's probability of "unfit" and whether to keep the row.

    Null texts count as empty.  Without a model every row stays.
    """
    if model is None:
        return docs.withColumns({"unfit": F.lit(0.0), "kept": F.lit(True)})
    # The row's own columns stay in a struct, where the model's can't clash with them.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    scored = model.transform(features(rows))
    return scored.withColumn("unfit", vector_to_array("probability")[1]).select(
        "row.*", "unfit", (F.col("unfit") < limit).alias("kept"))
