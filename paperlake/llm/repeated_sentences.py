"""Remove passages that other documents hold already, by runs of sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.store import written

# Characters besides white space, about twenty words, from which repeated sentences count as a passage.
LENGTH = 100
# Most sentences of a run.
SPAN = 8


def without_repeated_sentences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                               length: int = LENGTH, span: int = SPAN) -> DataFrame:
    """``(id, text, n_sentences, n_removed)`` for every document.

    A run of sentences begins at every sentence and is as short as it can be with
    ``length`` characters, white space not counted; one long sentence may be
    enough.  Where ``span`` sentences are still shorter there is no run.  A
    sentence goes if it lies in a run that occurs earlier: in a document with a
    smaller id, or further up in the same one.  Shorter repetitions, such as one
    line that many documents have, and parts of sentences stay.

    Runs are compared without regard to case and white space.  Sentences end
    at a period, question or exclamation mark before white space, or at a line
    break; what is kept stays as it was written.

    Null texts stay null and count no sentences, like empty ones.  Rows with
    the same id are one document if their texts are equal; rows with a null id
    are left out.  Other columns are not read.
    """
    own = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cut = r"(?<=[.!?]\s)(?=\S)|(?<=\n)(?=[^\n])"
    sentences = F.filter(F.split(F.coalesce("text", F.lit("")), cut), lambda s: F.length(s) > 0)
    plain = F.transform(sentences, lambda s: F.lower(F.regexp_replace(s, r"\s+", "")))
    hashes = own.select("id", F.transform(plain, lambda s: F.struct(
        F.xxhash64(s).alias("key"), F.length(s).alias("length"))).alias("s"))
    none = F.struct(F.lit(0).alias("size"), F.lit(0).alias("length"), F.lit(0).cast("bigint").alias("key"))
    runs = F.transform("s", lambda x, i: F.struct(i.alias("at"), F.aggregate(
        F.slice("s", i + 1, span), none, lambda run, s: F.when(run["length"] >= length, run).otherwise(F.struct(
            (run["size"] + 1).alias("size"), (run["length"] + s["length"]).alias("length"),
            F.xxhash64(run["key"], s["key"]).alias("key")))).alias("run")))
    spans = (hashes.select("id", F.explode(runs).alias("x")).select("id", "x.at", "x.run.*")
             .where(F.col("length") >= length).drop("length"))
    first = (spans.groupBy("key").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    # Written first, so that Spark can split the places of a run that very many documents hold.
    first = written(first, "repeated_runs")
    again = (spans.join(first, "key").where(F.struct("id", "at") > F.col("first"))
             .groupBy("id").agg(F.collect_set(F.struct("at", "size")).alias("again")))
    rows = own.dropDuplicates(["id", "text"]).join(again, "id", "left").select(
        "id", "text", sentences.alias("sentences"), "again")
    covered = F.coalesce(F.array_distinct(F.flatten(F.transform(
        "again", lambda a: F.sequence(a["at"], a["at"] + a["size"] - 1)))), F.array().cast("array<int>"))
    rows = rows.select("id", "text", "sentences", F.array_except(
        F.when(F.size("sentences") > 0, F.sequence(F.lit(0), F.size("sentences") - 1)).otherwise(
            F.array().cast("array<int>")), covered).alias("kept"))
    text = F.array_join(F.transform("kept", lambda i: F.get("sentences", i)), "")
    return rows.select(F.col("id").alias(id_col), F.when(F.col("text").isNotNull(), text).alias(text_col),
                       F.size("sentences").cast("long").alias("n_sentences"),
                       (F.size("sentences") - F.size("kept")).cast("long").alias("n_removed"))
