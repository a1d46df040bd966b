"""Term features: tokens, hashed term frequencies, IDF and vocabularies.

Tokens are exactly those of Spark ML's ``Tokenizer`` (computed with
built-in, code-generated string functions) and buckets exactly those of
``HashingTF``:

* tokens are the lower-cased text split at every single ASCII white-space
  character; empty tokens before or between separators are kept, trailing
  ones dropped (``"a\\n\\nb"`` -> ``a, "", b``);
* a bucket is MurmurHash3 x86-32 of the token's UTF-8 bytes, seed 42,
  modulo the width.  ``pmod(hash(t), n)`` is *not* the same function.

Every per-document step works inside the document's row (no shuffle).  The
only aggregations are per bucket or per term; both are partially aggregated
before the exchange, so a bucket or term present in every document costs
one row per task, not one per document.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.operators.sinks import write_features
from paperlake.session import scratch_path

# Width of the hashed term-frequency vector.
NUM_FEATURES = 65536

# Bucket-keyed tables (one row per bucket) are broadcast only while the width
# bounds them to this many rows; wider vectors fall back to a shuffle join.
MAX_BROADCAST_BUCKETS = 1 << 20


def _cols(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


# The ASCII white-space characters that separate tokens: space, TAB, LF, VT, FF, CR.
TOKEN_SEPARATOR = "[ \t\n\u000b\f\r]"


def tokens_of(text) -> Column:
    r"""Spark ML ``Tokenizer`` semantics as built-in, code-generated expressions.

    Lower-case (Java full case mapping, as ``Tokenizer`` uses), then split at
    every single separator.  Like Java's ``String.split``, empty tokens at
    the end are dropped, a text of separators only gives no token and the
    empty text gives one empty token.  ``\z`` anchors at the very end (``$``
    would also match before a final line terminator such as U+2028).
    """
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(F.lower(t), TOKEN_SEPARATOR + "+\\z", "")
    return (F.when((trimmed == "") & (t != ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, TOKEN_SEPARATOR, -1)))


def tokenize(df: DataFrame, input_col: str = "content", output_col: str = "words") -> DataFrame:
    """Add the token array of ``input_col``; equal to ``Tokenizer``'s output."""
    return df.withColumn(output_col, tokens_of(input_col))


def tokenize_with_ml(df: DataFrame, input_col: str = "content", output_col: str = "words") -> DataFrame:
    """The same tokens through Spark ML's ``Tokenizer`` (a Scala UDF)."""
    return Tokenizer(inputCol=input_col, outputCol=output_col).transform(df)


def hash_terms(df: DataFrame, input_col: str = "words", output_col: str = "rawFeatures",
               num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the sparse term-count vector of a token array."""
    return HashingTF(inputCol=input_col, outputCol=output_col,
                     numFeatures=num_features).transform(df)


def term_bucket(df: DataFrame, term_col: str = "term", output_col: str = "idx",
                num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the hash bucket of a single term column."""
    tmp = df.withColumn("__term_arr", F.array(F.col(term_col)))
    hashed = hash_terms(tmp, "__term_arr", "__term_vec", num_features)
    return (hashed
            .withColumn(output_col, F.unwrap_udt(F.col("__term_vec")).indices[0])
            .drop("__term_arr", "__term_vec"))


def vector_indices(vec) -> Column:
    v = F.col(vec) if isinstance(vec, str) else vec
    return F.unwrap_udt(v).indices


def vector_values(vec) -> Column:
    v = F.col(vec) if isinstance(vec, str) else vec
    return F.unwrap_udt(v).values


def vector_entries(vec, value_name: str = "count", as_long: bool = True) -> Column:
    """A sparse vector as ``array<struct<idx int, <value_name>>>``."""
    idx = vector_indices(vec)
    val = vector_values(vec)
    return F.transform(idx, lambda i, k: F.struct(
        i.alias("idx"),
        (val[k].cast("long") if as_long else val[k]).alias(value_name)))


def bucket_counts(docs: DataFrame, keys, text_col: str = "content",
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """``(keys..., idx, count)``: one row per document and bucket it holds."""
    keys = _cols(keys)
    tf = hash_terms(tokenize(docs.select(*keys, text_col), text_col, "__words"),
                    "__words", "__tf", num_features)
    return tf.select(*keys, F.inline(vector_entries("__tf")))


def document_count(docs: DataFrame) -> Column:
    """The number of documents, as a scalar subquery (no driver round trip)."""
    return docs.select(F.count(F.lit(1))).scalar()


def idf(n_docs, doc_freq) -> Column:
    """``ln((N + 1) / (df + 1))``: Spark ML's IDF with no minimum frequency."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    d = F.col(doc_freq) if isinstance(doc_freq, str) else doc_freq
    return F.ln((n + F.lit(1.0)) / (d + F.lit(1.0)))


def fit_idf(counts: DataFrame, n_docs) -> DataFrame:
    """``(idx, doc_freq, idf)`` for every bucket present in some document.

    ``counts`` holds one row per (document, bucket), so counting rows per
    bucket is the document frequency.  ``n_docs`` counts all documents,
    including those without tokens.
    """
    return (counts.groupBy("idx").agg(F.count(F.lit(1)).alias("doc_freq"))
            .select("idx", "doc_freq", idf(n_docs, "doc_freq").alias("idf")))


def _bucket_table(model: DataFrame, num_features: int) -> DataFrame:
    return F.broadcast(model) if num_features <= MAX_BROADCAST_BUCKETS else model


def apply_idf(counts: DataFrame, model: DataFrame, n_docs,
              num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``weight = count * ln((N+1)/(df+1))``; unseen buckets take df 0.

    The model has at most ``num_features`` rows, so it is broadcast and the
    (document, bucket) rows are never shuffled.
    """
    table = _bucket_table(model.select("idx", F.col("doc_freq").alias("__df")), num_features)
    return (counts.join(table, "idx", "left")
            .withColumn("weight", F.col("count") * idf(n_docs, F.coalesce(F.col("__df"), F.lit(0))))
            .drop("__df"))


def tfidf_rows(docs: DataFrame, keys, text_col: str = "content",
               num_features: int = NUM_FEATURES) -> DataFrame:
    """``(keys..., idx, count, weight)`` with IDF fitted on ``docs`` itself."""
    keys = _cols(keys)
    counts = bucket_counts(docs, keys, text_col, num_features)
    n_docs = document_count(docs)
    model = fit_idf(counts, n_docs)
    return apply_idf(counts, model, n_docs, num_features).select(*keys, "idx", "count", "weight")


def write_tfidf_rows(docs: DataFrame, keys, dest: str, text_col: str = "content",
                     num_features: int = NUM_FEATURES) -> None:
    """Write ``(keys..., idx, count, weight)`` rows with IDF fitted on ``docs``.

    The (document, bucket) counts are persisted (memory, spilling to disk)
    for the fit and the weighting and released once the rows are written.
    """
    keys = _cols(keys)
    counts = bucket_counts(docs, keys, text_col, num_features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_docs = document_count(docs)
        model = fit_idf(counts, n_docs)
        (apply_idf(counts, model, n_docs, num_features).select(*keys, "idx", "count", "weight")
         .write.mode("errorifexists").parquet(dest))
    finally:
        counts.unpersist()


# ---------------------------------------------------------------------------
# Vector tables (the written feature table)


def featurize(docs: DataFrame, text_col: str = "content", num_features: int = NUM_FEATURES,
              words_col: str = "words") -> DataFrame:
    """Append ``words``, ``rawFeatures`` and ``features`` (TF-IDF) vectors.

    Fitting IDF is one pass over the corpus whose result is one number per
    bucket; weighting is a second, row-local pass.  Without
    :func:`write_featurized` both passes recompute the tokenize/hash step.
    """
    tf = hash_terms(tokenize(docs, text_col, words_col), words_col, "rawFeatures", num_features)
    model = IDF(inputCol="rawFeatures", outputCol="features").fit(tf)
    return model.transform(tf)


def write_weighted(counted: DataFrame, dest: str, columns: list[str],
                   counts_col: str = "rawFeatures") -> None:
    """Fit IDF on a table of count vectors, weight it and write ``columns``.

    The columns to write are persisted (memory, spilling to disk) for the two
    passes -- IDF fit and weighting -- and released once the table is written;
    a lost executor's blocks are recomputed from the source.
    """
    kept = dict.fromkeys([*(c for c in columns if c != "features"), counts_col])
    counted = counted.select(*kept).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = IDF(inputCol=counts_col, outputCol="features").fit(counted)
        write_features(model.transform(counted), dest, columns)
    finally:
        counted.unpersist()


def write_featurized(docs: DataFrame, dest: str, columns: list[str], text_col: str = "content",
                     num_features: int = NUM_FEATURES) -> None:
    """Hash ``docs`` into term-count vectors, weight them and write ``columns``."""
    tf = hash_terms(tokenize(docs, text_col, "words"), "words", "rawFeatures", num_features)
    write_weighted(tf, dest, columns)


def vector_rows(table: DataFrame, keys, raw_col: str = "rawFeatures",
                weight_col: str = "features") -> DataFrame:
    """Flatten count and weight vectors to ``(keys..., idx, count, weight)``."""
    keys = _cols(keys)
    ri = vector_indices(raw_col)
    rv = vector_values(raw_col)
    wv = vector_values(weight_col)
    entries = F.transform(ri, lambda i, k: F.struct(
        i.alias("idx"), rv[k].cast("long").alias("count"), wv[k].alias("weight")))
    return table.select(*keys, F.inline(entries))


# ---------------------------------------------------------------------------
# Terms and vocabularies


def term_stats(tokens: DataFrame, words_col: str = "words") -> DataFrame:
    """``(term, term_count, doc_freq)`` over a table of token arrays.

    Each document contributes its occurrences and, once per distinct term,
    a document count, through a single explode and a single partially
    aggregated shuffle on ``term``.
    """
    w = F.col(words_col)
    marks = F.concat(
        F.transform(w, lambda t: F.struct(t.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("d"))),
        F.transform(F.array_distinct(w), lambda t: F.struct(t.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("d"))))
    return (tokens.select(F.inline(marks))
            .groupBy("term")
            .agg(F.sum("o").cast("long").alias("term_count"), F.sum("d").cast("long").alias("doc_freq")))


def fit_vocabulary(stats: DataFrame, size: int = NUM_FEATURES, min_df: int = 2) -> DataFrame:
    """``(idx, term, term_count, doc_freq)``: the ``size`` most frequent terms.

    Candidates occur in at least ``min_df`` documents; ties in total count
    are broken by term in code-point order (UTF-8 byte order), so the result
    does not depend on partitioning.  The top-``size`` selection keeps at
    most ``size`` rows per task before merging.
    """
    top = (stats.where(F.col("doc_freq") >= min_df)
           .orderBy(F.desc("term_count"), F.asc("term"))
           .limit(size))
    rank = Window.orderBy(F.desc("term_count"), F.asc("term"))
    return top.select((F.row_number().over(rank) - 1).cast("int").alias("idx"),
                      "term", "term_count", "doc_freq")


def count_vectors(tokens: DataFrame, vocabulary: DataFrame, model_dest: str, words_col: str = "words",
                  output_col: str = "rawFeatures") -> DataFrame:
    """Add each document's counts of the terms of ``vocabulary(idx, term)`` as a sparse vector.

    The vocabulary is stored as a ``CountVectorizerModel`` in ``model_dest``: a
    model of one word gives the folder its description, and the terms, at most
    the vocabulary's size, replace that word without passing through Python.
    """
    CountVectorizerModel.from_vocabulary(["-"], inputCol=words_col, outputCol=output_col).save(model_dest)
    terms = F.sort_array(F.collect_list(F.struct("idx", "term")))["term"]
    vocabulary.agg(terms.alias("vocabulary")).write.mode("overwrite").parquet(f"{model_dest}/data")
    return CountVectorizerModel.load(model_dest).transform(tokens)


def term_counts_in_list(tokens: DataFrame, keys, terms: DataFrame,
                        words_col: str = "words") -> DataFrame:
    """``(keys..., idx, count)`` of a term list with possibly repeated terms.

    A token counts for every list row whose term equals it exactly.  The
    list is joined to the exploded tokens; Spark broadcasts it when its
    statistics show it is small and shuffles otherwise.
    """
    keys = _cols(keys)
    exploded = tokens.select(*keys, F.explode_outer(words_col).alias("__token")).where("__token is not null")
    joined = exploded.join(terms.select("idx", F.col("term").alias("__token")), "__token")
    return joined.groupBy(*keys, "idx").agg(F.count(F.lit(1)).alias("count"))


def fitted_vocabulary(tokens: DataFrame, size: int = NUM_FEATURES, min_df: int = 2,
                      words_col: str = "words") -> DataFrame:
    """``(idx, term, term_count, doc_freq)`` fitted on a table of token arrays."""
    return fit_vocabulary(term_stats(tokens, words_col), size, min_df)


def tfidf(docs: DataFrame, dest: str, columns: list[str], method: str = "hash",
          text_col: str = "content", num_features: int = NUM_FEATURES, min_df: int = 2,
          vocabulary_dest: str | None = None) -> None:
    """Write the TF-IDF feature table of ``docs`` by hashing or by a vocabulary.

    ``method="hash"`` counts tokens per hash bucket; ``method="vocabulary"``
    first fits the ``num_features`` most frequent terms found in at least
    ``min_df`` documents, stores them in ``vocabulary_dest`` and counts those.
    ``columns`` may use ``words``, ``rawFeatures`` and ``features``.  Neither
    place may exist yet.
    """
    if method == "hash":
        write_featurized(docs, dest, columns, text_col, num_features)
        return
    if method != "vocabulary":
        raise ValueError(f"unknown method {method!r}; use 'hash' or 'vocabulary'")
    if vocabulary_dest is None:
        raise ValueError("the vocabulary method needs vocabulary_dest")
    spark, tokens = docs.sparkSession, tokenize(docs, text_col, "words")
    fitted_vocabulary(tokens, num_features, min_df).write.parquet(vocabulary_dest)
    counted = count_vectors(tokens, spark.read.parquet(vocabulary_dest), scratch_path(spark, "vocabulary-model"))
    write_weighted(counted, dest, columns)
