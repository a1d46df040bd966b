"""Jobs over the extracted-text store: reading, clean-up, tokens and TF-IDF.

The corpus is the ``text_files`` table, a whole-file scan of the store.
Documents are the files the featurization job reads (see
:mod:`paperlake.sources.documents`).  Every job returns a DataFrame; jobs
that produce the feature table also write it, as Parquet, to a new folder
under ``spark.checkpoint.dir`` and return rows read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlake.functions.text import (LIGATURE_CLASS, QUOTE_CLASS, clean_text, count_matches,
                                      expand_ligatures, strip_quotes)
from paperlake.operators import features as feat
from paperlake.operators import trends
from paperlake.operators.sketches import heavy_hitters
from paperlake.plans.config import TEXT_ROOT, setting
from paperlake.session import materialize, scratch_path
from paperlake.sources.documents import is_document, read_documents, read_text_folder, sample_by_suffix
from paperlake.sources.tables import read_table, spread

NUM_FEATURES = feat.NUM_FEATURES


def text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(filename, content)`` of every document, spread over all cores."""
    docs = read_documents(text_files(spark, data_dir), setting(spark, TEXT_ROOT))
    return spread(docs)


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(filename, content, words)``."""
    return feat.tokenize(corpus(spark, data_dir))


# ---------------------------------------------------------------------------
# Reading and clean-up


def read_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: one row per ``folder/*.txt`` file with its whole text."""
    return read_documents(text_files(spark, data_dir), setting(spark, TEXT_ROOT))


def sample_by_suffix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-in-ten sample: documents whose name ends in ``9.txt``."""
    return sample_by_suffix(read_documents_job(spark, data_dir))


def expand_ligatures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored text file with ligature characters written as letters."""
    files = text_files(spark, data_dir)
    return files.select("path", expand_ligatures("content").alias("content"))


def strip_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored text file with ASCII quotes deleted."""
    files = text_files(spark, data_dir)
    return files.select("path", strip_quotes("content").alias("content"))


def cleanup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents still holding ligatures or ASCII quotes, and the effect of clean-up."""
    docs = read_documents_job(spark, data_dir)
    return (docs
            .where(F.col("content").rlike("[ﬀ-ﬆ\"']"))
            .select("filename",
                    count_matches("content", LIGATURE_CLASS).alias("ligatures"),
                    count_matches("content", QUOTE_CLASS).alias("quotes"),
                    F.length("content").cast("long").alias("chars_before"),
                    F.length(clean_text("content")).cast("long").alias("chars_after")))


# ---------------------------------------------------------------------------
# Tokens and hashed term frequencies


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: ``(filename, pos, token)``."""
    toks = corpus_tokens(spark, data_dir)
    return toks.select("filename", F.posexplode_outer("words").alias("pos", "token")).where("pos is not null") \
        .select("filename", F.col("pos").cast("int"), "token")


def hashing_tf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(filename, idx, count)``: tokens per bucket of a 65,536-wide vector."""
    return feat.bucket_counts(corpus(spark, data_dir), "filename", "content", NUM_FEATURES)


def corpus_idf_model(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    docs = corpus(spark, data_dir) if docs is None else docs
    counts = feat.bucket_counts(docs, "filename", "content", NUM_FEATURES)
    return feat.fit_idf(counts, feat.document_count(docs))


def fit_idf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(idx, doc_freq, idf)`` of every bucket present in the corpus."""
    return corpus_idf_model(spark, data_dir)


def shared_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return spread(docs.where(F.col("text").isNotNull()))


def apply_idf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the shared ``documents`` table with the text store's IDF model.

    The model (at most one row per bucket) is fitted on the text store and
    broadcast; the applied documents never change it.
    """
    docs = corpus(spark, data_dir)
    model = corpus_idf_model(spark, data_dir, docs)
    n_docs = feat.document_count(docs)
    counts = feat.bucket_counts(shared_documents(spark, data_dir), "doc_id", "text", NUM_FEATURES)
    return feat.apply_idf(counts, model, n_docs, NUM_FEATURES).select("doc_id", "idx", "count", "weight")


# ---------------------------------------------------------------------------
# The feature table


FEATURE_COLUMNS = ["content", "filename", "words", "rawFeatures", "features"]


def write_corpus_features(spark: SparkSession, docs: DataFrame, name: str, dest: str | None = None) -> str:
    """Featurize ``docs`` and write the five-column feature table; return its path.

    The table goes to ``dest``, which must not exist yet, or to a new folder.
    """
    dest = dest or scratch_path(spark, name)
    feat.write_featurized(docs, dest, FEATURE_COLUMNS, "content", NUM_FEATURES)
    return dest


def featurize_corpus(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """The batch featurization job: hashed TF-IDF of the corpus, written as Parquet.

    Returns the written table as ``(filename, idx, count, weight)`` rows,
    zero weights of buckets present in every document included.
    """
    dest = write_corpus_features(spark, corpus(spark, data_dir), "features", dest)
    return feat.vector_rows(spark.read.parquet(dest), "filename")


def featurize_text_folder(spark: SparkSession, folder: str, dest: str) -> DataFrame:
    """Featurize the text files of a live folder and write the feature table to ``dest``.

    File names are kept as they are.  Fails if ``dest`` exists.  Returns the
    table as ``(filename, idx, count, weight)`` rows.
    """
    docs = spread(read_text_folder(spark, folder))
    return feat.vector_rows(spark.read.parquet(write_corpus_features(spark, docs, "", dest)), "filename")


def vector_table(table: DataFrame) -> DataFrame:
    """The five-column feature table with each vector as an array of indices and one of values."""
    return table.select(
        "content", "filename", "words",
        feat.vector_indices("rawFeatures").alias("raw_indices"),
        feat.vector_values("rawFeatures").alias("raw_values"),
        feat.vector_indices("features").alias("feature_indices"),
        feat.vector_values("features").alias("feature_values"))


def feature_table(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """The written five-column feature table with vectors as index/value arrays."""
    return vector_table(spark.read.parquet(
        write_corpus_features(spark, corpus(spark, data_dir), "features", dest)))


def featurize_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize the ``*9.txt`` sample only, with IDF fitted on the sample alone."""
    docs = spread(sample_by_suffix(read_documents_job(spark, data_dir)))
    dest = write_corpus_features(spark, docs, "features-sample")
    return feat.vector_rows(spark.read.parquet(dest), "filename")


def tfidf_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed TF-IDF after the extractor's clean-up of ligatures and quotes."""
    docs = corpus(spark, data_dir).select("filename", clean_text("content").alias("content"))
    dest = scratch_path(spark, "cleaned-features")
    feat.write_tfidf_rows(docs, "filename", dest, "content", NUM_FEATURES)
    return spark.read.parquet(dest)


def featurize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed TF-IDF of the shared ``documents`` table, keyed by ``doc_id``."""
    docs = shared_documents(spark, data_dir)
    dest = scratch_path(spark, "document-features")
    feat.write_featurized(docs, dest, ["doc_id", "rawFeatures", "features"], "text", NUM_FEATURES)
    return feat.vector_rows(spark.read.parquet(dest), "doc_id")


# ---------------------------------------------------------------------------
# Vocabularies


def corpus_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.term_stats(corpus_tokens(spark, data_dir))


def fit_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 65,536 most frequent terms found in two or more documents."""
    return feat.fit_vocabulary(corpus_term_stats(spark, data_dir), NUM_FEATURES, 2)


def write_vocabulary_features(spark: SparkSession, data_dir: str, dest: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit a vocabulary on the corpus and write the feature table that counts its terms.

    The vocabulary (the 65,536 most frequent terms in two or more documents)
    replaces the hash buckets; the table has the same five columns.  It goes to
    ``dest``, which must not exist yet, or to a new folder.  Returns the stored
    table and vocabulary.
    """
    dest, vocabulary = dest or scratch_path(spark, "vocabulary-features"), scratch_path(spark, "vocabulary")
    feat.tfidf(corpus(spark, data_dir), dest, FEATURE_COLUMNS, "vocabulary", vocabulary_dest=vocabulary)
    return spark.read.parquet(dest), spark.read.parquet(vocabulary)


def vocabulary_feature_table(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """The feature table of the vocabulary method, with vectors as index/value arrays."""
    return vector_table(write_vocabulary_features(spark, data_dir, dest)[0])


def featurize_corpus_vocabulary(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """TF-IDF over a fitted vocabulary instead of hash buckets.

    Writes the feature table and returns it as ``(filename, idx, term, count,
    weight)`` rows.
    """
    table, vocabulary = write_vocabulary_features(spark, data_dir, dest)
    # The vocabulary has at most 65,536 rows.
    return feat.vector_rows(table, "filename").join(F.broadcast(vocabulary.select("idx", "term")), "idx").select(
        "filename", "idx", "term", "count", "weight")


def top_terms_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-weighted vocabulary terms of each document.

    A document has at most one row per vocabulary term, so each window
    partition is bounded by the vocabulary size.
    """
    rows = featurize_corpus_vocabulary(spark, data_dir)
    order = Window.partitionBy("filename").orderBy(F.desc("weight"), F.asc("term"))
    return (rows.select("filename", "term", "weight", F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= 10)
            .select("filename", F.col("rank").cast("int"), "term", "weight"))


def vocab_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vocab_terms").select(F.col("idx").cast("long"), "term")


def count_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, occurrences of each curated vocabulary row's term."""
    tokens = corpus_tokens(spark, data_dir)
    return feat.term_counts_in_list(tokens, "filename", vocab_terms(spark, data_dir)) \
        .select("filename", "idx", F.col("count").cast("long"))


def curated_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights over the curated vocabulary: the counts, weighted by how rare each row's term is."""
    counts = materialize(spark, count_vectors_job(spark, data_dir), "curated-counts")
    model = feat.fit_idf(counts, feat.document_count(read_documents_job(spark, data_dir)))
    return counts.join(model, "idx").select("filename", "idx", "count", (F.col("count") * F.col("idf")).alias("weight"))


def vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the share of its tokens found in the curated list."""
    tokens = corpus_tokens(spark, data_dir)
    listed = vocab_terms(spark, data_dir).select(F.col("term").alias("token")).distinct() \
        .withColumn("listed", F.lit(1))
    exploded = tokens.select("filename", F.explode_outer("words").alias("token"))
    agg = (exploded.join(listed, "token", "left")
           .groupBy("filename")
           .agg(F.count("token").alias("tokens"), F.count("listed").alias("covered")))
    return agg.select("filename", "tokens", "covered",
                      F.when(F.col("tokens") > 0, F.col("covered") / F.col("tokens")).alias("share"))


# ---------------------------------------------------------------------------
# Corpus profiling


def corpus_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = corpus_tokens(spark, data_dir)
    return feat.hash_terms(toks, "words", "rawFeatures", NUM_FEATURES)


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: characters, tokens, empty tokens, distinct terms and buckets."""
    tf = corpus_tf(spark, data_dir)
    return tf.select(
        "filename",
        F.length("content").cast("long").alias("chars"),
        F.size("words").cast("long").alias("tokens"),
        F.size(F.filter("words", lambda t: t == "")).cast("long").alias("empty_tokens"),
        F.size(F.array_distinct("words")).cast("long").alias("distinct_terms"),
        F.size(feat.vector_indices("rawFeatures")).cast("long").alias("buckets"))


def corpus_marks(tf: DataFrame) -> DataFrame:
    """Per-document marks, aggregated once by ``(kind, term, idx)``.

    Every document emits one ``kind 0`` row with its sizes, one ``kind 1``
    row per distinct term with its occurrences, and one ``kind 2`` row per
    bucket it holds.  A single explode and a single partially aggregated
    shuffle then give corpus totals (kind 0), per-term counts and document
    frequencies (kind 1) and per-bucket document frequencies (kind 2), so
    profiling reads and tokenizes the corpus once.
    """
    words = F.col("words")
    idx = feat.vector_indices("rawFeatures")

    def mark(kind, term=None, bucket=None, occ=None, n=None, e=None, b=None):
        return F.struct(F.lit(kind).alias("kind"),
                        (term if term is not None else F.lit(None).cast("string")).alias("term"),
                        (bucket if bucket is not None else F.lit(None).cast("int")).alias("idx"),
                        (occ if occ is not None else F.lit(0)).cast("long").alias("occ"),
                        (n if n is not None else F.lit(0)).cast("long").alias("n"),
                        (e if e is not None else F.lit(0)).cast("long").alias("e"),
                        (b if b is not None else F.lit(0)).cast("long").alias("b"))

    doc = F.array(mark(0, n=F.size(words), e=F.size(F.filter(words, lambda t: t == "")), b=F.size(idx)))
    occurrences = F.transform(words, lambda t: mark(1, term=t, occ=F.lit(1)))
    distinct = F.transform(F.array_distinct(words), lambda t: mark(1, term=t))
    buckets = F.transform(idx, lambda i: mark(2, bucket=i))
    marks = tf.select(F.inline(F.concat(doc, occurrences, distinct, buckets)))
    return (marks.groupBy("kind", "term", "idx")
            .agg(F.sum("occ").alias("occ"),
                 F.sum(F.when(F.col("kind") != 1, 1).otherwise(F.when(F.col("occ") == 0, 1).otherwise(0)))
                 .cast("long").alias("docs"),
                 F.sum("n").alias("n"), F.sum("e").alias("e"), F.sum("b").alias("b"),
                 F.sum(F.when((F.col("kind") == 0) & (F.col("n") == 0), 1).otherwise(0)).alias("z")))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row sizing the corpus: documents, tokens, terms and bucket use."""
    m = corpus_marks(corpus_tf(spark, data_dir))
    kind0, kind1, kind2 = (F.col("kind") == 0), (F.col("kind") == 1), (F.col("kind") == 2)
    return m.agg(
        F.coalesce(F.sum(F.when(kind0, F.col("docs"))), F.lit(0)).cast("long").alias("documents"),
        F.coalesce(F.sum(F.when(kind0, F.col("z"))), F.lit(0)).cast("long").alias("empty_documents"),
        F.coalesce(F.sum(F.when(kind0, F.col("n"))), F.lit(0)).cast("long").alias("tokens"),
        F.coalesce(F.sum(F.when(kind0, F.col("e"))), F.lit(0)).cast("long").alias("empty_tokens"),
        F.count(F.when(kind1, 1)).cast("long").alias("distinct_terms"),
        F.count(F.when(kind2, 1)).cast("long").alias("buckets_used"),
        F.coalesce(F.sum(F.when(kind0, F.col("b"))), F.lit(0)).cast("long").alias("pairs"),
        F.max(F.when(kind2, F.col("docs"))).cast("long").alias("max_doc_freq"))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct term with its bucket, total count and document frequency."""
    stats = corpus_term_stats(spark, data_dir)
    return feat.term_bucket(stats, "term", "idx", NUM_FEATURES) \
        .select("term", F.col("idx").cast("int"), "term_count", "doc_freq")


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets shared by two or more distinct terms.

    Term counts and bucket document frequencies come from the same
    aggregated marks, so the corpus is tokenized once.
    """
    m = corpus_marks(corpus_tf(spark, data_dir))
    terms = feat.term_bucket(m.where(F.col("kind") == 1).select("term", "occ"), "term", "idx", NUM_FEATURES)
    shared = (terms.groupBy("idx")
              .agg(F.count(F.lit(1)).alias("n_terms"), F.sum("occ").cast("long").alias("term_count"))
              .where(F.col("n_terms") >= 2))
    bucket_df = m.where(F.col("kind") == 2).select(F.col("idx").cast("int"), F.col("docs").alias("doc_freq"))
    return shared.join(bucket_df, "idx").select("idx", "n_terms", "term_count", "doc_freq")


def month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, documents, bytes and tokens per month folder of the text store."""
    files = text_files(spark, data_dir).select("month", "path", "length", "content")
    doc = is_document("path", "length", setting(spark, TEXT_ROOT))
    marked = files.select("month", "length", doc.alias("is_doc"),
                          F.when(doc, F.col("content")).otherwise(F.lit("")).alias("content"))
    toks = feat.tokenize(spread(marked))
    return (toks.groupBy("month")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.when(F.col("is_doc"), 1)).alias("documents"),
                 F.sum("length").cast("long").alias("bytes"),
                 F.sum(F.when(F.col("is_doc"), F.size("words")).otherwise(0)).cast("long").alias("tokens")))


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms of each month that its papers use more than all earlier ones."""
    files = text_files(spark, data_dir)
    docs = files.where(is_document("path", "length", setting(spark, TEXT_ROOT)))
    return trends.rising_terms(feat.tokenize(spread(docs.select("month", clean_text("content").alias("content")))))


def distinct_terms_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard error) of distinct terms."""
    toks = corpus_tokens(spark, data_dir)
    return (toks.select(F.explode_outer("words").alias("term")).where("term is not null")
            .agg(F.approx_count_distinct("term", 0.01).cast("double").alias("estimate")))


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms holding at least 0.1% of all tokens, from bounded per-task summaries."""
    return heavy_hitters(corpus_tokens(spark, data_dir), "words", share=0.001, error=0.00005)


def doc_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of document length in tokens, per month."""
    files = text_files(spark, data_dir)
    docs = files.where(is_document("path", "length", setting(spark, TEXT_ROOT))).select("month", "content")
    toks = feat.tokenize(spread(docs))
    q = F.percentile_approx(F.size("words"), [0.5, 0.9, 0.99], 10000)
    return (toks.groupBy("month")
            .agg(F.count(F.lit(1)).alias("documents"), q.alias("q"))
            .select("month", "documents",
                    F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99")))
