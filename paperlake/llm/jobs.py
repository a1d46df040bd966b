"""Training-data jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm import language_model
from paperlake.llm.leaks import leaks
from paperlake.llm.main_text import extract_main_text
from paperlake.llm.near_duplicates import near_duplicates
from paperlake.llm.outliers import outliers
from paperlake.llm.packing import pack
from paperlake.llm.repeated_bytes import without_repeated_bytes
from paperlake.llm.repeated_sentences import without_repeated_sentences
from paperlake.llm.token_files import read_token_files, write_token_files
from paperlake.llm.toxicity import toxicity
from paperlake.llm.weak_labels import classify, train
from paperlake.sources.tables import read_table


def document_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether they are normal for its language and source."""
    return outliers(read_table(spark, data_dir, "documents"))


def fit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being unfit for training, and whether it stays."""
    docs = read_table(spark, data_dir, "documents")
    model, _ = train(docs, read_table(spark, data_dir, "labels"))
    return classify(docs.select("doc_id", "text"), model).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token files and read back each one's place and checksum."""
    stored = read_token_files(write_token_files(read_table(spark, data_dir, "documents")))
    return stored.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training windows; one row per piece with its checksum."""
    return pack(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, also when reworded with other numbers and names."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of sentences that an earlier one holds."""
    return without_repeated_sentences(read_table(spark, data_dir, "documents"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by a model trained on six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"),
        "base_score", "score")


def documents_without_copied_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return without_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
