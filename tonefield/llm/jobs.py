"""Jobs over a folder of tables: ``job(spark, root) -> DataFrame``.

``root`` holds ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings``
and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.llm import centroid_clusters, chat_format, decontamination, hidden_markov, html_extraction
from tonefield.llm import license_scan, license_templates, mixing, near_duplicates, quality_rules, sharding
from tonefield.llm import token_counts, toxicity
from tonefield.llm.texts import word_count

SHARDS = 40
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3
CLUSTERS, CLUSTER_ROUNDS = 40, 5
FOLDS, LANGUAGE_FOLD, TOXICITY_FOLD = 5, 1, 0


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(doc_id: str = "doc_id") -> Column:
    """A fixed fold of a document: a checksum of its id, modulo FOLDS."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % FOLDS


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a hidden Markov model that learns from four folds."""
    return hidden_markov.score_texts(read(spark, root, "documents"), fold() != LANGUAGE_FOLD)


def edited_token_counts(docs: DataFrame, edits: Column, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents before and after their edits.

    ``vocabulary`` defaults to ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    edited = token_counts.edited_trees(token_counts.token_trees(docs, path), edits, path)
    return edited.select("doc_id", "n_tokens_before", "n_tokens", F.char_length("text").cast("long").alias("n_chars"),
                         "n_chars_encoded")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures of all documents and whether they pass the quality rules."""
    verdicts = quality_rules.quality_verdicts(read(spark, root, "documents"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return verdicts.withColumn("base_failed", base_failed).withColumn("kept", F.col("kept") & ~F.col("base_failed"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted text."""
    turns = chat_format.formatted_turns(conversations, chat_format.text_part(F.col("text")))
    return chat_format.conversation_digests(turns)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal row counts and equal mixture."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.interleaved_shards(docs, SHARDS, F.struct("doc_id", "text_crc32"), F.col("source"))
    return placed.select("row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes."""
    docs = read(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mixing.mixed_repeats(docs, SOURCE_WEIGHTS, MAX_EPOCHS, F.col("doc_id"), F.col("source"), F.col("words"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.ToxicityModel:
    """Dictionaries and calibration from the labelled documents of four folds."""
    return toxicity.train_toxicity(toxicity.labelled_sample(docs.where(fold() != TOXICITY_FOLD), read(spark, root, "labels")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents."""
    docs = read(spark, root, "documents")
    scores = toxicity.toxicity_scores(docs, toxicity_model(spark, docs, root))
    return scores.select("doc_id", (fold() == TOXICITY_FOLD).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return decontamination.contaminated_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of each web page."""
    return html_extraction.extracted_pages(read(spark, root, "pages"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"), shingle_words=2)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 40 centroids of each embedding."""
    order = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return centroid_clusters.centroid_clusters(read(spark, root, "embeddings"), order, CLUSTERS, CLUSTER_ROUNDS)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return license_scan.license_scan(read(spark, root, "documents"), license_templates.PHRASES, license_templates.NOTICES)
