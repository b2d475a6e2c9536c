"""From raw documents to training shards.

``run(spark, sf_dir)`` passes the table ``documents`` through STAGES: toxic texts go, one
document of each near-duplicate group stays, documents that hold benchmark passages go,
sources are mixed to their weights, and the result is dealt into shards.  Each stage's
table is written as Parquet and read again by the next.

Every stage accepts null and repeated values in any column, empty tables and further
columns, which it passes on.  Rows are told apart by ``doc_id``, and those without one by
their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.llm import decontamination, jobs, mixing, near_duplicates, sharding, toxicity
from tonefield.llm.scratch import Scratch
from tonefield.llm.texts import word_count


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't predict to be toxic."""
    scores = toxicity.toxicity_scores(_named(docs), jobs.toxicity_model(spark, docs, sf_dir))
    return _without(docs, scores.where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles, and one row
    of each document."""
    rows = _keyed(docs)
    repeated = rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
    rows = rows.join(repeated, "doc_id", "left_anti").unionByName(
        rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return _without(rows.select("row.*"), near_duplicates.near_duplicates(_named(docs)).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = decontamination.contaminated_documents(_named(docs), jobs.read(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    mixed = mixing.mixed_repeats(docs, jobs.SOURCE_WEIGHTS, jobs.MAX_EPOCHS, _document_key(), F.col("source"),
                                 word_count(F.col("text")))
    return mixed.where("repeats > 0").select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and their place in it."""
    placed = sharding.interleaved_shards(docs, jobs.SHARDS, _document_key(), F.col("source"))
    return placed.select("row.*", "shard", "slot")


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_copies), ("decontamination", drop_contaminated),
          ("mixing", mix), ("sharding", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shards of ``documents`` after all stages."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = scratch.store(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs


def _document_key() -> Column:
    """The id, or for a row without one a number from its text, above all usual ids."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))


def _named(docs: DataFrame) -> DataFrame:
    """The rows with their keys as ids."""
    return docs.withColumn("doc_id", _document_key())


def _keyed(docs: DataFrame) -> DataFrame:
    """Each whole row beside its key."""
    return docs.select(_document_key().alias("doc_id"), F.struct("*").alias("row"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key isn't among the rejected ones."""
    return _keyed(docs).join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select("row.*")
