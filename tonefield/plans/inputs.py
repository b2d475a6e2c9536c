"""Shared inputs of the jobs, each derived from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.operators.headlines import kept_headlines
from tonefield.operators.lexicon import prepare_lexicon
from tonefield.operators.quotes import daily_closes
from tonefield.operators.scoring import default_scorers, score_documents
from tonefield.sources.tables import read_raw


def headlines(spark: SparkSession, root: str) -> DataFrame:
    """Documents kept by the headline ingest (one row per doc_id)."""
    return kept_headlines(read_raw(spark, root, "headlines"))


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return prepare_lexicon(read_raw(spark, root, "lexicon"))


def prices(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, trade_date, close) of the clean price table; the scan reads
    only the columns the returns need."""
    return daily_closes(read_raw(spark, root, "quotes"))


def scored_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Kept headlines with lexicon and dictionary scores and labels."""
    return score_documents(headlines(spark, root), default_scorers(lexicon(spark, root)))


def firms(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "firms")


def ticker_to_cik(spark: SparkSession, root: str) -> DataFrame:
    """ticker -> cik (one row per ticker; firms hold one row per company)."""
    return firms(spark, root).where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.min("cik").alias("cik"))
