"""Headline jobs over a folder of raw tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.functions.scalar import is_clamped
from tonefield.operators import headlines as hl
from tonefield.operators import metrics, quality, temporal
from tonefield.operators.scoring import default_scorers, long_form
from tonefield.operators.scoring import scored_master as build_master
from tonefield.plans import inputs
from tonefield.session import cut_lineage, new_output_dir
from tonefield.sources.tables import read_raw, write_table

METHOD_LABELS = {"lexicon": "lexicon_label", "dictionary": "dict_label"}


def ingest_headlines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw feed with its fixed schema, clean and map labels, and write
    the clean table and a quarantine table of rejected rows with a reason in
    one pass.  Returns the clean table read back; ``rejected_counts`` of the
    returned frame's job are in the quarantine table."""
    out_dir = out_dir or new_output_dir(spark, "headlines")
    annotated = hl.annotate_headlines(read_raw(spark, root, "headlines")).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), "kept").otherwise("rejected"))
    write_table(annotated.select(*hl.HEADLINE_COLUMNS, "reject_reason", "status"), out_dir, ["status"])
    kept = spark.read.parquet(os.path.join(out_dir, "status=kept")).select(*hl.HEADLINE_COLUMNS)
    return kept


def rejected_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected rows per reason of a finished ingest."""
    return (spark.read.parquet(os.path.join(out_dir, "status=rejected"))
            .groupBy("reject_reason").count())


def headline_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.headline_quality_report(read_raw(spark, root, "headlines"))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return hl.label_distribution(inputs.headlines(spark, root))


def stratified_split(spark: SparkSession, root: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    return hl.stratified_split(inputs.headlines(spark, root), seed, test_share)


def assign_pseudo_dates(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return hl.assign_pseudo_dates(inputs.headlines(spark, root), seed)


def syndicated_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    return hl.syndicated_copy_groups(inputs.headlines(spark, root))


def lexicon_sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    return inputs.scored_headlines(spark, root).select("doc_id", "lexicon_score", "lexicon_label")


def dictionary_tone_scores(spark: SparkSession, root: str) -> DataFrame:
    return inputs.scored_headlines(spark, root).select("doc_id", "dict_score", "dict_label")


def scored_master(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the wide master table and write it with its long form."""
    out_dir = out_dir or new_output_dir(spark, "master")
    scorers = default_scorers(inputs.lexicon(spark, root))
    master = build_master(inputs.headlines(spark, root), scorers)
    write_table(master, os.path.join(out_dir, "master"))
    stored = spark.read.parquet(os.path.join(out_dir, "master"))
    write_table(long_form(stored, scorers), os.path.join(out_dir, "master_long"))
    return stored


def _labelled_wide(spark: SparkSession, root: str) -> DataFrame:
    return inputs.scored_headlines(spark, root).where(F.col("true_label").isNotNull())


def _long_labels(wide: DataFrame) -> DataFrame:
    items = [F.struct(F.lit(m).alias("method"), F.col(c).alias("pred_label")) for m, c in METHOD_LABELS.items()]
    return (wide.select("doc_id", "true_label", F.explode(F.array(*items)).alias("_m"))
            .select("doc_id", "_m.method", "true_label", "_m.pred_label"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(_long_labels(_labelled_wide(spark, root)), list(METHOD_LABELS))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(confusion_matrix(spark, root))


def metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics_summary(classification_report(spark, root))


def method_agreement(spark: SparkSession, root: str) -> DataFrame:
    return metrics.method_agreement(
        _labelled_wide(spark, root),
        {"truth": "true_label", "lexicon": "lexicon_label", "dictionary": "dict_label"})


def disagreement_breakdown(spark: SparkSession, root: str) -> DataFrame:
    wide = cut_lineage(_labelled_wide(spark, root).select("doc_id", "true_label", "lexicon_label", "dict_label"))
    return metrics.disagreement_breakdown(wide)


def weekly_sentiment_panel(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Weekly scores and returns by ticker, written to ``out_dir`` (a new folder by default)."""
    out_dir = out_dir or new_output_dir(spark, "weekly_sentiment")
    dated = temporal.dated_scores(inputs.scored_headlines(spark, root))
    write_table(temporal.weekly_sentiment_panel(dated, inputs.prices(spark, root)), out_dir)
    return spark.read.parquet(out_dir)


def sentiment_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    return temporal.sentiment_return_correlation(weekly_sentiment_panel(spark, root))


def sentiment_timeline(spark: SparkSession, root: str) -> DataFrame:
    dated = temporal.dated_scores(inputs.scored_headlines(spark, root))
    return temporal.sentiment_timeline(dated, inputs.prices(spark, root))


def volume_sentiment_scatter(spark: SparkSession, root: str) -> DataFrame:
    return temporal.volume_sentiment_scatter(weekly_sentiment_panel(spark, root))


def clamp_count(scores: DataFrame, col: str) -> int:
    """Number of raw scores outside [-1, 1] (they are clamped)."""
    return scores.where(is_clamped(F.col(col))).count()
