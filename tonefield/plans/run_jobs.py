"""End-to-end runs: the headline signal pipeline and the figure tables.

Inputs are validated in one aggregate pass per table before anything is
written; stored inputs (clean headlines, prices, master) are reused when a
previous run left them complete in the output folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.operators import distributions as dist
from tonefield.operators import features as feat
from tonefield.operators import headlines as hl
from tonefield.operators import metrics, quality, temporal
from tonefield.operators import quotes as q
from tonefield.operators.scoring import default_scorers, long_form, scored_master
from tonefield.plans import inputs
from tonefield.session import new_output_dir
from tonefield.sources.tables import materialize, read_raw, write_table

METHOD_LABELS = {"lexicon": "lexicon_label", "dictionary": "dict_label"}
METHOD_SCORES = {"lexicon": "lexicon_score", "dictionary": "dict_score"}


def _stored_inputs(spark: SparkSession, root: str, out_dir: str):
    clean = materialize(spark, os.path.join(out_dir, "clean_headlines"),
                        lambda: hl.kept_headlines(read_raw(spark, root, "headlines")))
    prices = materialize(spark, os.path.join(out_dir, "prices"),
                         lambda: q.ingest_quotes(read_raw(spark, root, "quotes")).withColumn(
                             "month", F.date_format("trade_date", "yyyy-MM")),
                         partition_by=["month"]).select(*q.QUOTE_COLUMNS)
    scorers = default_scorers(inputs.lexicon(spark, root))
    master = materialize(spark, os.path.join(out_dir, "master"), lambda: scored_master(clean, scorers))
    return clean, prices, master, scorers


def new_results_dir(out_dir: str) -> str:
    """A folder for the results of one run, beside the inputs that all runs share."""
    return os.path.join(out_dir, "runs", uuid.uuid4().hex[:12])


def headline_signal_run(spark: SparkSession, root: str, out_dir: str | None = None,
                        enforce_headlines: tuple[str, ...] = ("row_count",),
                        enforce_quotes: tuple[str, ...] = ("row_count",),
                        figures: bool = False) -> DataFrame:
    """Validate, ingest, score, write the master, evaluate, build the weekly
    panel and correlate; returns the per-method metrics summary.

    Rules named in ``enforce_*`` stop the run (``QualityError``) before any
    table is written.  Set ``figures`` to also write the figure tables."""
    out_dir = out_dir or new_output_dir(spark, "headline_run")
    quality.enforce(quality.headline_quality_report(read_raw(spark, root, "headlines")), enforce_headlines)
    quality.enforce(quality.quote_quality_report(read_raw(spark, root, "quotes")), enforce_quotes)
    clean, prices, master, scorers = _stored_inputs(spark, root, out_dir)
    long_dir = os.path.join(out_dir, "master_long")
    materialize(spark, long_dir, lambda: long_form(master, scorers))
    labelled = master.where(F.col("true_label").isNotNull())
    items = [F.struct(F.lit(m).alias("method"), F.col(c).alias("pred_label")) for m, c in METHOD_LABELS.items()]
    long_labels = labelled.select("doc_id", "true_label", F.explode(F.array(*items)).alias("_m")).select(
        "doc_id", "_m.method", "true_label", "_m.pred_label")
    results = new_results_dir(out_dir)
    report = metrics.classification_report(metrics.confusion_matrix(long_labels, list(METHOD_LABELS)))
    write_table(report, os.path.join(results, "metrics"))
    scored = clean.select("doc_id", "ticker", "published_at").join(master, "doc_id")
    panel = temporal.weekly_sentiment_panel(temporal.dated_scores(scored), prices)
    write_table(panel, os.path.join(results, "weekly"))
    weekly = spark.read.parquet(os.path.join(results, "weekly"))
    write_table(temporal.sentiment_return_correlation(weekly), os.path.join(results, "correlations"))
    if figures:
        write_figure_tables(spark, root, results, clean, prices, master, weekly)
    return metrics.metrics_summary(spark.read.parquet(os.path.join(results, "metrics")))


def write_figure_tables(spark: SparkSession, root: str, out_dir: str, clean: DataFrame, prices: DataFrame,
                        master: DataFrame, weekly: DataFrame) -> dict[str, str]:
    """Write the tables behind the timeline, distribution, agreement,
    spectrogram and scatter figures; returns figure name -> path."""
    scored = clean.select("doc_id", "ticker", "published_at").join(master, "doc_id")
    long_scores = dist.method_scores(master, METHOD_SCORES)
    tables = {
        "timeline": temporal.sentiment_timeline(temporal.dated_scores(scored), prices),
        "quartiles": dist.score_quartiles(long_scores),
        "histogram": dist.score_histogram(long_scores),
        "agreement": metrics.method_agreement(
            master.where(F.col("true_label").isNotNull()),
            {"truth": "true_label", "lexicon": "lexicon_label", "dictionary": "dict_label"}),
        "spectrogram": feat.keyword_spectrogram(clean),
        "scatter": temporal.volume_sentiment_scatter(weekly),
    }
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, "figures", name)
        write_table(df, path)
        paths[name] = path
    return paths


def figure_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All figure tables from the stored scored table in one run; returns
    one row per figure with its path and row count."""
    out_dir = out_dir or new_output_dir(spark, "figures")
    clean, prices, master, _ = _stored_inputs(spark, root, out_dir)
    weekly = temporal.weekly_sentiment_panel(
        temporal.dated_scores(clean.select("doc_id", "ticker", "published_at").join(master, "doc_id")), prices)
    paths = write_figure_tables(spark, root, new_results_dir(out_dir), clean, prices, master, weekly)
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "figure string, path string, n_rows long")
