"""Insider-trade and say/do divergence jobs over a folder of raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.operators import insider as ins
from tonefield.operators import saydo
from tonefield.operators.quotes import delisting_fill as fill_delisted
from tonefield.operators.quotes import rolling_returns as weekly_rolling_returns
from tonefield.operators.temporal import dated_scores
from tonefield.plans import inputs
from tonefield.session import new_output_dir
from tonefield.sources.tables import has_data, read_raw, write_table


def clean_trades(spark: SparkSession, root: str) -> DataFrame:
    return ins.ingest_trades(read_raw(spark, root, "insider_trades"))


def open_market_trades(spark: SparkSession, root: str) -> DataFrame:
    """Clean purchases and sales on the open market."""
    return ins.open_market(clean_trades(spark, root))


def ingest_insider_trades(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Drop repeats, classify codes, quarantine open-market rows without a
    usable price and write the clean trade table and the quarantine."""
    out_dir = out_dir or new_output_dir(spark, "trades")
    annotated = ins.annotate_trades(read_raw(spark, root, "insider_trades")).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), "kept").otherwise("rejected"))
    write_table(annotated.select(*ins.TRADE_COLUMNS, "reject_reason", "status"), out_dir, ["status"])
    return spark.read.parquet(os.path.join(out_dir, "status=kept")).select(*ins.TRADE_COLUMNS)


def append_trades(spark: SparkSession, table_dir: str, new_raw: DataFrame) -> int:
    """Append later-filed reports to a clean trade table, skipping trade_ids
    already stored; returns the number of rows appended.  Each run writes
    one new part folder, so a rerun of the same reports appends nothing."""
    fresh = ins.ingest_trades(new_raw)
    if has_data(spark, table_dir):
        stored_ids = spark.read.parquet(table_dir).select("trade_id")
        fresh = fresh.join(stored_ids, "trade_id", "left_anti")
    fresh = fresh.cache()
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(table_dir)
    fresh.unpersist()
    return n


def cluster_trades(spark: SparkSession, root: str) -> DataFrame:
    return ins.cluster_trades(open_market_trades(spark, root))


def trade_exclusion_windows(spark: SparkSession, root: str) -> DataFrame:
    return ins.trade_exclusions(open_market_trades(spark, root), read_raw(spark, root, "corp_events"))


def household_rollup(spark: SparkSession, root: str) -> DataFrame:
    return ins.household_rollup(open_market_trades(spark, root))


def ownership_concentration(spark: SparkSession, root: str) -> DataFrame:
    return ins.ownership_concentration(ins.kept_trade_rows(read_raw(spark, root, "insider_trades")))


def activity_gate(spark: SparkSession, root: str) -> DataFrame:
    return ins.activity_gate(open_market_trades(spark, root))


def routine_trade_classification(spark: SparkSession, root: str, mode: str = "window") -> DataFrame:
    return ins.routine_classification(open_market_trades(spark, root), mode)


def proximity_flags(spark: SparkSession, root: str) -> DataFrame:
    return ins.proximity_flags(open_market_trades(spark, root), read_raw(spark, root, "corp_events"),
                               inputs.firms(spark, root))


def plan_volume_deviation(spark: SparkSession, root: str) -> DataFrame:
    return ins.plan_volume_deviation(clean_trades(spark, root))


def insider_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Each insider's weekly do score with the trades behind it."""
    om = open_market_trades(spark, root)
    events = read_raw(spark, root, "corp_events")
    return saydo.do_score(om, ins.cluster_trades(om), ins.trade_exclusions(om, events))


def do_score(spark: SparkSession, root: str) -> DataFrame:
    return insider_weeks(spark, root).select("insider_id", "week_start", "cik", "raw", "do_z")


def _say(spark: SparkSession, root: str) -> DataFrame:
    dated = dated_scores(inputs.scored_headlines(spark, root))
    return saydo.say_score(dated, inputs.ticker_to_cik(spark, root))


def say_score(spark: SparkSession, root: str) -> DataFrame:
    return _say(spark, root)


def _divergence(spark: SparkSession, root: str) -> DataFrame:
    return saydo.say_do_divergence(_say(spark, root), insider_weeks(spark, root))


def say_do_divergence(spark: SparkSession, root: str) -> DataFrame:
    return _divergence(spark, root)


def fdr_bh(spark: SparkSession, root: str) -> DataFrame:
    return saydo.fdr_bh(_divergence(spark, root))


def divergence_rollup(spark: SparkSession, root: str) -> DataFrame:
    return saydo.divergence_rollup(_divergence(spark, root), inputs.firms(spark, root))


def divergence_events_car(spark: SparkSession, root: str) -> DataFrame:
    return saydo.divergence_events_car(_divergence(spark, root), inputs.ticker_to_cik(spark, root),
                                       inputs.prices(spark, root))


def cusum_change_points(spark: SparkSession, root: str) -> DataFrame:
    return saydo.cusum_flags(_say(spark, root))


def weekly_entity_grid(spark: SparkSession, root: str) -> DataFrame:
    return saydo.weekly_entity_grid(_say(spark, root), insider_weeks(spark, root))


def cold_start_fallback(spark: SparkSession, root: str) -> DataFrame:
    return saydo.cold_start_fallback(read_raw(spark, root, "entity_panel"), inputs.firms(spark, root))


def rolling_returns(spark: SparkSession, root: str) -> DataFrame:
    return weekly_rolling_returns(inputs.prices(spark, root))


def delisting_fill(spark: SparkSession, root: str) -> DataFrame:
    prices = inputs.prices(spark, root)
    return fill_delisted(weekly_rolling_returns(prices), prices)


def learned_role_weights(spark: SparkSession, root: str) -> DataFrame:
    labelled = ins.misconduct_labels(open_market_trades(spark, root), read_raw(spark, root, "corp_events"))
    return ins.learned_role_weights(labelled)


def residualized_divergence(spark: SparkSession, root: str, window: int = 12) -> DataFrame:
    """Say and do residuals after panel regressions on the company's lagged
    1/4/26-week returns: their product and rolling correlation per week."""
    covariates = saydo.lagged_return_covariates(weekly_rolling_returns(inputs.prices(spark, root)),
                                                inputs.ticker_to_cik(spark, root))
    return saydo.residualized_divergence(_say(spark, root), insider_weeks(spark, root), covariates, window)


def bootstrap_stability(spark: SparkSession, root: str, replicates: int = 200, seed: int = 11) -> DataFrame:
    """Share of company-universe bootstrap resamples in which each weekly
    divergence test stays significant under Benjamini-Hochberg at q = 0.05."""
    return saydo.bootstrap_stability(_divergence(spark, root), replicates=replicates, seed=seed)
