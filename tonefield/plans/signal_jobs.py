"""Runs that turn raw news, trades and quotes into company signals, and their tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.operators import concealment, portfolio, saydo, trajectory
from tonefield.operators import insider as ins
from tonefield.operators.headlines import kept_headline_rows
from tonefield.operators.quality import refuse_empty
from tonefield.operators.quotes import rolling_returns
from tonefield.operators.scoring import default_scorers, score_documents
from tonefield.operators.temporal import dated_scores
from tonefield.plans import inputs, insider_jobs
from tonefield.plans.run_jobs import new_results_dir
from tonefield.session import cut_lineage, new_output_dir
from tonefield.sources.tables import read_raw, write_table


def concealment_signal_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each company's weekly probability of concealing, from the raw tables.

    Stops with ``QualityError`` before anything is written when no headline is usable.
    Every run writes its observation panel and signal records to a folder of its own below
    ``out_dir``, so a second run repeats no rows, and returns the stored records."""
    refuse_empty(inputs.headlines(spark, root), "headlines")
    results = new_results_dir(out_dir or new_output_dir(spark, "concealment"))
    say = cut_lineage(insider_jobs.say_score(spark, root))
    do = cut_lineage(insider_jobs.insider_weeks(spark, root))
    returns = rolling_returns(inputs.prices(spark, root)).join(inputs.ticker_to_cik(spark, root), "ticker")
    panel = concealment.observation_panel(say, do, insider_jobs.routine_trade_classification(spark, root), returns)
    write_table(panel, os.path.join(results, "panel"))
    records = concealment.signal_records(spark.read.parquet(os.path.join(results, "panel")), inputs.firms(spark, root),
                                         dt.datetime.now(dt.timezone.utc))
    write_table(records, os.path.join(results, "signals"))
    return spark.read.parquet(os.path.join(results, "signals"))


def enforcement_calibration(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How well the concealment probability foretells enforcement actions."""
    out_dir = out_dir or new_output_dir(spark, "calibration")
    labelled = concealment.labelled_quarters(concealment_signal_run(spark, root, out_dir), read_raw(spark, root, "corp_events"),
                                             inputs.firms(spark, root))
    path = os.path.join(new_results_dir(out_dir), "labelled_quarters")
    write_table(labelled, path)
    return concealment.calibration_table(spark.read.parquet(path))


def company_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scored headlines of known companies, with their weight and the time of their arrival."""
    kept = kept_headline_rows(read_raw(spark, root, "headlines"))
    scored = score_documents(kept, default_scorers(inputs.lexicon(spark, root)))
    return saydo.company_documents(dated_scores(scored), inputs.ticker_to_cik(spark, root))


def trajectory_divergence(spark: SparkSession, root: str, quarters: int = 4) -> DataFrame:
    """How closely the path of company talk follows that of insider trading."""
    documents = company_documents(spark, root)
    om = insider_jobs.open_market_trades(spark, root)
    trades = saydo.weighted_trades(om, ins.cluster_trades(om), ins.trade_exclusions(om, read_raw(spark, root, "corp_events")))
    return trajectory.quarterly_paths(documents, trades, quarters)


def say_do_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Whether company talk leads insider trading or follows it."""
    return trajectory.lead_lag(cut_lineage(trajectory_divergence(spark, root)), inputs.firms(spark, root))


def divergence_portfolio_alpha(spark: SparkSession, root: str, out_dir: str | None = None, replicates: int = 400,
                               seed: int = 11) -> DataFrame:
    """Quarterly return of companies that do more than they say over those that say more than
    they do, its alpha on the market, and how often that holds among resampled companies.

    The holdings of every quarter, with side and signal, are written below ``out_dir``."""
    out_dir = out_dir or new_output_dir(spark, "divergence-portfolio")
    returns = cut_lineage(portfolio.quarterly_returns(
        insider_jobs.delisting_fill(spark, root).join(inputs.ticker_to_cik(spark, root), "ticker")))
    last = returns.agg(F.max("q")).first()[0] or 0  # later signals have no return
    say = portfolio.say_as_known(company_documents(spark, root), last)
    do = portfolio.do_as_known(insider_jobs.open_market_trades(spark, root), read_raw(spark, root, "corp_events"), last)
    held = portfolio.holdings(portfolio.quarterly_signals(say, do), returns).withColumn("copies", F.lit(1))
    path = os.path.join(new_results_dir(out_dir), "holdings")
    side = F.when(F.col("bought") > 0, "long").when(F.col("sold") > 0, "short")
    write_table(portfolio.sorted_sides(held, ["q"], "copies").withColumn("side", side), path)
    held = spark.read.parquet(path)
    share = portfolio.positive_share(held.select("q", "cik", "signal", "ret"), inputs.firms(spark, root), replicates, seed)
    return portfolio.portfolio_table(portfolio.long_short(held, ["q"], "copies"), share)
