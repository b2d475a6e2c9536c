"""Each job with a SQL statement returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from tonefield.plans import filing_jobs, headline_jobs, insider_jobs, market_jobs, panel_jobs, reference_sql

JOBS = {
    "label_distribution": headline_jobs.label_distribution,
    "headline_quality_report": headline_jobs.headline_quality_report,
    "ingest_quotes": market_jobs.ingest_quotes,
    "quote_quality_report": market_jobs.quote_quality_report,
    "rolling_returns": insider_jobs.rolling_returns,
    "delisting_fill": insider_jobs.delisting_fill,
    "ingest_insider_trades": insider_jobs.ingest_insider_trades,
    "cluster_trades": insider_jobs.cluster_trades,
    "trade_exclusion_windows": insider_jobs.trade_exclusion_windows,
    "household_rollup": insider_jobs.household_rollup,
    "ownership_concentration": insider_jobs.ownership_concentration,
    "activity_gate": insider_jobs.activity_gate,
    "routine_trade_classification": insider_jobs.routine_trade_classification,
    "proximity_flags": insider_jobs.proximity_flags,
    "plan_volume_deviation": insider_jobs.plan_volume_deviation,
    "entity_panel_quality_report": panel_jobs.entity_panel_quality_report,
    "cold_start_fallback": insider_jobs.cold_start_fallback,
    "do_score": insider_jobs.do_score,
    "prior_comparable_pairs": filing_jobs.prior_comparable_pairs,
    "events_between_filings": filing_jobs.events_between_filings,
    "trades_between_filings": filing_jobs.trades_between_filings,
}
TABLES = ["headlines", "quotes", "filing_sections", "insider_trades", "corp_events", "entity_panel", "lexicon",
          "firms"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def test_every_statement_has_a_job():
    assert set(reference_sql.statements()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, folder, job):
    root = os.path.join(data_dir, folder)
    expected = duck(root).execute(reference_sql.statement(job)).df()
    assert_same_rows(JOBS[job](spark, root), expected)
