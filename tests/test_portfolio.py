"""Portfolios sorted by divergence: signals use only what was known, and sums equal direct ones."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonefield.functions.scalar import quarter_index
from tonefield.operators import portfolio
from tonefield.operators.joins import broadcast_if_small
from tonefield.plans import inputs, insider_jobs, signal_jobs
from tonefield.sources.tables import read_raw

LAST = 2025 * 4 + 3


@pytest.fixture(scope="module")
def signals(spark, sf001):
    say = portfolio.say_as_known(signal_jobs.company_documents(spark, sf001), LAST)
    do = portfolio.do_as_known(insider_jobs.open_market_trades(spark, sf001), read_raw(spark, sf001, "corp_events"), LAST)
    return {(r.q, r.cik): r.signal for r in portfolio.quarterly_signals(say, do).collect()}


@pytest.mark.parametrize("quarter, end", [(2021 * 4 + 1, "2021-07-01"), (2023 * 4 + 3, "2024-01-01")])
def test_signals_equal_the_divergence_of_tables_as_they_stood(spark, sf001, tmp_path, signals, quarter, end):
    known = {"headlines": "ingested_at", "insider_trades": "filed_at", "corp_events": "coalesce(announced_at, event_date)"}
    for name in ("headlines", "insider_trades", "corp_events", "lexicon", "firms"):
        table = read_raw(spark, sf001, name)
        table = table.where(f"{known[name]} < timestamp '{end} 00:00:00'") if name in known else table
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    weeks = insider_jobs.say_do_divergence(spark, str(tmp_path)).where(quarter_index(F.col("week_start")) == quarter)
    expected = {(quarter, r.cik): r.signal for r in weeks.groupBy("cik").agg(F.avg("divergence").alias("signal")).collect()}
    assert expected and {k: v for k, v in signals.items() if k[0] == quarter} == pytest.approx(expected, abs=1e-9)


def expanded(rows, copies):
    """Long-short and market return of a quarter whose companies stand as often as drawn."""
    drawn = [r for r in rows for _ in range(copies.get(r[1], 0))]
    ranked = sorted((r for r in drawn if r[2] is not None), key=lambda r: (round(r[2], 9), r[1]))
    if len(ranked) < 2:
        return None
    k = max(1, len(ranked) // 10)
    return np.mean([r[3] for r in ranked[:k]]) - np.mean([r[3] for r in ranked[-k:]]), np.mean([r[3] for r in drawn])


@pytest.fixture(scope="module")
def held():
    pick = random.Random(6)
    return [(q, cik, None if pick.random() < 0.2 else round(pick.gauss(0, 1), 1), pick.gauss(0.01, 0.1))
            for q in range(8) for cik in range(25 if q else 1)]


def test_copies_count_as_companies(spark, held):
    pick = random.Random(2)
    copies = {cik: pick.choice([0, 1, 1, 3]) for cik in range(25)}
    rows = [(*r, copies[r[1]]) for r in held if copies[r[1]]]
    table = spark.createDataFrame(rows, "q int, cik long, signal double, ret double, copies long")
    found = {r.q: (r.long_short, r.market) for r in portfolio.long_short(
        portfolio.sorted_sides(table, ["q"], "copies"), ["q"], "copies").collect()}
    expected = {q: value for q in range(8) if (value := expanded([r for r in held if r[0] == q], copies))}
    assert set(found) == set(expected) and 0 not in found
    for q, value in expected.items():
        assert found[q] == pytest.approx(value)


def alpha_of(returns):
    y, x = (np.array(v) for v in zip(*returns))
    return np.polyfit(x, y, 1)[1]


def test_share_of_draws_with_positive_alpha(spark, held):
    rng = np.random.default_rng(1)
    hits = []
    for _ in range(1500):
        copies = dict(zip(*np.unique(rng.integers(0, 25, 25), return_counts=True)))
        hits.append(alpha_of([v for q in range(1, 8) if (v := expanded([r for r in held if r[0] == q], copies))]) > 0)
    table = spark.createDataFrame(held, "q int, cik long, signal double, ret double")
    firms = spark.createDataFrame([(cik,) for cik in range(25)], "cik long")
    share = portfolio.positive_share(table, broadcast_if_small(firms), 400, 3).first()[0]
    assert share == pytest.approx(np.mean(hits), abs=0.08)


def test_market_model_equals_least_squares(spark):
    pick = random.Random(9)
    rows = [("a", pick.gauss(0, 1), pick.gauss(0, 1)) for _ in range(12)] + [("a", None, 1.0), ("b", 1.0, 2.0), ("b", 2.0, 1.0)]
    found = {r.g: r for r in portfolio.market_model(spark.createDataFrame(rows, "g string, y double, x double"), "y", "x", ["g"]).collect()}
    y, x = np.array([r[1] for r in rows[:12]]), np.array([[1, r[2]] for r in rows[:12]])
    beta, rest = np.linalg.lstsq(x, y, rcond=None)[:2]
    t = beta[0] / math.sqrt(rest[0] / 10 * np.linalg.inv(x.T @ x)[0, 0])
    assert tuple(found["a"])[1:] == pytest.approx((12, beta[0], beta[1], t))
    assert tuple(found["b"]) == ("b", 2, None, None, None)


def test_holdings_are_written_with_their_side(spark, sf001, tmp_path):
    table = signal_jobs.divergence_portfolio_alpha(spark, sf001, str(tmp_path), replicates=20).toPandas()
    run, = (tmp_path / "runs").iterdir()
    sides = spark.read.parquet(str(run / "holdings")).where("side is not null").toPandas()
    assert len(table) and set(sides.side) == {"long", "short"} and sides.signal.notna().all()
    assert table.positive_share.between(0, 1).all() and inputs.firms(spark, sf001).count() >= table.n.max()
