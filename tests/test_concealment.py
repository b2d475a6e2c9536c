"""Concealment signals, their calibration and quarterly paths on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from tonefield.operators import concealment, hmm, trajectory
from tonefield.sources.schemas import RAW_TABLES

FIRST_WEEK = dt.date(2024, 1, 2)  # weeks start on Tuesdays
NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def week(i: int) -> dt.date:
    return FIRST_WEEK + dt.timedelta(weeks=i)


@pytest.fixture(scope="module")
def panel(spark):
    """Company 1 speaks and trades; 2 is silent but trades in its second week only."""
    say = [(1, week(i), 1, 0.1 * i, z) for i, z in enumerate([0.5, None, -1.0])]
    do = [(1, week(0), 10, -50.0, 2, [12, 11]), (1, week(0), 11, 20.0, 1, [13]), (1, week(2), 10, 5.0, 1, [14]),
          (2, week(5), 20, -1.0, 1, [21])]
    say = spark.createDataFrame(say, "cik long, week_start date, n_docs long, say_raw double, say_z double")
    do = spark.createDataFrame(do, "cik long, week_start date, insider_id long, raw double, n_trades long, trade_ids array<long>")
    classes = spark.createDataFrame([(11, "routine"), (12, "routine"), (13, "unclassified"), (14, "routine"), (21, "opportunistic")],
                                    "trade_id long, trade_class string")
    returns = spark.createDataFrame([(1, week(0), 0.1), (1, week(1), 0.3), (2, week(5), 0.2)], "cik long, week_start date, ret_26 double")
    return concealment.observation_panel(say, do, classes, returns)


def test_panel_observes_what_companies_say_and_do(panel):
    half = math.sqrt(0.5)
    assert sorted(tuple(r) for r in panel.select(*concealment.PANEL_COLUMNS).collect()) == [
        (1, 0, week(0), pytest.approx(-half), 0.5, -1, 1, 1, 1, [11, 12, 13]),
        (1, 1, week(1), pytest.approx(half), None, 0, 0, 0, 0, []),
        (1, 2, week(2), 0.0, -1.0, 0, 0, 1, 1, [14]),
        (2, 0, week(5), 0.0, None, -1, 1, 0, 1, [21])]


def test_records_of_short_histories_take_the_mean_of_their_sector(spark):
    lengths = {1: 20, 2: 19, 3: 17, 4: 3, 5: 18}
    sectors = {1: "a", 2: "a", 3: "a", 4: "b", 5: None}
    pick = random.Random(1)
    rows = [(cik, t, week(t), pick.gauss(0, 1), pick.gauss(0, 1) if t % 3 else None, -(t % 2), t % 2, int(t % 3 > 0), t % 2, [t] * (t % 2))
            for cik, n in lengths.items() for t in range(n)]
    table = spark.createDataFrame(rows, "entity_id long, t int, week_start date, x double, s double, delta int, o int, a_s int, a_d int, trade_ids array<long>")
    firms = spark.createDataFrame([(c, s) for c, s in sectors.items() if c != 5], "cik long, sector string")
    found = {(r.cik, r.week_start): r for r in concealment.signal_records(table, firms, NOW).collect()}
    smoothed = {(r.entity_id, week(r.t)): r.p_smoothed for r in hmm.posteriors(table).collect()}
    assert set(found) == set(smoothed)
    mean = np.mean([p for (cik, _), p in smoothed.items() if cik in (1, 2)])
    for (cik, start), r in found.items():
        expected = {3: mean, 4: None}.get(cik, smoothed[cik, start])
        assert r.p_concealing == (None if expected is None else pytest.approx(expected)) and r.cold_start == (cik in (3, 4))
        assert r.uncertainty == (None if expected is None else pytest.approx(math.sqrt(expected * (1 - expected))))
        t = (start - FIRST_WEEK).days // 7
        assert r.channels == ["do"] * (t % 2) + ["say"] * int(t % 3 > 0) and r.trade_ids == [t] * (t % 2) and r.post_reform
    assert len({(r.model_version, r.computed_at) for r in found.values()}) == 1


def test_quarters_are_labelled_by_what_follows(spark):
    def day(q):
        return dt.date(2020 + q // 4, 3 * (q % 4) + 1, 15)
    events = [(1, "enforcement_action", day(5)), (3, "restatement", day(12)), (9, "dividend", day(14))]
    signals = [(cik, day(q), p) for cik in (1, 2, 3, 4) for q in (0, 2, 5) for p in (0.1 * cik, 0.1 * cik + 0.2)]
    firms = [(1, "a", "small"), (2, "a", "small"), (3, "a", "small"), (4, None, "small")]
    found = concealment.labelled_quarters(
        spark.createDataFrame(signals, "cik long, week_start date, p_filtered double"),
        spark.createDataFrame(events, "cik long, event_type string, event_date date"),
        spark.createDataFrame(firms, "cik long, sector string, size_bucket string"))
    rows = {(r.cik, r.q - 4 * 2020, r.label): r.p for r in found.collect()}
    # Company 3 has a restatement within 12 quarters of quarter 2 alone; from quarter 5 on events
    # cover too little, and company 4 has no peer.
    assert rows == {k: pytest.approx(v) for k, v in {(1, 0, 1): 0.2, (1, 2, 1): 0.2, (2, 0, 0): 0.3, (2, 2, 0): 0.3}.items()}


def test_calibration_equals_direct_sums(spark):
    pick = random.Random(5)
    rows = [(round(pick.random(), 3), int(pick.random() < 0.4)) for _ in range(200)] + [(1.0, 1), (0.0, 0)]
    found = concealment.calibration_table(spark.createDataFrame(rows, "p double, label int")).toPandas().set_index("bin")
    data = pd.DataFrame(rows, columns=["p", "label"])
    data["bin"] = np.minimum(np.floor(data.p * 10), 9)
    bins = data.groupby("bin").agg(n=("p", "size"), mean_p=("p", "mean"), positive_share=("label", "mean"))
    ece = (bins.n / len(data) * (bins.mean_p - bins.positive_share).abs()).sum()
    assert found.n.to_dict() == bins.n.to_dict() and found.mean_p.to_dict() == pytest.approx(bins.mean_p.to_dict())
    assert found.ece.tolist() == pytest.approx([ece] * len(bins)) and found.refit.tolist() == [ece > 0.1] * len(bins)
    assert found.brier.tolist() == pytest.approx([((data.p - data.label) ** 2).mean()] * len(bins))


def test_quarterly_paths_and_their_cosine(spark):
    def day(q, d=3):
        return dt.date(2021 + q // 4, 3 * (q % 4) + 1, d)
    pick = random.Random(7)
    docs = [(1, day(q, d), w, pick.gauss(0, 1)) for q in range(9) if q != 6 for d, w in ((3, 2), (28, 5))]
    trades = [(1, day(q), pick.gauss(0, 100)) for q in (0, 2, 3, 3, 5, 8, 10)] + [(2, day(4), 1.0)]
    found = trajectory.quarterly_paths(spark.createDataFrame(docs, "cik long, date date, weight int, lexicon_score double"),
                                       spark.createDataFrame(trades, "cik long, trade_date date, amount double")).toPandas()
    say, do = np.full(11, np.nan), np.zeros(11)
    for q in range(9):
        own = [(w, s) for _, d, w, s in docs if d.year * 4 + d.month // 3 == 2021 * 4 + q]
        say[q] = sum(w * s for w, s in own) / 7 if own else np.nan
    for cik, d, amount in trades:
        if cik == 1:
            do[(d.year - 2021) * 4 + d.month // 3] += amount
    one = found[found.cik == 1].sort_values("quarter").reset_index(drop=True)
    assert one.quarter.tolist()[:5] == ["2021-Q1", "2021-Q2", "2021-Q3", "2021-Q4", "2022-Q1"] and len(one) == 11
    zs, zd = (say - np.nanmean(say)) / np.nanstd(say, ddof=1), (do - do.mean()) / do.std(ddof=1)
    for q in range(11):
        a, b = zs[max(q - 3, 0):q + 1], zd[max(q - 3, 0):q + 1]
        expected = a @ b / math.sqrt(a @ a * (b @ b)) if len(a) == 4 else np.nan
        assert one.cosine[q] == pytest.approx(expected, nan_ok=True)
    assert found[found.cik == 2][["say_z", "do_z", "cosine"]].isna().all(axis=None)
