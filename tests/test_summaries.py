"""Summary jobs against plain pandas calculations over the rows that they summarise."""

from __future__ import annotations

import os
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tonefield.plans import headline_jobs, market_jobs, panel_jobs, text_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def scored(spark, root) -> pd.DataFrame:
    return headline_jobs.scored_master(spark, root).toPandas()


@pytest.fixture(scope="module")
def panel(spark, root) -> pd.DataFrame:
    """The panel's rows with their smoothed posterior."""
    rows = pd.read_parquet(os.path.join(root, "entity_panel.parquet")).drop_duplicates(["entity_id", "t"])
    return rows.merge(panel_jobs.hmm_smoothed_posterior(spark, root).toPandas(), on=["entity_id", "t"])


def test_score_quartiles(spark, root, scored):
    rows = []
    for method, column in (("lexicon", "lexicon_score"), ("dictionary", "dict_score")):
        values = scored[column].dropna().to_numpy(float)
        rows.append((method, len(values), *np.quantile(values, [0, 0.25, 0.5, 0.75, 1])))
    assert_same_rows(text_jobs.score_quartiles(spark, root),
                     pd.DataFrame(rows, columns=["method", "n", "min", "q25", "median", "q75", "max"]))


def test_score_histogram_counts_every_score(spark, root, scored):
    found = text_jobs.score_histogram(spark, root).toPandas().set_index(["method", "bin"])
    assert len(found) == 40
    for method, column in (("lexicon", "lexicon_score"), ("dictionary", "dict_score")):
        bins = [min(int(10 * (Decimal(repr(float(v))) + 1)), 19) for v in scored[column].dropna()]
        expected = np.bincount(bins, minlength=20)
        assert found.loc[method].sort_index()["n"].tolist() == expected.tolist()
        assert np.allclose(found.loc[method].sort_index()["share"], expected / expected.sum())


def test_sentiment_timeline(spark, root, scored):
    raw = pd.read_parquet(os.path.join(root, "headlines.parquet"), columns=["doc_id", "ticker", "published_at"])
    docs = scored[["doc_id", "lexicon_score"]].merge(raw.drop_duplicates("doc_id"), on="doc_id").dropna(subset=["ticker", "published_at"])
    docs["date"] = pd.to_datetime(docs["published_at"], utc=True).dt.date
    days = docs.groupby(["ticker", "date"], as_index=False).agg(n_docs=("doc_id", "size"), lexicon_mean=("lexicon_score", "mean"))
    days["rolling_mean"] = days.groupby("ticker")["lexicon_mean"].transform(lambda v: v.rolling(7, min_periods=1).mean())
    quotes = market_jobs.ingest_quotes(spark, root).toPandas().rename(columns={"trade_date": "date"})
    assert_same_rows(headline_jobs.sentiment_timeline(spark, root),
                     days.merge(quotes[["ticker", "date", "close"]], on=["ticker", "date"], how="left"))


def test_state_recovery_and_cohorts(spark, root, panel):
    rows = []
    for entity, own in panel.groupby("entity_id"):
        wrong = (own["map_state"] != own["z"]).mean()
        bins = np.minimum(np.floor(10 * own["p_smoothed"]), 9)
        ece = sum(len(b) / len(own) * abs(b["p_smoothed"].mean() - b["z"].mean()) for _, b in own.groupby(bins))
        rows.append((entity, len(own), wrong, min(wrong, 1 - wrong), ece, own["cohort"].iloc[0]))
    expected = pd.DataFrame(rows, columns=["entity_id", "T", "hamming", "hamming_folded", "ece", "cohort"])
    assert_same_rows(panel_jobs.hmm_state_recovery_metrics(spark, root).drop("mean_entropy"), expected.drop(columns="cohort"))

    strata = {"all": (0, np.inf), "short": (0, 20), "medium": (20, 50), "long": (50, np.inf)}
    rows = []
    for cohort, own in expected.groupby("cohort"):
        for stratum, (low, high) in strata.items():
            v = np.sort(own.loc[(own["T"] >= low) & (own["T"] < high), "hamming_folded"])
            if len(v):
                rows.append((cohort, stratum, len(v), v.mean(), v.std(), v[0], *(v[k * len(v) // 4] for k in (1, 2, 3)), v[-1]))
    assert_same_rows(panel_jobs.hmm_cohort_summary(spark, root), pd.DataFrame(
        rows, columns=["cohort", "stratum", "n", "mean", "sd", "min", "q25", "median", "q75", "max"]))


def test_drift_flags_follow_earlier_increments(spark, root):
    found = panel_jobs.concept_drift_trigger(spark, root).toPandas().sort_values(["entity_id", "t"])
    totals = panel_jobs.hmm_forward_loglik(spark, root).toPandas().set_index("entity_id")["loglik"]
    for entity, own in found.groupby("entity_id"):
        steps = own["increment"].to_numpy()
        assert steps.sum() == pytest.approx(totals[entity])
        flags = [i >= 3 and abs(steps[i] - steps[:i].mean()) > 3 * steps[:i].std(ddof=1) for i in range(len(steps))]
        assert own["drift_flag"].tolist() == flags


def test_sell_slope_solves_the_likelihood_equations(spark, root, panel):
    found = panel_jobs.entity_sell_slope(spark, root).toPandas().set_index("entity_id")
    trades = panel[panel["a_d"] == 1]
    assert found["n"].to_dict() == trades.groupby("entity_id").size().to_dict()
    for entity, beta in found.loc[found["converged"], "beta"].items():
        own = trades[trades["entity_id"] == entity]
        x, y = own["x"].to_numpy(), (own["delta"] == -1).to_numpy(float)
        low, high = -1e3, 1e3  # the intercept at which as many sales are expected as occur
        for _ in range(100):
            middle = (low + high) / 2
            p = 1 / (1 + np.exp(-np.clip(middle + beta * x, -500, 500)))
            low, high = (middle, high) if p.sum() < y.sum() else (low, middle)
        assert abs(((y - p) * x).sum()) < 1e-4
