"""Residualised divergence, weighted BH, bootstrap draws and embedding pooling
against direct numpy / pandas computations on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from tonefield.operators import drift, ordering, saydo


def _bh(ps: list[float]) -> list[float]:
    m = len(ps)
    order = sorted(range(m), key=lambda i: ps[i])
    adj, running = [0.0] * m, 1.0
    for rank in range(m, 0, -1):
        i = order[rank - 1]
        running = min(running, min(1.0, ps[i] * m / rank))
        adj[i] = running
    return adj


def test_within_ols_matches_dummy_regression(spark):
    rnd = random.Random(2)
    rows = []
    for e in range(6):
        for t in range(5 + e):
            x1, x2 = rnd.gauss(0, 1), rnd.gauss(0, 1)
            rows.append((e, t, 3.0 * e + 0.7 * x1 - 0.2 * x2 + rnd.gauss(0, 0.1), x1, x2))
    rows.append((9, 0, None, 1.0, 1.0))  # null response: left out
    rows.append((9, 1, 1.0, None, 1.0))  # null covariate: left out
    df = spark.createDataFrame(rows, "e long, t long, y double, x1 double, x2 double")
    out, beta = saydo.within_ols(df, "e", "y", ["x1", "x2"])
    got = out.select("e", "t", "_resid").toPandas().sort_values(["e", "t"])
    pdf = pd.DataFrame([r for r in rows if None not in r], columns=["e", "t", "y", "x1", "x2"])
    dummies = pd.get_dummies(pdf.e, dtype=float)
    x = np.column_stack([pdf[["x1", "x2"]].to_numpy(), dummies.to_numpy()])
    coef, *_ = np.linalg.lstsq(x, pdf.y.to_numpy(), rcond=None)
    assert beta == pytest.approx(coef[:2].tolist(), rel=1e-9)
    resid = pdf.y.to_numpy() - x @ coef
    assert got._resid.to_numpy() == pytest.approx(resid, abs=1e-9)


def test_weighted_grouped_bh_equals_expanded_copies(spark):
    rnd = random.Random(8)
    rows = [(g, i, round(rnd.random() ** 2, 3), rnd.randint(1, 3)) for g in range(3) for i in range(60)]
    df = spark.createDataFrame(rows, "g long, id long, p double, w long")
    got = {(r.g, r.id): r.p_adj for r in ordering.benjamini_hochberg(
        df, "p", group_cols=["g"], weight_col="w", n_buckets=8).collect()}
    for g in range(3):
        expanded = [(i, p) for gg, i, p, w in rows if gg == g for _ in range(w)]
        adj = _bh([p for _, p in expanded])
        for (i, _), a in zip(expanded, adj):
            # Copies of one test are ties and share one adjusted value.
            assert got[(g, i)] == pytest.approx(a)


def test_universe_draws_resample_with_replacement(spark):
    units = spark.createDataFrame([(c,) for c in [5, 7, 7, 11, 13, 17]], "cik long")
    draws = saydo.universe_draws(units, "cik", replicates=50, seed=3).toPandas()
    per_rep = draws.groupby("replicate").copies.sum()
    assert len(per_rep) == 50 and (per_rep == 5).all()
    assert set(draws.cik) <= {5, 7, 11, 13, 17}
    again = saydo.universe_draws(units.repartition(3), "cik", replicates=50, seed=3).toPandas()
    key = ["replicate", "cik"]
    assert draws.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


def test_bootstrap_stability_matches_brute_force(spark):
    rnd = random.Random(4)
    start = dt.date(2024, 1, 2)
    rows = [(c, start + dt.timedelta(days=7 * w), rnd.gauss(0, 1.6)) for c in range(1, 9) for w in range(12)]
    div = spark.createDataFrame(rows, "cik long, week_start date, divergence double")
    got = saydo.bootstrap_stability(div, q=0.2, replicates=30, seed=5).toPandas()
    draws = saydo.universe_draws(div.select("cik").distinct(), "cik", 30, 5).toPandas()
    tests = pd.DataFrame(rows, columns=["cik", "week_start", "divergence"])
    tests["p"] = [math.erfc(abs(z) / math.sqrt(2.0)) for z in tests.divergence]
    sig = {}
    for rep, grp in draws.groupby("replicate"):
        expanded = [(r.cik, r.week_start, r.p) for _, d in grp.iterrows()
                    for r in tests[tests.cik == d.cik].itertuples() for _ in range(int(d.copies))]
        adj = _bh([p for *_, p in expanded])
        for (c, w, _), a in zip(expanded, adj):
            sig.setdefault((c, w), {})[rep] = a <= 0.2
    for r in got.itertuples():
        reps = sig.get((r.cik, r.week_start), {})
        assert r.n_drawn == len(reps)
        assert r.n_significant == sum(reps.values())


def test_filing_embeddings_weighted_mean_and_drift(spark):
    sections = spark.createDataFrame([
        (1, "mdna", [1.0, 0.0]), (1, "legal", [0.0, 1.0]), (1, "exhibits", [5.0, 5.0]),
        (2, "mdna", [0.0, 0.0]), (2, "risk_factors", [2.0, 2.0]),
        (3, "exhibits", [1.0, 1.0]),
    ], "filing_id long, section string, emb array<double>")
    got = {r.filing_id: r.emb for r in drift.filing_embeddings(sections).collect()}
    # Filing 1: (1.0 * [1, 0] + 0.6 * [0, 1]) / 1.6; exhibits weigh 0.
    assert got[1] == pytest.approx([1.0 / 1.6, 0.6 / 1.6])
    # Filing 2: the all-zero section (no known word) is left out.
    assert got[2] == pytest.approx([2.0, 2.0])
    # Filing 3 has only zero-weight sections.
    assert 3 not in got


def test_residualized_divergence_matches_pandas(spark):
    rnd = random.Random(12)
    start = dt.date(2024, 1, 2)
    weeks = [start + dt.timedelta(days=7 * w) for w in range(20)]
    say_rows, do_rows, cov_rows = [], [], []
    for c in (1, 2, 3):
        for i, w in enumerate(weeks):
            x1, x2 = rnd.gauss(0, 1), rnd.gauss(0, 1)
            cov_rows.append((c, w, x1, x2))
            if i % 7 != 3:  # some weeks without news
                say_rows.append((c, w, 0.5 * x1 + rnd.gauss(0, 1)))
            for insider in (10 * c, 10 * c + 1):
                if rnd.random() < 0.8:
                    do_rows.append((insider, w, c, rnd.gauss(0, 1000) - 300 * x2, 1))
    say = spark.createDataFrame(say_rows, "cik long, week_start date, say_z double")
    do = spark.createDataFrame(do_rows, "insider_id long, week_start date, cik long, raw double, n_trades long")
    cov = spark.createDataFrame(cov_rows, "cik long, week_start date, x1 double, x2 double")
    got = saydo.residualized_divergence(say, do, cov, window=12, min_rows=4).toPandas()

    covs = pd.DataFrame(cov_rows, columns=["cik", "week_start", "x1", "x2"])
    comp = (pd.DataFrame(do_rows, columns=["insider_id", "week_start", "cik", "raw", "n"])
            .groupby(["cik", "week_start"], as_index=False).raw.sum())
    comp["do_z"] = comp.groupby("cik").raw.transform(lambda v: (v - v.mean()) / v.std(ddof=1))

    def residuals(frame, y):
        f = frame.merge(covs, on=["cik", "week_start"]).sort_values(["cik", "week_start"]).reset_index(drop=True)
        x = np.column_stack([f[["x1", "x2"]].to_numpy(), pd.get_dummies(f.cik, dtype=float).to_numpy()])
        coef, *_ = np.linalg.lstsq(x, f[y].to_numpy(), rcond=None)
        f[y + "_resid"] = f[y].to_numpy() - x @ coef
        return f[["cik", "week_start", y + "_resid"]]

    s = residuals(pd.DataFrame(say_rows, columns=["cik", "week_start", "say_z"]), "say_z")
    d = residuals(comp[["cik", "week_start", "do_z"]], "do_z")
    exp = s.merge(d, on=["cik", "week_start"]).sort_values(["cik", "week_start"]).reset_index(drop=True)
    exp["product"] = exp.say_z_resid * exp.do_z_resid
    exp["corr"] = (exp.groupby("cik")[["say_z_resid", "do_z_resid"]]
                   .apply(lambda g: g.say_z_resid.rolling(12, min_periods=4).corr(g.do_z_resid))
                   .reset_index(level=0, drop=True))
    got = got.sort_values(["cik", "week_start"]).reset_index(drop=True)
    assert len(got) == len(exp)
    assert got.say_resid.to_numpy() == pytest.approx(exp.say_z_resid.to_numpy(), abs=1e-9)
    assert got.do_resid.to_numpy() == pytest.approx(exp.do_z_resid.to_numpy(), abs=1e-9)
    assert got.resid_product.to_numpy() == pytest.approx(exp["product"].to_numpy(), abs=1e-9)
    both = exp["corr"].notna().to_numpy()
    assert (got.rolling_corr.notna().to_numpy() == both).all()
    assert got.rolling_corr.to_numpy()[both] == pytest.approx(exp["corr"].to_numpy()[both], abs=1e-9)
