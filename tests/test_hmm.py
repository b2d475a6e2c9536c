"""Two-state model recursions against brute-force enumeration of state paths."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from tonefield.operators import hmm
from tonefield.operators.hmm_fit import EMSettings, em_fit, identifiability_flags
from tonefield.sources import schemas


def _panel(spark, series):
    rows = []
    for eid, obs in series.items():
        for t, (x, s, delta, o, a_s, a_d, z) in enumerate(obs):
            rows.append((eid, t, None, x, s, delta, o, a_s, a_d, z, "mixed"))
    return spark.createDataFrame(rows, schemas.ENTITY_PANEL)


def _rand_series(rng, n):
    out = []
    for _ in range(n):
        a_s, a_d = int(rng.random() < 0.7), int(rng.random() < 0.5)
        out.append((float(rng.normal()), float(rng.normal()) if a_s else None,
                    -1 if a_d and rng.random() < 0.5 else 0, int(a_d and rng.random() < 0.5), a_s, a_d,
                    int(rng.random() < 0.5)))
    return out


def _brute(le, m):
    pi = np.array(m.start)
    a = np.exp(m.log_transition())
    n = len(le)
    total, marg = 0.0, np.zeros(n)
    for path in itertools.product([0, 1], repeat=n):
        p = pi[path[0]] * math.exp(le[0][path[0]])
        for t in range(1, n):
            p *= a[path[t - 1], path[t]] * math.exp(le[t][path[t]])
        total += p
        marg += p * np.array(path)
    return math.log(total), marg / total


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(11)
    return {1: _rand_series(rng, 1), 2: _rand_series(rng, 8), 3: _rand_series(rng, 5),
            4: [(0.0, None, 0, 0, 0, 0, 0)] * 4}


def test_forward_and_smoothing_equal_brute_force(spark, series):
    panel = _panel(spark, series)
    ll = {r.entity_id: r.loglik for r in hmm.forward_loglik(panel).collect()}
    post = hmm.posteriors(panel).toPandas()
    le = hmm.with_emissions(panel).select("entity_id", "t", "le0", "le1").toPandas()
    for eid in series:
        e = le[le.entity_id == eid].sort_values("t")[["le0", "le1"]].to_numpy()
        b_ll, b_marg = _brute(e, hmm.FIXED_MODEL)
        assert ll[eid] == pytest.approx(b_ll, rel=1e-9)
        p = post[post.entity_id == eid].sort_values("t")
        assert np.allclose(p.p_smoothed.to_numpy(), b_marg, atol=1e-9)
        assert p.loglik_to_t.iloc[-1] == pytest.approx(b_ll, rel=1e-9)
        assert p.p_filtered.iloc[-1] == pytest.approx(p.p_smoothed.iloc[-1], abs=1e-12)


def test_long_series_stay_finite(spark):
    rng = np.random.default_rng(2)
    panel = _panel(spark, {9: _rand_series(rng, 3000)})
    assert math.isfinite(hmm.forward_loglik(panel).first().loglik)
    assert hmm.posteriors(panel).where("isnan(p_smoothed)").count() == 0


def test_em_fit_orders_states_and_flags(spark, series):
    fits = em_fit(_panel(spark, series), EMSettings(n_starts=4, n_iter=20))
    rows = fits.collect()
    assert len(rows) == len(series)
    assert all(r.mu0 <= r.mu1 for r in rows)
    assert all(0 < r.multistart_share <= 1 for r in rows)
    flags = identifiability_flags(fits).collect()
    assert {r.entity_id for r in flags} == set(series)
