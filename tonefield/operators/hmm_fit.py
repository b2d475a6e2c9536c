"""Per-entity EM fitting of the two-state model and identifiability.

The unit of parallelism is the entity:
``groupBy(...).applyInPandas`` runs the numpy EM for one series per call.
Everything around the fit is DataFrame work.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonefield.operators.hmm import forward_backward

SD_FLOOR = math.sqrt(0.05)
NU_RIDGE = 1e-3


@dataclass(frozen=True)
class EMSettings:
    """Priors and search settings of the EM fit."""
    n_starts: int = 10
    n_iter: int = 80
    tol: float = 1e-5
    mu_prior: tuple[float, float] = (0.0, 0.4)
    v_prior: float = 4.0
    alpha_a: tuple[float, float] = (50.0, 5.0)
    fit_slope: bool = False
    beta_x: float = 0.5
    fixed_transition: tuple[float, float] | None = None
    # The variance of a mean's prior in units of the state's own variance.
    relative_prior: bool = False
    do_rate: tuple[float, float] | None = None
    # The first start is the initial model itself, without noise.
    plain_start: bool = False
    # Longest Newton step of the selling logits and of the slope.
    max_step: float = math.inf
    seed: int = 20260426


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def _log_emissions(d: dict, p: dict) -> np.ndarray:
    s, a_s, a_d, sell, o, x = d["s"], d["a_s"], d["a_d"], d["sell"], d["o"], d["x"]
    le = np.zeros((len(s), 2))
    for k in range(2):
        ls = -0.5 * math.log(2 * math.pi) - math.log(p["sd"][k]) - 0.5 * ((s - p["mu"][k]) / p["sd"][k]) ** 2
        le[:, k] += np.where(a_s == 1, np.nan_to_num(ls), 0.0)
        le[:, k] += np.where(a_d == 1, math.log(p["pdo"][k]), math.log(1 - p["pdo"][k]))
        q = np.clip(_sigmoid(p["nu"][k] + p["beta"] * x), 1e-300, 1 - 1e-16)
        f = min(max(p["xi"][k], 1e-12), 1 - 1e-12)
        do = np.where(sell == 1, np.log(q), np.log1p(-q)) + np.where(o == 1, math.log(f), math.log(1 - f))
        le[:, k] += np.where(a_d == 1, do, 0.0)
    return le


def _m_step(d: dict, g: np.ndarray, xi: np.ndarray, p: dict, cfg: EMSettings) -> dict:
    s, a_s, a_d, sell, o, x = d["s"], d["a_s"], d["a_d"], d["sell"], d["o"], d["x"]
    new = {k: list(v) if isinstance(v, (list, tuple)) else v for k, v in p.items()}
    ws = g * (a_s == 1)[:, None]
    s0 = np.nan_to_num(s)
    for k in range(2):
        unit = 1.0 if cfg.relative_prior else p["sd"][k] ** 2
        prec = ws[:, k].sum() / unit
        new["mu"][k] = ((ws[:, k] * s0).sum() / unit + cfg.mu_prior[k] / cfg.v_prior) / (prec + 1 / cfg.v_prior)
        tot = ws[:, k].sum()
        var = (ws[:, k] * (s0 - new["mu"][k]) ** 2).sum() / tot if tot > 0 else p["sd"][k] ** 2
        new["sd"][k] = max(math.sqrt(max(var, 0.0)), SD_FLOOR)
        if cfg.do_rate is None:
            new["pdo"][k] = (g[:, k] @ (a_d == 1) + 1.0) / (g[:, k].sum() + 2.0)
        wd = g[:, k] * (a_d == 1)
        q = _sigmoid(p["nu"][k] + p["beta"] * x)
        grad = (wd * (sell - q)).sum() - NU_RIDGE * p["nu"][k]
        hess = (wd * q * (1 - q)).sum() + NU_RIDGE
        new["nu"][k] = p["nu"][k] + min(max(grad / hess, -cfg.max_step), cfg.max_step)
        new["xi"][k] = ((wd * o).sum() + 1.0) / (wd.sum() + 2.0)
    if cfg.fit_slope:
        grad, hess = 0.0, 1e-3
        for k in range(2):
            wd = g[:, k] * (a_d == 1)
            q = _sigmoid(new["nu"][k] + p["beta"] * x)
            grad += (wd * (sell - q) * x).sum()
            hess += (wd * q * (1 - q) * x * x).sum()
        new["beta"] = p["beta"] + min(max(grad / hess, -cfg.max_step), cfg.max_step)
    if cfg.fixed_transition is None and len(xi):
        counts = xi.sum(axis=0)
        prior = np.array([[cfg.alpha_a[0], cfg.alpha_a[1]], [cfg.alpha_a[1], cfg.alpha_a[0]]])
        a = counts + prior - 1.0
        a = a / a.sum(axis=1, keepdims=True)
        new["p01"], new["p10"] = float(a[0, 1]), float(a[1, 0])
    new["pi"] = [float(min(max(g[0, 0], 1e-6), 1 - 1e-6)), float(min(max(g[0, 1], 1e-6), 1 - 1e-6))]
    return new


def _initial(d: dict, cfg: EMSettings, start: int, rng: np.random.Generator) -> tuple[dict, np.ndarray | None]:
    p01, p10 = cfg.fixed_transition or (0.05, 0.2)
    base = {"pi": [0.5, 0.5], "p01": p01, "p10": p10, "mu": list(cfg.mu_prior), "sd": [1.0, 0.7],
            "pdo": list(cfg.do_rate or (0.4, 0.2)), "nu": [-0.6, 0.6], "xi": [0.25, 0.75], "beta": cfg.beta_x}
    n = len(d["s"])
    if start == 0 and cfg.plain_start:
        return base, None
    if start < 4:
        base["mu"] = [float(cfg.mu_prior[0] + rng.normal(0, 0.3)), float(cfg.mu_prior[1] + rng.normal(0, 0.3))]
        base["sd"] = [float(rng.uniform(0.5, 1.2)), float(rng.uniform(0.5, 1.2))]
        base["nu"] = [float(rng.normal(-0.6, 0.5)), float(rng.normal(0.6, 0.5))]
        return base, None
    if start < 8:
        g1 = rng.uniform(0.0, 1.0, n)
        return base, np.column_stack([1 - g1, g1])
    tilt = 0.05 if start == 8 else -0.05
    g1 = np.full(n, 0.5) + tilt * np.sign(np.nan_to_num(d["s"]) - np.nanmean(d["s"]) if np.any(~np.isnan(d["s"])) else 0)
    return base, np.column_stack([1 - g1, g1])


def _one_start(d: dict, cfg: EMSettings, start: int, rng) -> dict:
    p, g0 = _initial(d, cfg, start, rng)
    if g0 is not None:
        p = _m_step(d, g0, np.zeros((0, 2, 2)), p, cfg)
    prev = -np.inf
    ll = -np.inf
    it = 0
    for it in range(1, cfg.n_iter + 1):
        log_a = np.log(np.array([[1 - p["p01"], p["p01"]], [p["p10"], 1 - p["p10"]]]))
        _, g, inc, xi = forward_backward(_log_emissions(d, p), np.log(np.array(p["pi"])), log_a)
        ll = float(inc.sum())
        p = _m_step(d, g, xi, p, cfg)
        if np.isfinite(prev) and abs(ll - prev) <= cfg.tol * abs(prev):
            break
        prev = ll
    log_a = np.log(np.array([[1 - p["p01"], p["p01"]], [p["p10"], 1 - p["p10"]]]))
    _, g, inc, _ = forward_backward(_log_emissions(d, p), np.log(np.array(p["pi"])), log_a)
    return {"p": p, "gamma": g, "ll": float(inc.sum()), "n_iter": it}


def swap_states(fit: dict) -> dict:
    p = fit["p"]
    q = {**p, "mu": p["mu"][::-1], "sd": p["sd"][::-1], "pdo": p["pdo"][::-1], "nu": p["nu"][::-1],
         "xi": p["xi"][::-1], "pi": p["pi"][::-1], "p01": p["p10"], "p10": p["p01"]}
    return {**fit, "p": q, "gamma": fit["gamma"][:, ::-1]}


FIT_SCHEMA = ("entity_id long, cell double, T int, loglik double, mu0 double, mu1 double, sd0 double, sd1 double, "
              "p01 double, p10 double, nu0 double, nu1 double, xi0 double, xi1 double, beta double, "
              "n_iter int, swapped boolean, multistart_share double, second_loglik double, "
              "second_mu0 double, second_mu1 double, gamma1 array<double>")


def start_fits(pdf: pd.DataFrame, cfg: EMSettings) -> list[dict]:
    """The fits of every start to one entity's rows, which are in order of time."""
    d = {"s": pdf["s"].to_numpy(float), "a_s": pdf["a_s"].to_numpy(int), "a_d": pdf["a_d"].to_numpy(int),
         "sell": (pdf["delta"].to_numpy(int) == -1).astype(float), "o": pdf["o"].to_numpy(float),
         "x": pdf["x"].to_numpy(float)}
    entity = str(int(pdf["entity_id"].iloc[0]))
    fits = []
    for start in range(cfg.n_starts):
        rng = np.random.default_rng([cfg.seed, zlib.crc32(entity.encode()), start])
        fits.append(_one_start(d, cfg, start, rng))
    return fits


def fit_entity(pdf: pd.DataFrame, cfg: EMSettings) -> dict:
    pdf = pdf.sort_values("t")
    entity = int(pdf["entity_id"].iloc[0])
    fits = start_fits(pdf, cfg)
    order = sorted(range(len(fits)), key=lambda i: -fits[i]["ll"])
    best = fits[order[0]]
    swapped = best["p"]["mu"][0] > best["p"]["mu"][1]
    if swapped:
        best = swap_states(best)
    second = fits[order[1]] if len(order) > 1 else None
    if second is not None and second["p"]["mu"][0] > second["p"]["mu"][1]:
        second = swap_states(second)
    share = sum(1 for f in fits if abs(f["ll"] - best["ll"]) <= 1e-3 * abs(best["ll"])) / len(fits)
    p = best["p"]
    return {"entity_id": entity, "T": len(pdf), "loglik": best["ll"], "mu0": p["mu"][0], "mu1": p["mu"][1],
            "sd0": p["sd"][0], "sd1": p["sd"][1], "p01": p["p01"], "p10": p["p10"], "nu0": p["nu"][0],
            "nu1": p["nu"][1], "xi0": p["xi"][0], "xi1": p["xi"][1], "beta": p["beta"],
            "n_iter": best["n_iter"], "swapped": bool(swapped), "multistart_share": share,
            "second_loglik": second["ll"] if second else None,
            "second_mu0": second["p"]["mu"][0] if second else None,
            "second_mu1": second["p"]["mu"][1] if second else None,
            "gamma1": best["gamma"][:, 1].tolist()}


PANEL_INPUT = ["entity_id", "t", "x", "s", "delta", "o", "a_s", "a_d"]


# Fit tasks per core: enough that long series do not leave cores idle.
FIT_TASKS_PER_CORE = 4


def spread_groups(rows: DataFrame, keys: list[str], n_groups: int) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` into enough partitions for the
    cluster's cores (never more than the groups).  The fits are CPU-heavy on
    little data, so size-based partition coalescing would serialise them; an
    explicit partition count keeps them spread, and the grouped operator
    reuses this partitioning without a second shuffle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(1, min(n_groups, FIT_TASKS_PER_CORE * cores)), *keys)


def em_fit(panel: DataFrame, cfg: EMSettings = EMSettings()) -> DataFrame:
    """Best-of-starts EM fit per entity (the truth columns are not read)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rec = fit_entity(pdf, cfg)
        rec["cell"] = float(cfg.v_prior)
        return pd.DataFrame([rec])
    rows = panel.select(*PANEL_INPUT)
    n_entities = rows.select("entity_id").distinct().count()
    return spread_groups(rows, ["entity_id"], n_entities).groupBy("entity_id").applyInPandas(run, FIT_SCHEMA)


def hellinger_gaussian(m0, s0, m1, s1):
    """Hellinger distance between N(m0, s0^2) and N(m1, s1^2) as a column."""
    bc = F.sqrt(2 * s0 * s1 / (s0 * s0 + s1 * s1)) * F.exp(-((m0 - m1) ** 2) / (4 * (s0 * s0 + s1 * s1)))
    return F.sqrt(F.greatest(F.lit(0.0), F.lit(1.0) - bc))


def identifiability_flags(fits: DataFrame, ll_tol: float = 1e-3, sd_gap: float = 2.0,
                          min_hellinger: float = 0.1) -> DataFrame:
    pooled = F.sqrt((F.col("sd0") ** 2 + F.col("sd1") ** 2) / 2)
    near = F.abs(F.col("loglik") - F.col("second_loglik")) <= F.lit(ll_tol) * F.abs(F.col("loglik"))
    apart = F.greatest(F.abs(F.col("mu0") - F.col("second_mu0")), F.abs(F.col("mu1") - F.col("second_mu1"))) \
        > F.lit(sd_gap) * pooled
    h = hellinger_gaussian(F.col("mu0"), F.col("sd0"), F.col("mu1"), F.col("sd1"))
    weak = F.coalesce(near & apart, F.lit(False))
    overlap = h < min_hellinger
    return fits.select("entity_id", "T", "loglik", "second_loglik", h.alias("hellinger"),
                       weak.alias("weak_identification"), overlap.alias("states_overlap"),
                       (weak | overlap).alias("flagged"))
