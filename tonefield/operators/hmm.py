"""Two-state hidden-Markov models over weekly entity panels.

Each panel row carries a say signal ``s`` (observed when ``a_s = 1``), a
do-channel presence flag ``a_d``, and when present a sell indicator
(``delta = -1``) whose log-odds depend on the covariate ``x`` and a flag
``o``.  Log-emissions are column expressions; the forward recursion for the
log-likelihood is one JVM-side array fold per entity; forward-backward
smoothing and EM fitting run per entity in ``applyInPandas`` (an entity's
series is bounded by its number of weeks), with all recursions in log space
so long series stay finite.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonefield.functions.stats import correlation
from tonefield.operators.ordering import value_positions

LOG_2PI = math.log(2.0 * math.pi)


@dataclass(frozen=True)
class TwoStateModel:
    """Parameters of a two-state model; state 1 is the high-signal state."""
    start: tuple[float, float] = (0.5, 0.5)
    p01: float = 0.05
    p10: float = 0.2
    mu: tuple[float, float] = (0.0, 0.4)
    sd: tuple[float, float] = (1.0, 0.7)
    p_do: tuple[float, float] = (0.4, 0.2)
    nu: tuple[float, float] = (-0.6, 0.6)
    beta_x: float = 0.5
    p_flag: tuple[float, float] = (0.25, 0.75)

    def log_transition(self) -> np.ndarray:
        return np.log(np.array([[1 - self.p01, self.p01], [self.p10, 1 - self.p10]]))


FIXED_MODEL = TwoStateModel()


def _log_sigmoid(z: Column) -> Column:
    """log(logistic(z)), stable for large |z|."""
    return F.least(z, F.lit(0.0)) - F.log1p(F.exp(-F.abs(z)))


def log_emission(k: int, m: TwoStateModel) -> Column:
    """Log-emission of a panel row in state k."""
    say = (F.lit(-0.5 * LOG_2PI - math.log(m.sd[k]))
           - F.lit(0.5) * ((F.col("s") - F.lit(m.mu[k])) / F.lit(m.sd[k])) ** 2)
    out = F.when(F.col("a_s") == 1, say).otherwise(F.lit(0.0))
    out = out + F.when(F.col("a_d") == 1, F.lit(math.log(m.p_do[k]))).otherwise(F.lit(math.log(1 - m.p_do[k])))
    z = F.lit(m.nu[k]) + F.lit(m.beta_x) * F.col("x")
    sell = F.when(F.col("delta") == -1, _log_sigmoid(z)).otherwise(_log_sigmoid(-z))
    flag = F.when(F.col("o") == 1, F.lit(math.log(m.p_flag[k]))).otherwise(F.lit(math.log(1 - m.p_flag[k])))
    return out + F.when(F.col("a_d") == 1, sell + flag).otherwise(F.lit(0.0))


def with_emissions(panel: DataFrame, m: TwoStateModel = FIXED_MODEL) -> DataFrame:
    return panel.withColumn("le0", log_emission(0, m)).withColumn("le1", log_emission(1, m))


def _lse(a: Column, b: Column) -> Column:
    hi = F.greatest(a, b)
    return hi + F.log(F.exp(a - hi) + F.exp(b - hi))


def forward_loglik(panel: DataFrame, m: TwoStateModel = FIXED_MODEL) -> DataFrame:
    """Per entity: T and the log-likelihood of its series, by a normalised
    log-space forward recursion folded over the entity's ordered rows."""
    e = with_emissions(panel, m)
    series = e.groupBy("entity_id").agg(
        F.count(F.lit(1)).cast("int").alias("T"),
        F.array_sort(F.collect_list(F.struct("t", "le0", "le1"))).alias("xs"))
    la = m.log_transition()
    lp0, lp1 = math.log(m.start[0]), math.log(m.start[1])
    init = F.struct(F.lit(None).cast("double").alias("f0"), F.lit(None).cast("double").alias("f1"),
                    F.lit(0.0).alias("ll"))

    def step(acc: Column, x: Column) -> Column:
        first = acc["f0"].isNull()
        a0 = F.when(first, F.lit(lp0) + x["le0"]).otherwise(
            x["le0"] + _lse(acc["f0"] + F.lit(float(la[0, 0])), acc["f1"] + F.lit(float(la[1, 0]))))
        a1 = F.when(first, F.lit(lp1) + x["le1"]).otherwise(
            x["le1"] + _lse(acc["f0"] + F.lit(float(la[0, 1])), acc["f1"] + F.lit(float(la[1, 1]))))
        c = _lse(a0, a1)
        return F.struct((a0 - c).alias("f0"), (a1 - c).alias("f1"), (acc["ll"] + c).alias("ll"))

    return series.select("entity_id", "T", F.aggregate("xs", init, step)["ll"].alias("loglik"))


# ---------------------------------------------------------------- numpy recursions

def _logsumexp(a: np.ndarray, axis: int) -> np.ndarray:
    hi = np.max(a, axis=axis, keepdims=True)
    hi = np.where(np.isfinite(hi), hi, 0.0)
    return np.squeeze(hi, axis=axis) + np.log(np.sum(np.exp(a - hi), axis=axis))


def forward_backward(le: np.ndarray, log_pi: np.ndarray, log_a: np.ndarray):
    """Scaled forward-backward for a (T, 2) array of log-emissions.

    Each step's emissions are shifted by their maximum before exponentiating
    and every forward step is normalised, so no probability underflows; the
    log of each step's normaliser plus its shift is the log-likelihood
    increment.  The two-state recursion runs on Python floats (a numpy call
    per step would cost more than the arithmetic).

    Returns (filtered posteriors (T,2), smoothed posteriors (T,2),
    per-step log-likelihood increments (T,), pairwise posteriors (T-1,2,2))."""
    n = le.shape[0]
    shift = np.max(le, axis=1)
    shift = np.where(np.isfinite(shift), shift, 0.0)
    e = np.exp(le - shift[:, None])
    a = np.exp(log_a)
    a00, a01, a10, a11 = (float(v) for v in a.ravel())
    e0, e1 = e[:, 0].tolist(), e[:, 1].tolist()
    f0, f1, c = [0.0] * n, [0.0] * n, [0.0] * n
    pi = np.exp(log_pi)
    x0, x1 = float(pi[0]) * e0[0], float(pi[1]) * e1[0]
    tot = x0 + x1
    c[0], f0[0], f1[0] = tot, x0 / tot, x1 / tot
    for t in range(1, n):
        p0, p1 = f0[t - 1], f1[t - 1]
        x0 = (p0 * a00 + p1 * a10) * e0[t]
        x1 = (p0 * a01 + p1 * a11) * e1[t]
        tot = x0 + x1
        c[t], f0[t], f1[t] = tot, x0 / tot, x1 / tot
    b0, b1 = [1.0] * n, [1.0] * n
    for t in range(n - 2, -1, -1):
        y0, y1 = e0[t + 1] * b0[t + 1], e1[t + 1] * b1[t + 1]
        b0[t] = (a00 * y0 + a01 * y1) / c[t + 1]
        b1[t] = (a10 * y0 + a11 * y1) / c[t + 1]
    alpha = np.column_stack([f0, f1])
    beta = np.column_stack([b0, b1])
    gamma = alpha * beta
    gamma /= gamma.sum(axis=1, keepdims=True)
    scale = np.asarray(c)
    inc = np.log(scale) + shift
    if n > 1:
        xi = alpha[:-1, :, None] * a[None, :, :] * (e[1:] * beta[1:])[:, None, :] / scale[1:, None, None]
        xi = xi / xi.reshape(n - 1, 4).sum(axis=1)[:, None, None]
    else:
        xi = np.zeros((0, 2, 2))
    return alpha, gamma, inc, xi


POSTERIOR_SCHEMA = ("entity_id long, t int, p_filtered double, p_smoothed double, "
                    "increment double, loglik_to_t double")


def _posterior_group(m: TwoStateModel):
    log_pi = np.log(np.array(m.start))
    log_a = m.log_transition()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        le = pdf[["le0", "le1"]].to_numpy(dtype=float)
        filt, smooth, inc, _ = forward_backward(le, log_pi, log_a)
        return pd.DataFrame({
            "entity_id": pdf["entity_id"].to_numpy(), "t": pdf["t"].to_numpy(),
            "p_filtered": filt[:, 1], "p_smoothed": smooth[:, 1],
            "increment": inc, "loglik_to_t": np.cumsum(inc)})
    return run


def posteriors(panel: DataFrame, m: TwoStateModel = FIXED_MODEL) -> DataFrame:
    """Per panel row: filtered and smoothed P(state 1), log-likelihood increment."""
    return posteriors_of_emissions(with_emissions(panel, m).select("entity_id", "t", "le0", "le1"), m)


def posteriors_of_emissions(emissions: DataFrame, m: TwoStateModel = FIXED_MODEL) -> DataFrame:
    """``posteriors`` from rows that hold their log-emissions ``le0`` and ``le1``."""
    return emissions.groupBy("entity_id").applyInPandas(_posterior_group(m), POSTERIOR_SCHEMA)


def entropy_of(p: Column) -> Column:
    def term(q: Column) -> Column:
        return F.when(q > 0, q * F.log(q)).otherwise(F.lit(0.0))
    return -(term(p) + term(F.lit(1.0) - p))


def smoothed_posterior(post: DataFrame) -> DataFrame:
    return post.select("entity_id", "t", "p_filtered", "p_smoothed",
                       F.when(F.col("p_smoothed") > 0.5, 1).otherwise(0).alias("map_state"),
                       entropy_of(F.col("p_smoothed")).alias("entropy"))


def _bin(p: Column) -> Column:
    return F.least(F.floor(p * 10), F.lit(9)).cast("int")


def state_recovery_metrics(smoothed: DataFrame, panel: DataFrame) -> DataFrame:
    rows = smoothed.join(panel.select("entity_id", "t", "z"), ["entity_id", "t"])
    per = rows.groupBy("entity_id").agg(
        F.count(F.lit(1)).cast("int").alias("T"),
        F.avg((F.col("map_state") != F.col("z")).cast("double")).alias("hamming"),
        F.avg("entropy").alias("mean_entropy"))
    bins = (rows.withColumn("bin", _bin(F.col("p_smoothed")))
            .groupBy("entity_id", "bin").agg(F.count(F.lit(1)).alias("n_b"), F.avg("p_smoothed").alias("mp"),
                                             F.avg(F.col("z").cast("double")).alias("mz")))
    ece = (bins.join(per.select("entity_id", "T"), "entity_id")
           .groupBy("entity_id").agg(F.sum(F.col("n_b") / F.col("T") * F.abs(F.col("mp") - F.col("mz"))).alias("ece")))
    return per.join(ece, "entity_id").select(
        "entity_id", "T", "hamming", F.least("hamming", F.lit(1.0) - F.col("hamming")).alias("hamming_folded"),
        "ece", "mean_entropy")


STRATA = (("all", None, None), ("short", None, 20), ("medium", 20, 50), ("long", 50, None))


def cohort_summary(metrics: DataFrame, panel: DataFrame, value: str = "hamming_folded") -> DataFrame:
    """Per (cohort, stratum): n, mean, population sd, min, nearest-rank quartiles, max."""
    cohorts = panel.groupBy("entity_id").agg(F.first("cohort").alias("cohort"))
    m = metrics.join(cohorts, "entity_id")
    items = []
    for name, lo, hi in STRATA:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("T") >= lo)
        if hi is not None:
            cond = cond & (F.col("T") < hi)
        items.append(F.when(cond, F.lit(name)))
    rows = m.select("entity_id", "cohort", F.col(value).alias("v"),
                    F.explode(F.filter(F.array(*items), lambda s: s.isNotNull())).alias("stratum"))
    pos = value_positions(rows, ["cohort", "stratum"], "v", "entity_id")
    n = F.col("group_n")
    q = pos.groupBy("cohort", "stratum").agg(
        F.max(F.when(F.col("pos") == F.floor(n / 4), F.col("v"))).alias("q25"),
        F.max(F.when(F.col("pos") == F.floor(n / 2), F.col("v"))).alias("median"),
        F.max(F.when(F.col("pos") == F.floor(3 * n / 4), F.col("v"))).alias("q75"))
    stats = rows.groupBy("cohort", "stratum").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    return stats.join(q, ["cohort", "stratum"]).select(
        "cohort", "stratum", "n", "mean", "sd", "min", "q25", "median", "q75", "max")


def reliability_table(smoothed: DataFrame, panel: DataFrame) -> DataFrame:
    rows = smoothed.join(panel.select("entity_id", "t", "z"), ["entity_id", "t"])
    return (rows.withColumn("bin", _bin(F.col("p_smoothed"))).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p_smoothed").alias("mean_p"),
        F.avg(F.col("z").cast("double")).alias("observed"))
        .withColumn("gap", F.col("observed") - F.col("mean_p")))


def concept_drift_trigger(post: DataFrame, min_history: int = 3, n_sd: float = 3.0) -> DataFrame:
    w = Window.partitionBy("entity_id").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    cnt = F.count("increment").over(w)
    mean = F.avg("increment").over(w)
    sd = F.stddev_samp("increment").over(w)
    flag = (cnt >= min_history) & (F.abs(F.col("increment") - mean) > F.lit(n_sd) * sd)
    return post.select("entity_id", "t", "increment", F.coalesce(flag, F.lit(False)).alias("drift_flag"))


def absorption_check(panel: DataFrame, post: DataFrame, r2_limit: float = 0.5, min_occupancy: float = 5.0) -> DataFrame:
    said = panel.where(F.col("s").isNotNull()).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_s"), correlation(F.col("s"), F.col("x")).alias("r"),
        F.stddev_pop("s").alias("sd_s"), F.stddev_pop("x").alias("sd_x"))
    occ = post.groupBy("entity_id").agg(F.count(F.lit(1)).alias("T"), F.sum("p_smoothed").alias("occupancy_1"))
    j = occ.join(said, "entity_id", "left")
    r2 = F.when((F.col("n_s") >= 3) & (F.col("sd_s") > 0) & (F.col("sd_x") > 0), F.col("r") * F.col("r"))
    j = j.withColumn("r2", r2).withColumn("occupancy_0", F.col("T") - F.col("occupancy_1"))
    return j.select("entity_id", "r2", "occupancy_0", "occupancy_1",
                    F.coalesce(F.col("r2") > r2_limit, F.lit(False)).alias("absorbed"),
                    (F.least("occupancy_0", "occupancy_1") < min_occupancy).alias("thin_state"))


# ---------------------------------------------------------------- per-entity logistic slope

def logistic_mle(x: np.ndarray, y: np.ndarray, max_iter: int = 100, tol: float = 1e-10):
    """Maximum-likelihood (alpha, beta) of P(y=1) = logistic(alpha + beta x),
    or None when no finite maximum exists (all y equal, separation, < 2 distinct x)."""
    if len(np.unique(x)) < 2 or y.min() == y.max():
        return None
    x0, x1 = x[y == 0], x[y == 1]
    if x0.max() <= x1.min() or x1.max() <= x0.min():
        return None
    X = np.column_stack([np.ones_like(x), x])
    w = np.zeros(2)
    for _ in range(max_iter):
        p = 1.0 / (1.0 + np.exp(-(X @ w)))
        grad = X.T @ (y - p)
        hess = (X * (p * (1 - p))[:, None]).T @ X
        step = np.linalg.solve(hess, grad)
        w = w + step
        if np.max(np.abs(step)) < tol:
            break
    if not np.all(np.isfinite(w)):
        return None
    return float(w[0]), float(w[1])


def entity_sell_slope(panel: DataFrame) -> DataFrame:
    rows = panel.where(F.col("a_d") == 1).select(
        "entity_id", "x", F.when(F.col("delta") == -1, 1).otherwise(0).alias("y"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        res = logistic_mle(pdf["x"].to_numpy(float), pdf["y"].to_numpy(float))
        return pd.DataFrame({"entity_id": [int(pdf["entity_id"].iloc[0])], "n": [len(pdf)],
                             "beta": [None if res is None else res[1]], "converged": [res is not None]})

    return rows.groupBy("entity_id").applyInPandas(fit, "entity_id long, n long, beta double, converged boolean")


def conditional_sell_ratio(panel: DataFrame, reg: float = 1e-6) -> DataFrame:
    """Pr(sell | bullish say, x) / Pr(sell | x) per do-observed row.

    Two pooled logistic regressions (Spark ML) on the rows where insiders
    were observed: sell on x and a bullish-say indicator (s > 0), and sell
    on x alone; the ratio compares them at each row's x with bullish = 1."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    rows = (panel.where(F.col("a_d") == 1)
            .select("entity_id", "t", "x", F.when(F.col("delta") == -1, 1.0).otherwise(0.0).alias("label"),
                    F.when((F.col("a_s") == 1) & (F.col("s") > 0), 1.0).otherwise(0.0).alias("bullish")))
    full = VectorAssembler(inputCols=["x", "bullish"], outputCol="f_full").transform(rows)
    full = VectorAssembler(inputCols=["x"], outputCol="f_x").transform(full)
    m_full = LogisticRegression(featuresCol="f_full", labelCol="label", regParam=reg).fit(full)
    m_x = LogisticRegression(featuresCol="f_x", labelCol="label", regParam=reg).fit(full)
    b_x, b_bull = m_full.coefficients.toArray().tolist()
    a_full = m_full.intercept
    a_x, (c_x,) = m_x.intercept, m_x.coefficients.toArray().tolist()
    p_bull = logistic_col(F.lit(a_full) + F.lit(b_x) * F.col("x") + F.lit(b_bull))
    p_x = logistic_col(F.lit(a_x) + F.lit(c_x) * F.col("x"))
    return rows.select("entity_id", "t", "x", "bullish", p_bull.alias("p_sell_bullish"),
                       p_x.alias("p_sell_x"), (p_bull / p_x).alias("ratio"))


def logistic_col(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
