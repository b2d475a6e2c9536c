"""Say-versus-do: weekly company tone against insiders' net buying.

'Say' is the token-weighted mean headline sentiment of a company's week;
'do' is the role-weighted, cluster-boosted net dollar buying of its
insiders.  Both are z-scored within the company's (or insider's) own
history; their scaled difference is the divergence signal.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonefield.functions.scalar import week_start
from tonefield.functions.stats import correlation, normal_two_sided_p
from tonefield.functions.text import tokens
from tonefield.operators.insider import CLUSTER_BONUS, ROLE_WEIGHTS
from tonefield.operators.joins import broadcast_if_small, next_after
from tonefield.operators.ordering import benjamini_hochberg, seeded_hash, seeded_positions
from tonefield.session import cut_lineage


def zscore_within(value: str, group: list[str]) -> Column:
    """(value - mean) / sample sd over the group; null when sd is null or 0."""
    w = Window.partitionBy(*group)
    sd = F.stddev_samp(value).over(w)
    return F.when(sd.isNotNull() & (sd != 0), (F.col(value) - F.avg(value).over(w)) / sd)


def company_documents(dated: DataFrame, ticker_cik: DataFrame) -> DataFrame:
    """Scored documents of known companies with ``weight``, their token count; those without tokens are dropped."""
    return (dated.join(ticker_cik, "ticker")
            .withColumn("weight", F.size(tokens(F.col("text_clean"))))
            .where(F.col("weight") > 0))


def say_means(documents: DataFrame, period: str) -> DataFrame:
    """Per company and ``period``: documents and their token-weighted mean lexicon score."""
    return documents.groupBy("cik", period).agg(
        F.count(F.lit(1)).alias("n_docs"),
        (F.sum(F.col("weight") * F.col("lexicon_score")) / F.sum("weight")).alias("say_raw"))


def say_score(dated: DataFrame, ticker_cik: DataFrame) -> DataFrame:
    """Per (cik, week_start): documents, token-weighted mean lexicon score and its z-score."""
    weekly = say_means(company_documents(dated, ticker_cik), "week_start")
    return weekly.withColumn("say_z", zscore_within("say_raw", ["cik"]))


def signed_value(trades: DataFrame, boost: Column) -> Column:
    """Role-weighted and boosted value of a trade, negative for sales."""
    roles = F.create_map(*[x for k, v in ROLE_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    weight = F.coalesce(F.try_element_at(roles, trades["role"]), F.lit(ROLE_WEIGHTS["Other"]))
    sign = F.when(trades["direction"] == "buy", 1.0).when(trades["direction"] == "sell", -1.0).otherwise(0.0)
    return weight * boost * trades["value"] * sign


def weighted_trades(om: DataFrame, clusters: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Open-market trades that count, with ``amount``: signed, role-weighted and cluster-boosted value."""
    kept = (om.join(exclusions.where(~F.col("excluded")).select("trade_id"), "trade_id", "left_semi")
            .join(clusters.select("trade_id", "clustered"), "trade_id", "left"))
    boost = F.when(F.coalesce("clustered", F.lit(False)), F.lit(CLUSTER_BONUS)).otherwise(F.lit(1.0))
    return kept.withColumn("amount", signed_value(kept, boost))


def do_score(om: DataFrame, clusters: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Per (insider_id, week_start): signed, role-weighted, cluster-boosted dollar value and its
    z-score, with the ids of the trades behind it."""
    weekly = (weighted_trades(om, clusters, exclusions).withColumn("week_start", week_start(F.col("trade_date")))
              .groupBy("insider_id", "week_start").agg(
                  F.min("cik").alias("cik"),
                  F.sum("amount").alias("raw"),
                  F.count(F.lit(1)).alias("n_trades"), F.collect_list("trade_id").alias("trade_ids")))
    return weekly.withColumn("do_z", zscore_within("raw", ["insider_id"]))


def company_do(do: DataFrame) -> DataFrame:
    weekly = do.groupBy("cik", "week_start").agg(F.sum("raw").alias("do_raw"), F.sum("n_trades").alias("n_trades"))
    return weekly.withColumn("do_z", zscore_within("do_raw", ["cik"]))


def say_do_divergence(say: DataFrame, do: DataFrame) -> DataFrame:
    comp = company_do(do)
    j = (say.select("cik", "week_start", "say_z").join(comp.select("cik", "week_start", "do_z"),
                                                       ["cik", "week_start"])
         .where(F.col("say_z").isNotNull() & F.col("do_z").isNotNull()))
    s, d = F.col("say_z"), F.col("do_z")
    cls = (F.when((s > 0) & (d > 0), "aligned_bull").when((s <= 0) & (d <= 0), "aligned_bear")
           .when((s > 0) & (d <= 0), "bearish_divergence").otherwise("bullish_divergence"))
    return j.select("cik", "week_start", "say_z", "do_z",
                    ((s - d) / F.lit(math.sqrt(2.0))).alias("divergence"), cls.alias("class"))


def fdr_bh(div: DataFrame, q: float = 0.05) -> DataFrame:
    tests = cut_lineage(div.select("cik", "week_start", normal_two_sided_p(F.col("divergence")).alias("p")))
    adj = benjamini_hochberg(tests, "p")
    return adj.select("cik", "week_start", "p", "p_adj", (F.col("p_adj") <= q).alias("significant"))


def divergence_rollup(div: DataFrame, firms: DataFrame) -> DataFrame:
    rows = div.join(firms.select("cik", "sector"), "cik", "left").withColumn(
        "sector", F.coalesce("sector", F.lit("unknown")))
    g = rows.rollup("sector", "cik").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n"),
        F.avg("divergence").alias("mean_divergence"),
        F.avg((F.col("class") == "bearish_divergence").cast("double")).alias("share_bearish"))
    level = F.when(F.col("_gid") == 0, "firm").when(F.col("_gid") == 1, "sector").otherwise("market")
    return g.select(level.alias("level"), "sector", "cik", "n", "mean_divergence", "share_bearish")


def divergence_events_car(div: DataFrame, ticker_cik: DataFrame, prices: DataFrame,
                          threshold: float = 2.0, horizons=(21, 63, 252)) -> DataFrame:
    """Forward raw and market-adjusted returns after strong divergence weeks.

    The events, the prices and the market returns are each read for every horizon, so they are
    worked out once and stored."""
    prices = cut_lineage(prices)
    events = (div.where(F.abs("divergence") > threshold)
              .join(ticker_cik, "cik")
              .withColumn("_from", F.date_add("week_start", 7)))
    idx = prices.withColumn("i", F.row_number().over(Window.partitionBy("ticker").orderBy("trade_date")))
    base = next_after(events, idx, ["ticker"], "_from", "trade_date", ["trade_date", "close", "i"], strict=False)
    base = base.withColumnRenamed("trade_date", "d0").withColumnRenamed("close", "c0").withColumnRenamed("i", "i0")
    out = base
    for k in horizons:
        fwd = idx.select("ticker", (F.col("i") - k).alias("i0"), F.col("trade_date").alias(f"d{k}"),
                         F.col("close").alias(f"c{k}"))
        out = out.join(fwd, ["ticker", "i0"], "left").withColumn(f"ret_{k}", F.col(f"c{k}") / F.col("c0") - 1)
    out = cut_lineage(out)
    # Market return between each needed pair of dates: mean over tickers with closes on both.
    pairs = None
    for k in horizons:
        p = out.select(F.col("d0").alias("a"), F.col(f"d{k}").alias("b")).where(F.col("b").isNotNull())
        pairs = p if pairs is None else pairs.unionByName(p)
    pairs = pairs.distinct()
    pa = prices.select("ticker", F.col("trade_date").alias("a"), F.col("close").alias("ca"))
    pb = prices.select("ticker", F.col("trade_date").alias("b"), F.col("close").alias("cb"))
    market = (pairs.join(pa, "a").join(pb, ["ticker", "b"])
              .groupBy("a", "b").agg(F.avg(F.col("cb") / F.col("ca") - 1).alias("mkt")))
    market = cut_lineage(market)
    for k in horizons:
        m = market.select(F.col("a").alias("d0"), F.col("b").alias(f"d{k}"), F.col("mkt").alias(f"m{k}"))
        out = out.join(m, ["d0", f"d{k}"], "left").withColumn(f"car_{k}", F.col(f"ret_{k}") - F.col(f"m{k}"))
    cols = ["cik", "week_start", "divergence"]
    for k in horizons:
        cols += [f"ret_{k}", f"car_{k}"]
    return out.select(*cols)


def cusum_flags(say: DataFrame, k: float = 0.5, h: float = 5.0) -> DataFrame:
    """Two-sided CUSUM on each company's weekly say z-score with restart after a flag.

    The recursion runs as one array fold per company (JVM-side); a company's
    series is bounded by its number of weeks."""
    series = (say.where(F.col("say_z").isNotNull()).groupBy("cik")
              .agg(F.array_sort(F.collect_list(F.struct("week_start", "say_z"))).alias("xs")))
    init = F.struct(F.lit(0.0).alias("sp"), F.lit(0.0).alias("sn"),
                    F.array().cast("array<struct<week_start:date,s_pos:double,s_neg:double,flag:boolean>>")
                    .alias("out"))

    def step(acc: Column, x: Column) -> Column:
        sp = F.greatest(F.lit(0.0), acc["sp"] + x["say_z"] - F.lit(k))
        sn = F.greatest(F.lit(0.0), acc["sn"] - x["say_z"] - F.lit(k))
        flag = (sp > F.lit(h)) | (sn > F.lit(h))
        rec = F.struct(x["week_start"].alias("week_start"), sp.alias("s_pos"), sn.alias("s_neg"), flag.alias("flag"))
        return F.struct(F.when(flag, F.lit(0.0)).otherwise(sp).alias("sp"),
                        F.when(flag, F.lit(0.0)).otherwise(sn).alias("sn"),
                        F.concat(acc["out"], F.array(rec)).alias("out"))

    folded = series.select("cik", F.aggregate("xs", init, step)["out"].alias("out"))
    return folded.select("cik", F.explode("out").alias("r")).select("cik", "r.*")


def weekly_entity_grid(say: DataFrame, do: DataFrame) -> DataFrame:
    """Each company's complete weekly grid with say/do availability flags."""
    s = say.select("cik", "week_start", "say_raw", "n_docs")
    d = company_do(do).select("cik", "week_start", "do_raw", "n_trades")
    weeks = s.select("cik", "week_start").unionByName(d.select("cik", "week_start"))
    span = weeks.groupBy("cik").agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    grid = span.select("cik", "lo", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    out = grid.join(s, ["cik", "week_start"], "left").join(d, ["cik", "week_start"], "left")
    return out.select(
        "cik", "week_start", (F.datediff("week_start", "lo") / 7).cast("int").alias("t"),
        "say_raw", "do_raw", F.col("say_raw").isNotNull().cast("int").alias("a_s"),
        F.col("do_raw").isNotNull().cast("int").alias("a_d"),
        F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
        F.coalesce("n_trades", F.lit(0)).cast("long").alias("n_trades"))


def cold_start_fallback(panel: DataFrame, firms: DataFrame, min_t: int = 18) -> DataFrame:
    per = panel.groupBy("entity_id").agg(F.count(F.lit(1)).cast("int").alias("T"),
                                         F.avg("s").alias("own_mean"),
                                         F.sum("s").alias("_sum"), F.count("s").alias("_n"))
    per = per.join(firms.select(F.col("cik").alias("entity_id"), "sector"), "entity_id", "left") \
        .withColumn("sector", F.coalesce("sector", F.lit("unknown")))
    sectors = (per.where(F.col("T") >= min_t).groupBy("sector")
               .agg((F.sum("_sum") / F.sum("_n")).alias("sector_mean")))
    out = per.join(sectors, "sector", "left").withColumn("fallback", F.col("T") < min_t)
    return out.select("entity_id", "T", "own_mean", "fallback",
                      F.when(F.col("fallback"), F.col("sector_mean")).otherwise(F.col("own_mean")).alias("used_mean"))


def lagged_return_covariates(returns: DataFrame, ticker_cik: DataFrame,
                             horizons: tuple[int, ...] = (1, 4, 26)) -> DataFrame:
    """(cik, week_start, ret_<k>...): the company's rolling returns as known
    when the week starts, i.e. those of the week before."""
    cols = [F.col(f"ret_{k}") for k in horizons]
    return (returns.join(ticker_cik, "ticker")
            .select("cik", F.date_add("week_start", 7).alias("week_start"), *cols))


def within_ols(df: DataFrame, entity: str, y: str, xs: list[str]) -> tuple[DataFrame, list[float]]:
    """Panel least squares of ``y`` on ``xs`` with one intercept per entity
    (the within estimator): adds ``_resid``, y minus the entity mean minus
    the slopes times the entity-demeaned covariates.  Rows with a null ``y``
    or covariate are dropped.  The slopes come from one aggregate of the
    k x k cross-product moments; only those k(k+3)/2 sums reach the driver."""
    present = F.col(y).isNotNull()
    for x in xs:
        present = present & F.col(x).isNotNull()
    rows = df.where(present)
    w = Window.partitionBy(entity)
    dm = rows.select("*", *[(F.col(c) - F.avg(c).over(w)).alias(f"_dm_{c}") for c in [y, *xs]])
    k = len(xs)
    moments = [F.sum(F.col(f"_dm_{xs[i]}") * F.col(f"_dm_{xs[j]}")).alias(f"xx_{i}_{j}")
               for i in range(k) for j in range(i, k)]
    moments += [F.sum(F.col(f"_dm_{xs[i]}") * F.col(f"_dm_{y}")).alias(f"xy_{i}") for i in range(k)]
    m = dm.agg(*moments).first()
    xx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xx[i, j] = xx[j, i] = m[f"xx_{i}_{j}"] or 0.0
    xy = np.array([m[f"xy_{i}"] or 0.0 for i in range(k)])
    beta = np.linalg.lstsq(xx, xy, rcond=None)[0] if xx.any() else np.zeros(k)
    fitted = sum((F.lit(float(b)) * F.col(f"_dm_{x}") for b, x in zip(beta, xs)), F.lit(0.0))
    out = dm.withColumn("_resid", F.col(f"_dm_{y}") - fitted)
    return out.drop(*[f"_dm_{c}" for c in [y, *xs]]), [float(b) for b in beta]


def residualized_divergence(say: DataFrame, do: DataFrame, covariates: DataFrame,
                            window: int = 12, min_rows: int = 4) -> DataFrame:
    """Say and do z-scores residualised on the covariates by two separate
    panel regressions (company intercepts), then per company-week the product
    of the two residuals and their correlation over the company's last
    ``window`` weeks that have both (null below ``min_rows`` such weeks)."""
    xs = [c for c in covariates.columns if c not in ("cik", "week_start")]
    # Each regression reads its rows twice (moments, then residuals).
    covariates = cut_lineage(covariates)
    s_rows = cut_lineage(say.select("cik", "week_start", "say_z").join(covariates, ["cik", "week_start"]))
    d_rows = cut_lineage(company_do(do).select("cik", "week_start", "do_z").join(covariates, ["cik", "week_start"]))
    s_res, s_beta = within_ols(s_rows, "cik", "say_z", xs)
    d_res, d_beta = within_ols(d_rows, "cik", "do_z", xs)
    j = (s_res.select("cik", "week_start", "say_z", F.col("_resid").alias("say_resid"))
         .join(d_res.select("cik", "week_start", "do_z", F.col("_resid").alias("do_resid")), ["cik", "week_start"]))
    roll = Window.partitionBy("cik").orderBy("week_start").rowsBetween(-(window - 1), 0)
    n = F.count(F.lit(1)).over(roll)
    return j.select(
        "cik", "week_start", "say_z", "do_z", "say_resid", "do_resid",
        (F.col("say_resid") * F.col("do_resid")).alias("resid_product"),
        F.when(n >= min_rows, correlation(F.col("say_resid"), F.col("do_resid"), roll)).alias("rolling_corr"),
        n.cast("int").alias("window_rows"))


def universe_draws(units: DataFrame, unit_col: str, replicates: int, seed: int = 11) -> DataFrame:
    """(replicate, <unit_col>, copies): ``replicates`` bootstrap resamples of
    the unit universe, each drawing n units with replacement (n = number of
    distinct units).  Draws are generated by ``range`` across partitions and
    are reproducible from ``seed``; units not drawn in a replicate are absent."""
    distinct = units.select(unit_col).distinct()
    positioned = seeded_positions(distinct, [], unit_col, f"universe-{seed}")
    n = positioned.select("group_size").first()
    if n is None:
        schema = f"replicate long, {unit_col} {units.schema[unit_col].dataType.simpleString()}, copies long"
        return units.sparkSession.createDataFrame([], schema)
    n = int(n[0])
    spark = units.sparkSession
    draws = spark.range(replicates * n).select(
        (F.col("id") / F.lit(n)).cast("long").alias("replicate"),
        F.pmod(seeded_hash(f"draw-{seed}", F.col("id")), F.lit(n)).alias("position"))
    counts = draws.groupBy("replicate", "position").agg(F.count(F.lit(1)).alias("copies"))
    lookup = broadcast_if_small(positioned.select(unit_col, "position"))
    return counts.join(lookup, "position").select("replicate", unit_col, "copies")


def bootstrap_stability(div: DataFrame, q: float = 0.05, replicates: int = 200, seed: int = 11) -> DataFrame:
    """Per weekly divergence test: its full-sample BH decision and the share of
    company-universe bootstrap resamples, among those that draw its company,
    in which it stays significant (BH at ``q`` over the resampled test set,
    each drawn copy of a company counting as its own tests)."""
    div = cut_lineage(div.select("cik", "week_start", "divergence"))
    full = fdr_bh(div, q).join(div, ["cik", "week_start"])
    tests = cut_lineage(full.select("cik", "week_start", "p"))
    draws = universe_draws(tests, "cik", replicates, seed)
    per_rep = tests.join(draws, "cik")
    adj = benjamini_hochberg(per_rep, "p", out_col="p_rep", group_cols=["replicate"], weight_col="copies")
    stab = adj.groupBy("cik", "week_start").agg(
        F.count(F.lit(1)).alias("n_drawn"),
        F.count_if(F.col("p_rep") <= F.lit(q)).alias("n_significant"))
    out = full.join(stab, ["cik", "week_start"], "left")
    n_drawn = F.coalesce("n_drawn", F.lit(0)).cast("long")
    return out.select(
        "cik", "week_start", "divergence", "p", "p_adj", F.col("significant").alias("finding"),
        n_drawn.alias("n_drawn"), F.coalesce("n_significant", F.lit(0)).cast("long").alias("n_significant"),
        F.when(n_drawn > 0, F.col("n_significant") / n_drawn).alias("stability_share"))
