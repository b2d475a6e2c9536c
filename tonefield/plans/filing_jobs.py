"""Filing-language drift jobs over a folder of raw tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonefield.functions.scalar import quarter_label, utc_date, utc_midnight
from tonefield.operators import drift as dr
from tonefield.operators import filings as fl
from tonefield.operators.edit_distance import edit_drift
from tonefield.operators.joins import asof_latest, next_after, range_join
from tonefield.operators.ordering import equal_tiles, lowest_percent_ranks
from tonefield.operators.portfolio import market_model
from tonefield.plans import inputs
from tonefield.plans.headline_jobs import weekly_sentiment_panel
from tonefield.plans.insider_jobs import clean_trades
from tonefield.session import cut_lineage, new_output_dir
from tonefield.operators.temporal import dated_scores
from tonefield.sources.tables import read_raw, write_table


def _inputs(spark: SparkSession, root: str, mode: str = "last_filed") -> dr.DriftInputs:
    return dr.DriftInputs(read_raw(spark, root, "filing_sections"), mode)


def ingest_filings(spark: SparkSession, root: str, mode: str = "last_filed",
                   out_dir: str | None = None) -> DataFrame:
    """Resolve amendments (``last_filed`` or ``original``), strip markup, clean
    bodies; write the clean section table and quarantine empty sections."""
    out_dir = out_dir or new_output_dir(spark, "filings")
    annotated = fl.annotate_sections(read_raw(spark, root, "filing_sections"), mode).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), "kept").otherwise("rejected"))
    write_table(annotated.select(*fl.SECTION_COLUMNS, "reject_reason", "status"), out_dir, ["status"])
    return spark.read.parquet(os.path.join(out_dir, "status=kept")).select(*fl.SECTION_COLUMNS)


def prior_comparable_pairs(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).pairs.select(
        "filing_id", "prior_filing_id", "cik", "fiscal_year", "fiscal_quarter", "days_between")


def tfidf_cosine_drift(spark: SparkSession, root: str) -> DataFrame:
    return dr.tfidf_drift(_inputs(spark, root))


def count_cosine_drift(spark: SparkSession, root: str) -> DataFrame:
    return dr.count_measures(_inputs(spark, root)).select(
        "filing_id", "section", "prior_filing_id", F.col("count_drift").alias("drift"))


def jaccard_drift(spark: SparkSession, root: str) -> DataFrame:
    return dr.count_measures(_inputs(spark, root)).select("filing_id", "section", "jaccard", "weighted_jaccard")


def minhash_jaccard_drift(spark: SparkSession, root: str) -> DataFrame:
    return dr.minhash_drift(_inputs(spark, root))


def change_ratio_drift(spark: SparkSession, root: str) -> DataFrame:
    return dr.count_measures(_inputs(spark, root)).select("filing_id", "section", "added", "deleted", "change_ratio")


def edit_distance_drift(spark: SparkSession, root: str) -> DataFrame:
    d = _inputs(spark, root)
    return edit_drift(d.kept, d.pairs)


def dictionary_category_deltas(spark: SparkSession, root: str) -> DataFrame:
    return dr.category_deltas(_inputs(spark, root), inputs.lexicon(spark, root))


def readability_change(spark: SparkSession, root: str) -> DataFrame:
    return dr.readability_change(_inputs(spark, root))


def forward_looking_drift(spark: SparkSession, root: str) -> DataFrame:
    return dr.forward_looking_drift(_inputs(spark, root), inputs.lexicon(spark, root))


def boilerplate_excision(spark: SparkSession, root: str, min_companies: int = 5) -> DataFrame:
    return dr.boilerplate_excision(_inputs(spark, root), min_companies)


def _weighted(d: dr.DriftInputs) -> DataFrame:
    return dr.section_weighted_drift(dr.tfidf_drift(d))


def section_weighted_drift(spark: SparkSession, root: str) -> DataFrame:
    return _weighted(_inputs(spark, root))


def length_decile_baseline(spark: SparkSession, root: str) -> DataFrame:
    d = _inputs(spark, root)
    return dr.length_decile_baseline(_weighted(d), dr.readability(d))


def residualized_drift(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares residual of filing drift on log length, sector and year indicators."""
    d = _inputs(spark, root)
    return drift_residuals(_weighted(d), dr.readability(d), inputs.firms(spark, root))


def drift_residuals(weighted: DataFrame, readability: DataFrame, firms: DataFrame) -> DataFrame:
    """(filing_id, fitted, residual) of weighted drift, for filings with all regressors."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    read = readability.select("filing_id", "cik", "fiscal_year", "log_size")
    rows = (weighted.join(read, "filing_id")
            .join(firms.select("cik", "sector"), "cik", "left")
            .withColumn("sector", F.coalesce("sector", F.lit("unknown")))
            .withColumn("year", F.col("fiscal_year").cast("string"))
            .where(F.col("drift_weighted").isNotNull() & F.col("log_size").isNotNull()
                   & F.col("fiscal_year").isNotNull()))
    rows = cut_lineage(rows)  # the fit reads them several times
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=["sector", "year"], outputCols=["sector_i", "year_i"],
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["sector_i", "year_i"], outputCols=["sector_v", "year_v"], dropLast=True),
        VectorAssembler(inputCols=["log_size", "sector_v", "year_v"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="drift_weighted", predictionCol="fitted",
                         regParam=0.0, solver="normal", standardization=False),
    ])
    model = pipe.fit(rows)
    return model.transform(rows).select("filing_id", "fitted",
                                        (F.col("drift_weighted") - F.col("fitted")).alias("residual"))


def drift_zscore_rank(spark: SparkSession, root: str) -> DataFrame:
    d = _inputs(spark, root)
    weighted = _weighted(d)
    l2 = dr.category_deltas(d, inputs.lexicon(spark, root)).groupBy("filing_id").agg(F.first("l2_delta").alias("l2"))
    fog = dr.readability_change(d).select("filing_id", F.abs("fog_delta").alias("fog_abs"))
    meta = d.filings.select("filing_id", "cik", "fiscal_year").join(
        inputs.firms(spark, root).select("cik", "sector", "size_bucket"), "cik", "left")
    # The text of a struct keeps missing sectors and sizes as groups of their own.
    rows = cut_lineage(weighted.where("drift_weighted is not null").join(meta, "filing_id")
                       .join(l2, "filing_id", "left").join(fog, "filing_id", "left")
                       .withColumn("peers", F.to_json(F.struct("sector", "size_bucket", "fiscal_year"))))
    rows = dr.with_zscores(rows, "fiscal_year", {"z_drift": "drift_weighted", "z_l2": "l2", "z_fog": "fog_abs"})
    rows = lowest_percent_ranks(rows, ["peers"], "drift_weighted", "filing_id", "pct_rank")
    zs = [F.col("z_drift"), F.col("z_l2"), F.col("z_fog")]
    n = sum((z.isNotNull().cast("int") for z in zs), F.lit(0))
    total = sum((F.coalesce(z, F.lit(0.0)) for z in zs), F.lit(0.0))
    return rows.select("filing_id", "z_drift", "pct_rank", F.when(n > 0, total / n).alias("ensemble"))


def forward_returns(filings: DataFrame, ticker_cik: DataFrame, prices: DataFrame, horizon: int = 63,
                    shifts: tuple[int, ...] = (0,)) -> DataFrame:
    """(filing_id, shift, fwd_return): close ``horizon`` trading rows after the first
    trade date after the filed date moved by ``shift`` days, over that base close, minus one."""
    idx = prices.withColumn("i", F.row_number().over(Window.partitionBy("ticker").orderBy("trade_date")))
    f = (filings.join(ticker_cik, "cik").withColumn("shift", F.explode(F.array(*map(F.lit, shifts))))
         .withColumn("_fd", F.date_add(utc_date(F.col("filed_at")), F.col("shift"))))
    base = next_after(f.select("filing_id", "shift", "ticker", "_fd"), idx, ["ticker"], "_fd", "trade_date",
                      ["close", "i"], strict=True)
    end = idx.select("ticker", (F.col("i") - horizon).alias("i"), F.col("close").alias("end_close"))
    return (base.join(end, ["ticker", "i"])
            .select("filing_id", "shift", (F.col("end_close") / F.col("close") - 1).alias("fwd_return")))


def _by_quintile(rows: DataFrame, returns: DataFrame, groups: list[str], keys: list[str]) -> DataFrame:
    """Returns of drift quintiles, sorted within ``groups`` and each quarter of filing, and
    as quintile 0 the fifth less the first."""
    groups = [*groups, "quarter"]
    rows = rows.withColumn("quarter", quarter_label(utc_date(F.col("filed_at"))))
    rows = equal_tiles(rows, groups, "drift", "filing_id", 5, "quintile")
    q = rows.join(returns, keys).groupBy(*groups, "quintile").agg(
        F.count(F.lit(1)).alias("n"), F.avg("fwd_return").alias("mean_return"))
    spread = q.groupBy(*groups).agg(
        (F.max(F.when(F.col("quintile") == 5, F.col("mean_return")))
         - F.max(F.when(F.col("quintile") == 1, F.col("mean_return")))).alias("mean_return"))
    spread = spread.select(*groups, F.lit(0).alias("quintile"), F.lit(None).cast("long").alias("n"), "mean_return")
    return q.select(*groups, F.col("quintile").cast("int"), "n", "mean_return").unionByName(spread)


def drift_quintile_returns(spark: SparkSession, root: str) -> DataFrame:
    d = _inputs(spark, root)
    rows = _weighted(d).join(d.filings.select("filing_id", "cik", "filed_at"), "filing_id").withColumnRenamed("drift_weighted", "drift")
    returns = forward_returns(d.filings, inputs.ticker_to_cik(spark, root), inputs.prices(spark, root)).drop("shift")
    return _by_quintile(rows, returns, [], ["filing_id"])


def drift_null_tests(spark: SparkSession, root: str, out_dir: str | None = None, year: int = 365,
                     unchanged: float = 0.9) -> DataFrame:
    """The drift sort beside six versions of it that should earn nothing, or the same.

    The returns start a year earlier or later, filings meet a wrong filing or a wrong section,
    only unchanged texts take part, or drift is measured against texts of equal length.  All
    tests share the cleaned sections, their term weights and one sort.  The quarterly spreads
    are written below ``out_dir``."""
    d = _inputs(spark, root)
    weights = cut_lineage(dr.tfidf_weights(d))
    actual = cut_lineage(dr.section_weighted_drift(dr.cosine_drift(d.section_pairs, weights)))
    shuffled = dr.placebo_pairs(d.filings, F.md5(F.col("filing_id").cast("string")))
    current, prior = (d.kept.select(*[F.col(c).alias(prefix + c) for c in ("filing_id", "section", "section_id")])
                      for prefix in ("cur_", "prior_"))
    mismatched = (d.pairs.select("filing_id", "prior_filing_id")
                  .join(current.where("cur_section = 'mdna'"), F.col("filing_id") == F.col("cur_filing_id"))
                  .join(prior.where("prior_section = 'risk_factors'"), "prior_filing_id")
                  .select("filing_id", F.lit("mdna").alias("section"), "prior_filing_id", "cur_section_id", "prior_section_id"))
    same_text = dr.count_measures(d).where((F.col("section") == "mdna") & (F.col("jaccard") >= unchanged)).select("filing_id")
    drift = F.col("drift_weighted").alias("drift")
    tests = {
        "actual": (0, actual.select("filing_id", drift)),
        "returns_earlier": (-year, actual.select("filing_id", drift)),
        "returns_later": (year, actual.select("filing_id", drift)),
        "order_shuffle": (0, dr.section_weighted_drift(dr.cosine_drift(fl.section_pairs(d.kept, shuffled), weights)).select("filing_id", drift)),
        "section_mismatch": (0, dr.cosine_drift(mismatched, weights).select("filing_id", "drift")),
        "unchanged_text": (0, actual.join(same_text, "filing_id", "left_semi").select("filing_id", drift)),
        "length_adjusted": (0, dr.length_decile_baseline(actual, dr.readability(d)).select(
            "filing_id", F.col("drift_vs_decile").alias("drift"))),
    }
    rows = None
    for name, (shift, values) in tests.items():
        part = values.select(F.lit(name).alias("test"), F.lit(shift).alias("shift"), "filing_id", "drift")
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.join(d.filings.select("filing_id", "cik", "filed_at"), "filing_id")
    returns = forward_returns(d.filings, inputs.ticker_to_cik(spark, root), inputs.prices(spark, root), shifts=(0, -year, year))
    spreads = _by_quintile(rows, returns, ["test"], ["filing_id", "shift"]).where("quintile = 0 and mean_return is not null")
    path = os.path.join(out_dir or new_output_dir(spark, "drift-null-tests"), "runs", uuid.uuid4().hex[:12])
    write_table(spreads.select("test", "quarter", F.col("mean_return").alias("spread")), path)
    found = spark.read.parquet(path).groupBy("test").agg(
        F.count(F.lit(1)).alias("n"), F.avg("spread").alias("mean_spread"), F.stddev_samp("spread").alias("sd"))
    t_stat = F.when(F.col("sd") > 0, F.col("mean_spread") / (F.col("sd") / F.sqrt("n")))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, tests))).alias("test"))
    return names.join(found, "test", "left").select(
        "test", F.coalesce("n", F.lit(0)).cast("long").alias("n_quarters"), "mean_spread", t_stat.alias("t_stat"))


def factor_alpha(spark: SparkSession, root: str) -> DataFrame:
    y = drift_quintile_returns(spark, root).where(F.col("quintile") == 0).select(
        "quarter", F.col("mean_return").alias("y"))
    prices = inputs.prices(spark, root).withColumn("quarter", quarter_label(F.col("trade_date")))
    firm_q = prices.groupBy("ticker", "quarter").agg(
        (F.max_by("close", "trade_date") / F.min_by("close", "trade_date") - 1).alias("r"))
    x = firm_q.groupBy("quarter").agg(F.avg("r").alias("x"))
    return market_model(y.join(x, "quarter"), "y", "x", [])


def placebo_order_shuffle(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    return dr.placebo_drift(_inputs(spark, root), seed)


def events_between_filings(spark: SparkSession, root: str) -> DataFrame:
    return events_between(_inputs(spark, root).pairs, read_raw(spark, root, "corp_events"))


def events_between(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """(filing_id, item_code, n): events after the prior comparable filing, up to the filing."""
    left = pairs.select("filing_id", "cik", "filed_at", "prior_filed_at")
    lo = F.date_add(utc_date(F.col("prior_filed_at")), 1)
    hi = utc_date(F.col("filed_at"))
    matched = range_join(left, events.select("cik", "event_date", "item_code"), ["cik"], lo, hi, "event_date")
    return (matched.groupBy("filing_id", F.coalesce("item_code", F.lit("none")).alias("item_code"))
            .agg(F.count(F.lit(1)).alias("n")))


def trades_between_filings(spark: SparkSession, root: str) -> DataFrame:
    pairs = _inputs(spark, root).pairs
    trades = clean_trades(spark, root).select("cik", "trade_date", "insider_id", "tx_code", "shares")
    left = pairs.select("filing_id", "cik", "filed_at", "prior_filed_at")
    lo = F.date_add(utc_date(F.col("prior_filed_at")), 1)
    hi = utc_date(F.col("filed_at"))
    matched = range_join(left, trades, ["cik"], lo, hi, "trade_date", how="left")
    net = (F.when(F.col("tx_code") == "P", F.col("shares")).when(F.col("tx_code") == "S", -F.col("shares"))
           .otherwise(0.0))
    return matched.groupBy("filing_id").agg(
        F.count("trade_date").alias("n_trades"), F.count_distinct("insider_id").alias("n_insiders"),
        F.coalesce(F.sum(net), F.lit(0.0)).alias("net_shares"))


def _news_after(spark: SparkSession, root: str, d: dr.DriftInputs, weeks: int = 9) -> DataFrame:
    filings = d.filings.join(inputs.ticker_to_cik(spark, root), "cik").withColumn(
        "_fd", utc_date(F.col("filed_at")))
    news = dated_scores(inputs.scored_headlines(spark, root)).select("ticker", "date", "lexicon_score")
    matched = range_join(filings.select("filing_id", "ticker", "_fd"), news, ["ticker"],
                         F.col("_fd"), F.date_add(F.col("_fd"), weeks * 7 - 1), "date", bucket_days=7)
    per = (matched.withColumn("week_offset", F.floor(F.datediff("date", "_fd") / 7).cast("int"))
           .groupBy("filing_id", "week_offset").agg(F.count(F.lit(1)).alias("n_docs"),
                                                    F.avg("lexicon_score").alias("lexicon_mean")))
    grid = filings.select("filing_id", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week_offset"))
    return grid.join(per, ["filing_id", "week_offset"], "left").select(
        "filing_id", "week_offset", F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"), "lexicon_mean")


def news_after_filing(spark: SparkSession, root: str) -> DataFrame:
    return _news_after(spark, root, _inputs(spark, root))


def lagged_news_regression(spark: SparkSession, root: str, lags=(1, 2, 4, 8)) -> DataFrame:
    d = _inputs(spark, root)
    news = _news_after(spark, root, d).where(F.col("week_offset").isin(*lags))
    rows = (news.join(_weighted(d), "filing_id")
            .where(F.col("drift_weighted").isNotNull() & F.col("lexicon_mean").isNotNull()))
    g = rows.groupBy(F.col("week_offset").alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("drift_weighted").alias("vx"),
        F.regr_slope("lexicon_mean", "drift_weighted").alias("slope"),
        F.regr_intercept("lexicon_mean", "drift_weighted").alias("intercept"),
        F.regr_r2("lexicon_mean", "drift_weighted").alias("r2"))
    ks = spark.range(1).select(F.explode(F.array(*map(F.lit, lags))).alias("k"))
    ok = (F.col("n") >= 3) & (F.col("vx") > 0)
    return ks.join(g, "k", "left").select(
        "k", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"), F.when(ok, F.col("r2")).alias("r2"))


def asof_filing_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """For each ticker-week of the weekly panel, the latest kept filing filed
    before the week's end (no look-ahead)."""
    d = _inputs(spark, root)
    panel = weekly_sentiment_panel(spark, root).select("ticker", "week_start").join(
        inputs.ticker_to_cik(spark, root), "ticker", "left")
    panel = panel.withColumn("_end", utc_midnight(F.date_add("week_start", 7)))
    filings = d.filings.join(_weighted(d), "filing_id", "left").select(
        "cik", "filing_id", "filed_at", "drift_weighted")
    found = asof_latest(panel, filings, ["cik"], "_end", "filed_at",
                        ["filing_id", "filed_at", "drift_weighted"], order_cols=["filing_id"], strict=True)
    return found.select("ticker", "week_start", "filing_id", "filed_at", "drift_weighted")



def embedding_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per filing with a prior comparable: 1 - cosine of section-weighted mean embeddings."""
    return dr.embedding_drift(_inputs(spark, root))
