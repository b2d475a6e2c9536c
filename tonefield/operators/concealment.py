"""Probability that a company conceals, week by week, and its check against enforcement.

A company's weekly grid becomes the observations of a two-state model: what it says, and
whether and how its insiders trade.  The model's posterior is the signal.  Companies with
a short history take the mean of their sector.  Every record names the trades behind it.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonefield.functions.scalar import quarter_index
from tonefield.operators.hmm import FIXED_MODEL, TwoStateModel, posteriors
from tonefield.operators.joins import broadcast_if_small
from tonefield.operators.saydo import weekly_entity_grid, zscore_within

COLD_START_WEEKS = 18
REFORM_DATE = "2023-04-01"
PANEL_COLUMNS = ["entity_id", "t", "week_start", "x", "s", "delta", "o", "a_s", "a_d", "trade_ids"]


def week_trades(do: DataFrame, trade_classes: DataFrame) -> DataFrame:
    """``cik, week_start, trade_ids, any_unusual``: the trades behind a company's week, and
    whether any of them isn't routine."""
    trades = do.select("cik", "week_start", F.explode("trade_ids").alias("trade_id"))
    return (trades.join(trade_classes.select("trade_id", "trade_class"), "trade_id", "left")
            .groupBy("cik", "week_start").agg(
                F.array_sort(F.collect_list("trade_id")).alias("trade_ids"),
                F.max(~F.col("trade_class").eqNullSafe("routine")).alias("any_unusual")))


def observation_panel(say: DataFrame, do: DataFrame, trade_classes: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per company and week of its grid, with the columns that state models observe
    and the ids of the week's trades.

    ``returns`` holds ``cik, week_start, ret_26``; its z-score over the company's weeks is the
    covariate ``x``, and 0 where it is undefined."""
    keys = ["cik", "week_start"]
    rows = (weekly_entity_grid(say, do)
            .join(say.select(*keys, "say_z"), keys, "left")
            .join(week_trades(do, trade_classes), keys, "left")
            .join(returns.select(*keys, "ret_26"), keys, "left")
            .withColumn("x", F.coalesce(zscore_within("ret_26", ["cik"]), F.lit(0.0))))
    return rows.select(
        F.col("cik").alias("entity_id"), "t", "week_start", "x", F.col("say_z").alias("s"),
        F.when(F.col("do_raw") < 0, -1).otherwise(0).alias("delta"),
        F.coalesce(F.col("any_unusual").cast("int"), F.lit(0)).alias("o"),
        F.col("say_z").isNotNull().cast("int").alias("a_s"), "a_d",
        F.coalesce("trade_ids", F.array().cast("array<long>")).alias("trade_ids"))


def model_version(model: TwoStateModel) -> str:
    """A name that changes with any parameter of the model."""
    return "two-state-" + hashlib.sha256(repr(model).encode()).hexdigest()[:12]


def signal_records(panel: DataFrame, firms: DataFrame, computed_at: dt.datetime,
                   model: TwoStateModel = FIXED_MODEL) -> DataFrame:
    """One record per panel row: the probability of concealing, its uncertainty and origin."""
    scored = (panel.join(posteriors(panel, model).select("entity_id", "t", "p_filtered", "p_smoothed"), ["entity_id", "t"])
              .join(panel.groupBy("entity_id").agg((F.count(F.lit(1)) < COLD_START_WEEKS).alias("cold_start")), "entity_id")
              .join(broadcast_if_small(firms.select(F.col("cik").alias("entity_id"), "sector")), "entity_id", "left"))
    warm = (scored.where(~F.col("cold_start")).groupBy(F.col("sector").alias("warm_sector"))
            .agg(F.avg("p_smoothed").alias("sector_mean")))
    p = F.when(F.col("cold_start"), F.col("sector_mean")).otherwise(F.col("p_smoothed"))
    channels = F.filter(F.array(F.when(F.col("a_d") == 1, "do"), F.when(F.col("a_s") == 1, "say")), lambda c: c.isNotNull())
    return (scored.join(broadcast_if_small(warm), F.col("sector").eqNullSafe(F.col("warm_sector")), "left")
            .withColumn("p_concealing", p)
            .select(F.col("entity_id").alias("cik"), "week_start", "p_filtered", "p_smoothed", "cold_start", "p_concealing",
                    F.sqrt(F.col("p_concealing") * (1 - F.col("p_concealing"))).alias("uncertainty"),
                    (F.col("week_start") >= F.lit(REFORM_DATE).cast("date")).alias("post_reform"),
                    channels.alias("channels"), "trade_ids", F.lit(model_version(model)).alias("model_version"),
                    F.lit(computed_at).cast("timestamp").alias("computed_at")))


def _quarters_before(events: DataFrame, quarters: int, flag: str) -> DataFrame:
    """``cik, q, <flag>``: each of the ``quarters`` quarters before one with an event."""
    at = quarter_index(F.col("event_date"))
    return (events.select("cik", F.explode(F.sequence(at - quarters, at - 1)).alias("q"))
            .distinct().withColumn(flag, F.lit(True)))


def labelled_quarters(signals: DataFrame, events: DataFrame, firms: DataFrame, horizon: int = 8,
                      clean_horizon: int = 12) -> DataFrame:
    """``cik, q, p, label``: companies' quarters with their mean filtered probability.

    Label 1: an enforcement action follows within ``horizon`` quarters.  Label 0: neither that
    nor a restatement follows within ``clean_horizon`` quarters, which the events must cover
    wholly, and a quarter with label 1 has the same time, sector and size.  Others are left out."""
    units = (signals.groupBy("cik", quarter_index(F.col("week_start")).alias("q")).agg(F.avg("p_filtered").alias("p"))
             .join(broadcast_if_small(firms.select("cik", "sector", "size_bucket")), "cik", "left"))
    actions = events.where("event_type = 'enforcement_action'")
    trouble = events.where("event_type in ('enforcement_action', 'restatement')")
    units = (units.join(_quarters_before(actions, horizon, "acted"), ["cik", "q"], "left")
             .join(_quarters_before(trouble, clean_horizon, "troubled"), ["cik", "q"], "left"))
    last = events.agg(F.max(quarter_index(F.col("event_date")))).first()[0]
    positive = units.where("acted").select("cik", "q", "p", "sector", "size_bucket", F.lit(1).alias("label"))
    peers = positive.select(*[F.col(c).alias(f"peer_{c}") for c in ("q", "sector", "size_bucket")]).distinct()
    same = F.lit(True)
    for c in ("q", "sector", "size_bucket"):
        same = same & F.col(c).eqNullSafe(F.col(f"peer_{c}"))
    negative = (units.where(F.col("acted").isNull() & F.col("troubled").isNull()
                            & (F.col("q") + clean_horizon <= F.lit(last)))
                .join(peers, same, "left_semi")
                .select("cik", "q", "p", "sector", "size_bucket", F.lit(0).alias("label")))
    return positive.unionByName(negative)


def calibration_table(labelled: DataFrame, refit_above: float = 0.10) -> DataFrame:
    """Per tenth of probability: units, mean probability and share of positives; over all:
    calibration error, Brier score and whether the model should be fitted again."""
    bins = labelled.groupBy(_tenth(F.col("p")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.avg("label").alias("positive_share"),
        F.sum((F.col("p") - F.col("label")) ** 2).alias("squares"))
    total = F.sum("n")
    overall = bins.agg((F.sum(F.col("n") * F.abs(F.col("mean_p") - F.col("positive_share"))) / total).alias("ece"),
                       (F.sum("squares") / total).alias("brier")).withColumn("refit", F.col("ece") > refit_above)
    return bins.drop("squares").join(F.broadcast(overall), F.lit(True))


def _tenth(p: Column) -> Column:
    return F.least(F.floor(p * 10), F.lit(9)).cast("int")
