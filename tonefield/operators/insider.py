"""Insider-trade operators: ingest, clusters, exclusions, roll-ups, classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonefield.functions.scalar import quarter_label, utc_date
from tonefield.operators.joins import broadcast_if_small, days_near

# Transaction code -> class.
TX_CLASSES = {"P": "open_market", "S": "open_market", "A": "suppressed", "F": "suppressed",
              "M": "exercise", "G": "gift", "D": "other", "J": "other"}
# Transaction code -> direction of an open-market trade.
TX_DIRECTIONS = {"P": "buy", "S": "sell"}
# Role weights of the insider 'do' score; roles not listed weigh as Other.
ROLE_WEIGHTS = {"CFO": 1.0, "CEO": 0.85, "COO": 0.7, "General_Counsel": 0.6, "Officer": 0.55,
                "Director": 0.4, "10pct_owner": 0.15, "Other": 0.4}
CLUSTER_BONUS = 1.5

TRADE_COLUMNS = ["trade_id", "cik", "insider_id", "household", "role", "tx_code", "class", "direction",
                 "trade_date", "filed_at", "shares", "price", "value", "late", "planned_trade"]


def _lookup(mapping: dict[str, str], col: str, default: str | None = None):
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    out = F.try_element_at(m, F.col(col))
    return F.coalesce(out, F.lit(default)) if default is not None else out


def annotate_trades(raw: DataFrame, late_days: int = 2) -> DataFrame:
    """One row per distinct trade_id with class, direction, value, late flag
    and a ``reject_reason`` (open-market rows without a usable price)."""
    return annotate_distinct_trades(raw.dropDuplicates(["trade_id"]), late_days)


def annotate_distinct_trades(raw: DataFrame, late_days: int = 2) -> DataFrame:
    """``annotate_trades`` for rows that are distinct already, or made so later."""
    out = (raw
           .withColumn("household", F.coalesce("household_id", "insider_id"))
           .withColumn("class", _lookup(TX_CLASSES, "tx_code"))
           .withColumn("direction", _lookup(TX_DIRECTIONS, "tx_code", "none"))
           .withColumn("value", F.col("shares") * F.col("price"))
           .withColumn("late", F.datediff(utc_date(F.col("filed_at")), F.col("trade_date")) > late_days))
    bad_price = (F.col("class") == "open_market") & (F.col("price").isNull() | (F.col("price") <= 0))
    return out.withColumn("reject_reason", F.when(bad_price, F.lit("unusable_price")))


def kept_trade_rows(raw: DataFrame) -> DataFrame:
    """Kept trades with every column, including the reported holdings after the trade."""
    return annotate_trades(raw).where(F.col("reject_reason").isNull())


def ingest_trades(raw: DataFrame) -> DataFrame:
    return kept_trade_rows(raw).select(*TRADE_COLUMNS)


def open_market(trades: DataFrame) -> DataFrame:
    return trades.where(F.col("class") == "open_market")


def cluster_trades(om: DataFrame, half_window: int = 6, min_insiders: int = 2) -> DataFrame:
    """Distinct insiders of the same company and direction trading within
    +-``half_window`` days of each open-market trade (itself included).

    Each (insider, day) is expanded into the days it covers and counted per
    (company, direction, day): linear in the trades, no pairs of trades."""
    keys = ["cik", "direction"]
    cover = (om.select(*keys, "insider_id", "trade_date").distinct()
             .select(*keys, "insider_id", F.explode(F.sequence(
                 F.date_sub("trade_date", half_window), F.date_add("trade_date", half_window))).alias("day"))
             .groupBy(*keys, "day").agg(F.count_distinct("insider_id").alias("n_insiders_window")))
    out = om.select("trade_id", *keys, F.col("trade_date").alias("day")).join(cover, [*keys, "day"], "left")
    return out.select("trade_id", F.col("n_insiders_window").cast("long"),
                      (F.col("n_insiders_window") >= min_insiders).alias("clustered"))


def trade_exclusions(om: DataFrame, events: DataFrame, merger_days: int = 30,
                     retirement_days: int = 365) -> DataFrame:
    """Open-market trades made in the ``merger_days`` before a merger
    announcement, or within ``retirement_days`` after a retirement notice."""
    ev = events.where(F.col("event_type").isin("merger_announcement", "retirement_notice")).select(
        "cik", "event_type", "event_date")
    ev = broadcast_if_small(ev)
    t = om.select("trade_id", "cik", "trade_date")
    merger = t.alias("t").join(
        ev.where(F.col("event_type") == "merger_announcement").alias("e"),
        (F.col("t.cik") == F.col("e.cik")) & (F.col("e.event_date") > F.col("t.trade_date"))
        & (F.col("e.event_date") <= F.date_add(F.col("t.trade_date"), merger_days)), "left_semi"
    ).select("trade_id", F.lit(True).alias("m"))
    retire = t.alias("t").join(
        ev.where(F.col("event_type") == "retirement_notice").alias("e"),
        (F.col("t.cik") == F.col("e.cik")) & (F.col("e.event_date") <= F.col("t.trade_date"))
        & (F.col("e.event_date") >= F.date_sub(F.col("t.trade_date"), retirement_days)), "left_semi"
    ).select("trade_id", F.lit(True).alias("r"))
    out = t.select("trade_id").join(merger, "trade_id", "left").join(retire, "trade_id", "left")
    reason = (F.when(F.col("m").isNotNull(), "merger_window")
              .when(F.col("r").isNotNull(), "retirement_window").otherwise("none"))
    return out.select("trade_id", (reason != "none").alias("excluded"), reason.alias("reason"))


def household_rollup(om: DataFrame) -> DataFrame:
    buy = F.when(F.col("direction") == "buy", F.col("value")).otherwise(0.0)
    sell = F.when(F.col("direction") == "sell", F.col("value")).otherwise(0.0)
    return om.groupBy("cik", "household").agg(
        F.count_distinct("insider_id").alias("n_insiders"), F.count(F.lit(1)).alias("n_trades"),
        F.sum(buy).alias("buy_value"), F.sum(sell).alias("sell_value"),
    ).withColumn("net_value", F.col("buy_value") - F.col("sell_value"))


def ownership_concentration(trades: DataFrame) -> DataFrame:
    """Herfindahl index of insiders' latest reported positions per company."""
    latest = trades.groupBy("cik", "insider_id").agg(
        F.max_by("shares_owned_after", F.struct("filed_at", "trade_id")).alias("position"))
    pos = latest.where(F.col("position") > 0)
    w = Window.partitionBy("cik")
    return (pos.withColumn("total", F.sum("position").over(w))
            .groupBy("cik").agg(F.count(F.lit(1)).alias("n_insiders"), F.first("total").alias("total"),
                                F.sum((F.col("position") / F.col("total")) ** 2).alias("hhi")))


def activity_gate(om: DataFrame, min_trades: int = 3, min_dollars: float = 50_000.0) -> DataFrame:
    g = om.groupBy("cik", quarter_label(F.col("trade_date")).alias("quarter")).agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("value").alias("dollar_value"))
    return g.withColumn("passes", (F.col("n_trades") >= min_trades)
                        | (F.coalesce(F.col("dollar_value"), F.lit(0.0)) >= min_dollars))


def routine_classification(om: DataFrame, mode: str = "window", lookback: int = 5,
                           min_years: int = 3) -> DataFrame:
    """routine / opportunistic / unclassified per open-market trade.

    ``window`` (default): routine when the insider traded in the same calendar
    month in at least ``min_years`` of the ``lookback`` previous years.
    ``consecutive``: routine when that month was traded in each of the
    ``min_years`` years just before.  Opportunistic: not routine, and trades
    in at least ``min_years`` distinct earlier years."""
    t = om.select("trade_id", "insider_id", F.year("trade_date").alias("y"), F.month("trade_date").alias("m"))
    month_years = (t.select("insider_id", "m", "y").distinct()
                   .groupBy("insider_id", "m").agg(F.collect_list("y").alias("month_years")))
    years = t.select("insider_id", "y").distinct().groupBy("insider_id").agg(F.collect_list("y").alias("years"))
    j = t.join(month_years, ["insider_id", "m"]).join(years, "insider_id")
    y = F.col("y")
    if mode == "window":
        routine = F.size(F.filter("month_years", lambda v: (v >= y - lookback) & (v <= y - 1))) >= min_years
    elif mode == "consecutive":
        routine = F.lit(True)
        for k in range(1, min_years + 1):
            routine = routine & F.array_contains("month_years", y - k)
    else:
        raise ValueError(f"unknown routine mode {mode!r}")
    opportunistic = F.size(F.filter("years", lambda v: v < y)) >= min_years
    cls = F.when(routine, "routine").when(opportunistic, "opportunistic").otherwise("unclassified")
    return j.select("trade_id", "insider_id", cls.alias("trade_class"))


def proximity_flags(om: DataFrame, events: DataFrame, firms: DataFrame, days: int = 5) -> DataFrame:
    t = om.select("trade_id", "cik", "trade_date")
    vest = days_near(events.where(F.col("event_type") == "equity_vest"), ["cik"], "event_date", days, "near_vest")
    expiry = days_near(events.where(F.col("event_type") == "option_expiry"), ["cik"], "event_date", days,
                       "near_expiry")
    fye = firms.select("cik", "fiscal_year_end_month")
    out = (t.withColumn("_day", F.col("trade_date"))
           .join(vest, ["cik", "_day"], "left").join(expiry, ["cik", "_day"], "left")
           .join(broadcast_if_small(fye), "cik", "left"))
    yr = F.year("trade_date")
    near = F.lit(False)
    for dy in (-1, 0, 1):
        end = F.last_day(F.make_date(yr + dy, F.col("fiscal_year_end_month"), F.lit(1)))
        near = near | (F.abs(F.datediff("trade_date", end)) <= days)
    return out.select("trade_id", F.coalesce("near_vest", F.lit(False)).alias("near_vest"),
                      F.coalesce("near_expiry", F.lit(False)).alias("near_expiry"),
                      F.coalesce(near, F.lit(False)).alias("near_fye"))


def plan_volume_deviation(trades: DataFrame, regime_date: str = "2023-04-01", months: int = 6) -> DataFrame:
    planned = trades.where(F.coalesce(F.col("planned_trade"), F.lit(False)) & (F.col("class") == "open_market"))
    monthly = planned.groupBy("insider_id", F.trunc("trade_date", "month").alias("month")).agg(
        F.sum("shares").alias("planned_shares"))
    idx = (F.year("month") * 12 + F.month("month"))
    w = Window.partitionBy("insider_id").orderBy(idx)
    trailing = F.sum("planned_shares").over(w.rangeBetween(-months, -1))
    earlier = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    out = monthly.withColumn("baseline", F.when(earlier > 0, F.coalesce(trailing, F.lit(0.0)) / months))
    return out.select("insider_id", "month", "planned_shares", "baseline",
                      (F.col("planned_shares") - F.col("baseline")).alias("deviation"),
                      F.when(F.col("month") >= F.lit(regime_date).cast("date"), "post").otherwise("pre")
                      .alias("regime"))


def misconduct_labels(om: DataFrame, events: DataFrame, horizon_days: int = 730,
                      kinds: tuple[str, ...] = ("enforcement_action", "restatement")) -> DataFrame:
    """Open-market trades labelled 1 when the company has an event of ``kinds``
    within ``horizon_days`` after the trade (range join on date buckets)."""
    from tonefield.operators.joins import range_join
    ev = events.where(F.col("event_type").isin(*kinds)).select("cik", "event_date")
    t = om.select("trade_id", "cik", "role", "trade_date")
    hits = range_join(t, ev, ["cik"], F.date_add("trade_date", 1), F.date_add("trade_date", horizon_days),
                      "event_date").select("trade_id").distinct().withColumn("label", F.lit(1.0))
    return t.join(hits, "trade_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def learned_role_weights(labelled: DataFrame, reg: float = 0.01) -> DataFrame:
    """Logistic regression of misconduct on role indicators; coefficients
    divided by the largest one give learned role weights."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    pipe = Pipeline(stages=[
        StringIndexer(inputCol="role", outputCol="role_i", stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCol="role_i", outputCol="features", dropLast=False),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0),
    ])
    model = pipe.fit(labelled)
    roles = list(model.stages[0].labels)
    coef = model.stages[-1].coefficients.toArray().tolist()[:len(roles)]
    spark = labelled.sparkSession
    rows = spark.createDataFrame([(r, float(c)) for r, c in zip(roles, coef)], "role string, coefficient double")
    counts = labelled.groupBy("role").agg(F.count(F.lit(1)).alias("n_trades"), F.sum("label").alias("n_followed"))
    top = max(coef) if coef and max(coef) > 0 else None
    return rows.join(counts, "role", "left").select(
        "role", "n_trades", F.col("n_followed").cast("long"), "coefficient",
        (F.col("coefficient") / F.lit(top) if top else F.lit(None).cast("double")).alias("weight"))
