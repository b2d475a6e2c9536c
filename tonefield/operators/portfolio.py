"""Say/do divergence as it was known at each quarter's end, and portfolios sorted by it.

Every quarter sees only the headlines, trades and events known before it ended.  The raw
rows are not copied for each quarter: they are first summed by week and by the quarter that
learned of them, and only these small sums are carried forward to later quarters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonefield.functions.scalar import index_quarter, quarter_index, utc_date, week_start
from tonefield.operators.insider import CLUSTER_BONUS
from tonefield.operators.joins import range_join
from tonefield.operators.saydo import signed_value, universe_draws, zscore_within


def known_quarter(instant: Column) -> Column:
    """The first quarter (UTC) before whose end something of that instant is known."""
    return quarter_index(utc_date(instant))


def _carried_forward(df: DataFrame, first: Column, end: Column) -> DataFrame:
    """Each row once for every quarter ``as_of`` from ``first`` up to before ``end``."""
    return df.withColumn("as_of", F.explode(F.sequence(first, end - 1)))


def say_as_known(documents: DataFrame, last: int) -> DataFrame:
    """``as_of, cik, week_start, say_raw`` for every quarter up to ``last``.

    ``documents`` are weighted company documents with the time of their arrival."""
    parts = documents.groupBy("cik", "week_start", known_quarter(F.col("ingested_at")).alias("known")).agg(
        F.sum(F.col("weight") * F.col("lexicon_score")).alias("total"), F.sum("weight").alias("weight"))
    return (_carried_forward(parts.where(F.col("known") <= last), F.col("known"), F.lit(last + 1))
            .groupBy("as_of", "cik", "week_start").agg((F.sum("total") / F.sum("weight")).alias("say_raw")))


def _clustered_from(om: DataFrame, half_window: int) -> DataFrame:
    """``trade_id, clustered_from``: when a second insider's trade near it became known."""
    keys = ["cik", "direction"]
    near = (om.select(*keys, "insider_id", "known", F.explode(F.sequence(
        F.date_sub("trade_date", half_window), F.date_add("trade_date", half_window))).alias("day"))
        .groupBy(*keys, "day", "insider_id").agg(F.min("known").alias("known")))
    # The two insiders known first: one of them is always another than the trade's own.
    order = Window.partitionBy(*keys, "day").orderBy("known", "insider_id")
    first_two = near.withColumn("place", F.row_number().over(order)).where("place <= 2").groupBy(*keys, "day").agg(
        F.min_by("insider_id", "place").alias("first_insider"), F.min_by("known", "place").alias("first_known"),
        F.max(F.when(F.col("place") == 2, F.col("known"))).alias("second_known"))
    other = F.when(F.col("insider_id") == F.col("first_insider"), F.col("second_known")).otherwise(F.col("first_known"))
    return (om.select("trade_id", *keys, "insider_id", "known", F.col("trade_date").alias("day")).join(first_two, [*keys, "day"])
            .select("trade_id", F.when(other.isNotNull(), F.greatest("known", other)).alias("clustered_from")))


def _excluded_from(om: DataFrame, events: DataFrame, merger_days: int, retirement_days: int) -> DataFrame:
    """``trade_id, excluded_from``: when an event that excludes the trade became known."""
    events = events.select("cik", "event_type", "event_date", F.coalesce(
        known_quarter(F.col("announced_at")), quarter_index(F.col("event_date"))).alias("announced"))
    trades = om.select("trade_id", "cik", "trade_date")
    day = F.col("trade_date")
    hits = [range_join(trades, events.where(F.col("event_type") == kind), ["cik"], lo, hi, "event_date")
            for kind, lo, hi in (("merger_announcement", F.date_add(day, 1), F.date_add(day, merger_days)),
                                 ("retirement_notice", F.date_sub(day, retirement_days), day))]
    return hits[0].unionByName(hits[1]).groupBy("trade_id").agg(F.min("announced").alias("excluded_from"))


def do_as_known(om: DataFrame, events: DataFrame, last: int, half_window: int = 6, merger_days: int = 30,
                retirement_days: int = 365) -> DataFrame:
    """``as_of, cik, week_start, do_raw`` for every quarter up to ``last``.

    A trade counts from the quarter it was filed in, more once another insider's trade near
    it is known, and no more once an event that excludes it is known."""
    om = om.withColumn("known", known_quarter(F.col("filed_at")))
    staged = (om.join(_clustered_from(om, half_window), "trade_id", "left")
              .join(_excluded_from(om, events, merger_days, retirement_days), "trade_id", "left"))
    end = F.least(F.coalesce("excluded_from", F.lit(last + 1)), F.lit(last + 1))
    boosted = F.least(F.coalesce("clustered_from", end), end)
    stages = F.array(
        F.struct(F.col("known").alias("start"), boosted.alias("end"), signed_value(om, F.lit(1.0)).alias("amount")),
        F.struct(F.greatest(boosted, "known").alias("start"), end.alias("end"), signed_value(om, F.lit(CLUSTER_BONUS)).alias("amount")))
    parts = (staged.select("cik", "insider_id", week_start(F.col("trade_date")).alias("week_start"), F.explode(stages).alias("s"))
             .select("cik", "insider_id", "week_start", "s.*").where("start < end")
             .groupBy("cik", "insider_id", "week_start", "start", "end").agg(F.sum("amount").alias("amount")))
    # An insider's week belongs to one company, as in the weekly do score.
    weeks = (_carried_forward(parts, F.col("start"), F.col("end")).groupBy("as_of", "insider_id", "week_start")
             .agg(F.min("cik").alias("cik"), F.sum("amount").alias("amount")))
    return weeks.groupBy("as_of", "cik", "week_start").agg(F.sum("amount").alias("do_raw"))


def quarterly_signals(say: DataFrame, do: DataFrame) -> DataFrame:
    """``q, cik, signal``: a company's mean weekly divergence in a quarter, as known at its end."""
    company = ["as_of", "cik"]
    say = say.withColumn("say_z", zscore_within("say_raw", company))
    do = do.withColumn("do_z", zscore_within("do_raw", company))
    weeks = (say.where(quarter_index(F.col("week_start")) == F.col("as_of"))
             .join(do, [*company, "week_start"]).where("say_z is not null and do_z is not null"))
    return weeks.groupBy(F.col("as_of").alias("q"), "cik").agg(
        F.avg((F.col("say_z") - F.col("do_z")) / F.sqrt(F.lit(2.0))).alias("signal"))


def quarterly_returns(returns: DataFrame) -> DataFrame:
    """``q, cik, ret``: weekly returns ``ret_1`` compounded over each quarter's weeks."""
    return (returns.where("ret_1 is not null").groupBy(quarter_index(F.col("week_start")).alias("q"), "cik")
            .agg((F.product(1 + F.col("ret_1")) - 1).alias("ret")))


def holdings(signals: DataFrame, returns: DataFrame) -> DataFrame:
    """``q, cik, signal, ret``: all returns of a quarter with the signals of the quarter before."""
    earlier = signals.select((F.col("q") + 1).alias("q"), "cik", F.round("signal", 9).alias("signal"))
    return returns.join(earlier, ["q", "cik"], "left")


def sorted_sides(held: DataFrame, groups: list[str], copies: str) -> DataFrame:
    """Add ``n``, the companies of the group with a signal, and how many copies of each row are
    bought and sold: those of the tenth with the lowest and with the highest signals."""
    by_signal = Window.partitionBy(*groups).orderBy(F.col("signal").asc_nulls_last(), "cik")
    counted = F.when(F.col("signal").isNotNull(), F.col(copies)).otherwise(0)
    ranked = held.withColumn("n", F.sum(counted).over(Window.partitionBy(*groups))).withColumn(
        "upto", F.sum(counted).over(by_signal.rowsBetween(Window.unboundedPreceding, 0)))
    side = F.greatest(F.lit(1), F.floor(F.col("n") / 10))

    def within(amount: Column) -> Column:
        return F.when(F.col("signal").isNotNull(), F.greatest(F.lit(0), F.least(amount, F.col(copies)))).otherwise(0)
    return (ranked.withColumn("bought", within(side - F.col("upto") + F.col(copies)))
            .withColumn("sold", within(F.col("upto") - F.col("n") + side)).drop("upto"))


def long_short(sides: DataFrame, groups: list[str], copies: str) -> DataFrame:
    """Per group with at least two companies: ``n``, the return of bought less sold companies,
    and that of all."""
    def mean(weight: str) -> Column:
        return F.sum(F.col(weight) * F.col("ret")) / F.sum(weight)
    return (sides.groupBy(*groups).agg(F.max("n").alias("n"), (mean("bought") - mean("sold")).alias("long_short"), mean(copies).alias("market"))
            .where("n >= 2"))


def market_model(returns: DataFrame, y: str, x: str, groups: list[str]) -> DataFrame:
    """``n, alpha, beta, alpha_t`` of the least-squares line of ``y`` on ``x``; null below 3 rows."""
    s = returns.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"), F.covar_pop(x, y).alias("cxy"), F.var_pop(y).alias("vy"))
    n = F.col("n")
    beta = F.col("cxy") / F.col("vx")
    alpha = F.col("my") - beta * F.col("mx")
    s2 = n * (F.col("vy") - beta * F.col("cxy")) / (n - 2)
    error = F.sqrt(s2 * (F.lit(1.0) / n + F.col("mx") * F.col("mx") / (n * F.col("vx"))))
    ok = (n >= 3) & (F.col("vx") > 0)
    return s.select(*groups, n.cast("long").alias("n"), F.when(ok, alpha).alias("alpha"), F.when(ok, beta).alias("beta"),
                    F.when(ok & (error > 0), alpha / error).alias("alpha_t"))


def positive_share(held: DataFrame, firms: DataFrame, replicates: int, seed: int) -> DataFrame:
    """``positive_share``: of draws of the companies with replacement, the share with alpha above 0."""
    drawn = held.join(universe_draws(firms, "cik", replicates, seed), "cik")
    groups = ["replicate", "q"]
    quarters = long_short(sorted_sides(drawn, groups, "copies"), groups, "copies")
    fits = market_model(quarters, "long_short", "market", ["replicate"])
    return fits.agg(F.avg((F.col("alpha") > 0).cast("double")).alias("positive_share"))


def portfolio_table(quarters: DataFrame, share: DataFrame) -> DataFrame:
    """The quarters' returns beside the alpha over all of them and its stability."""
    overall = market_model(quarters, "long_short", "market", []).drop("n").join(share, F.lit(True))
    return quarters.join(F.broadcast(overall), F.lit(True)).select(
        index_quarter(F.col("q")).alias("quarter"), F.col("n").cast("long").alias("n"), "long_short", "market",
        "alpha", "beta", "alpha_t", "positive_share")
