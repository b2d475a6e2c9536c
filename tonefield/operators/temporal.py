"""Sentiment on the calendar: weekly panel, correlations, daily timeline.

Weeks start on Tuesday and end on Monday.  The weekly return is the change
from the first to the last close inside the week; the next return is the
return of the next joined row of the ticker, so a missing week is skipped,
and the last row of each ticker is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonefield.functions.scalar import simple_return, utc_date, week_start
from tonefield.functions.stats import correlation, correlation_p_value
from tonefield.operators.ordering import average_ranks
from tonefield.operators.quotes import weekly_closes
from tonefield.session import cut_lineage


def dated_scores(scored: DataFrame) -> DataFrame:
    """Scored documents with a ticker and a publication time, with UTC date and week."""
    return (scored.where(F.col("ticker").isNotNull() & F.col("published_at").isNotNull())
            .withColumn("date", utc_date(F.col("published_at")))
            .withColumn("week_start", week_start(F.col("date"))))


def weekly_sentiment(dated: DataFrame) -> DataFrame:
    return dated.groupBy("ticker", "week_start").agg(
        F.count(F.lit(1)).alias("volume"),
        F.avg("lexicon_score").alias("lexicon_mean"),
        F.stddev_samp("lexicon_score").alias("lexicon_std"),
        F.avg("dict_score").alias("dict_mean"),
    )


def weekly_returns(prices: DataFrame) -> DataFrame:
    return weekly_closes(prices).select(
        "ticker", "week_start", simple_return(F.col("first_close"), F.col("week_close")).alias("weekly_return"))


def weekly_sentiment_panel(dated: DataFrame, prices: DataFrame) -> DataFrame:
    """Per (ticker, week_start): volume, score mean/spread, weekly and next return."""
    joined = weekly_sentiment(dated).join(weekly_returns(prices), ["ticker", "week_start"])
    w = Window.partitionBy("ticker").orderBy("week_start")
    return (joined.withColumn("next_return", F.lead("weekly_return", 1).over(w))
            .where(F.col("next_return").isNotNull())
            .select("ticker", "week_start", "volume", "lexicon_mean", "lexicon_std", "dict_mean",
                    "weekly_return", "next_return"))


def sentiment_return_correlation(panel: DataFrame, methods: dict[str, str] | None = None) -> DataFrame:
    """Pearson and Spearman r (with two-sided t-test p-values) between each
    method's weekly mean and the next return, pooled across tickers."""
    methods = methods or {"lexicon": "lexicon_mean", "dictionary": "dict_mean"}
    items = [F.struct(F.lit(m).alias("method"), F.col(c).alias("x")) for m, c in methods.items()]
    long = (panel.select(F.col("next_return").alias("y"), F.explode(F.array(*items)).alias("_m"))
            .select("_m.method", "_m.x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    long = cut_lineage(long)
    ranked = average_ranks(average_ranks(long, ["method"], "x", "rx"), ["method"], "y", "ry")
    stats = ranked.groupBy("method").agg(
        F.count(F.lit(1)).alias("n"),
        correlation(F.col("x"), F.col("y")).alias("_r"), correlation(F.col("rx"), F.col("ry")).alias("_rho"),
        F.stddev_pop("x").alias("_sx"), F.stddev_pop("y").alias("_sy"),
    )
    ok = (F.col("n") >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    out = stats.select(
        "method", "n",
        F.when(ok, F.col("_r")).alias("pearson_r"),
        F.when(ok, F.col("_rho")).alias("spearman_rho"),
    )
    return out.select(
        "method", "n", "pearson_r",
        correlation_p_value(F.col("pearson_r"), F.col("n")).alias("pearson_p"),
        "spearman_rho",
        correlation_p_value(F.col("spearman_rho"), F.col("n")).alias("spearman_p"),
    )


def sentiment_timeline(dated: DataFrame, prices: DataFrame, window_rows: int = 7) -> DataFrame:
    """Per ticker and day: documents, mean lexicon score, its rolling mean
    over this and up to ``window_rows - 1`` earlier dated rows, and the close."""
    daily = dated.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("lexicon_score").alias("lexicon_mean"))
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(window_rows - 1), 0)
    daily = daily.withColumn("rolling_mean", F.avg("lexicon_mean").over(w))
    closes = prices.select("ticker", F.col("trade_date").alias("date"), "close")
    return daily.join(closes, ["ticker", "date"], "left").select(
        "ticker", "date", "n_docs", "lexicon_mean", "rolling_mean", "close")


def volume_sentiment_scatter(panel: DataFrame) -> DataFrame:
    return panel.select(
        "ticker", "week_start", "volume", "lexicon_mean", "next_return",
        F.when(F.col("next_return") > 0, "up").otherwise("down").alias("direction"))
