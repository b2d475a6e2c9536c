"""Daily price operators: latest-revision ingest, upsert, weekly returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonefield.functions.scalar import week_start

QUOTE_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "as_of"]


def latest_revision(quotes: DataFrame, value_cols: list[str] | None = None) -> DataFrame:
    """The row with the latest as_of per (ticker, trade_date), as one grouped
    aggregate (map-side partial aggregation, so a hot ticker does not skew).
    Only ``value_cols`` (default: all) are carried, so the scan reads no more."""
    value_cols = value_cols or [c for c in QUOTE_COLUMNS if c not in ("ticker", "trade_date")]
    latest = quotes.groupBy("ticker", "trade_date").agg(F.max_by(F.struct(*value_cols), "as_of").alias("r"))
    return latest.select("ticker", "trade_date", "r.*")


def valid_close(df: DataFrame) -> DataFrame:
    return df.where(F.col("close").isNotNull() & (F.col("close") > 0))


def ingest_quotes(raw: DataFrame) -> DataFrame:
    """Latest revision per ticker and day, kept only when its close is valid
    (an older revision never replaces a rejected latest one)."""
    return valid_close(latest_revision(raw)).select(*QUOTE_COLUMNS)


def daily_closes(raw: DataFrame) -> DataFrame:
    """(ticker, trade_date, close): the close of the latest revision per ticker
    and day, kept only when valid (the same rows as ``ingest_quotes``)."""
    return valid_close(latest_revision(raw, ["close"]))


def upsert_quotes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a stored price table: per (ticker, trade_date) a
    valid batch row replaces the stored one when its as_of is later or
    equal.  Invalid batch rows are ignored and never delete stored rows."""
    incoming = latest_revision(valid_close(batch))
    both = (stored.select(*QUOTE_COLUMNS).withColumn("_src", F.lit(0))
            .unionByName(incoming.select(*QUOTE_COLUMNS).withColumn("_src", F.lit(1))))
    merged = both.groupBy("ticker", "trade_date").agg(
        F.max_by(F.struct(*[c for c in QUOTE_COLUMNS if c not in ("ticker", "trade_date")]),
                 F.struct("as_of", "_src")).alias("r"))
    return merged.select("ticker", "trade_date", "r.*")


def weekly_closes(prices: DataFrame) -> DataFrame:
    """Per (ticker, week_start): first and last close of the week and the week close."""
    return (prices.withColumn("week_start", week_start(F.col("trade_date")))
            .groupBy("ticker", "week_start").agg(
                F.min_by("close", "trade_date").alias("first_close"),
                F.max_by("close", "trade_date").alias("week_close")))


def rolling_returns(prices: DataFrame) -> DataFrame:
    """Per ticker and week: 1/4/26-week returns and trailing 12-week volatility."""
    weeks = weekly_closes(prices)
    w = Window.partitionBy("ticker").orderBy("week_start")
    out = weeks.select("ticker", "week_start", "week_close")
    for k in (1, 4, 26):
        out = out.withColumn(f"ret_{k}", F.try_divide(F.col("week_close"), F.lag("week_close", k).over(w)) - 1)
    vol = F.stddev_samp("ret_1").over(w.rowsBetween(-11, 0))
    cnt = F.count("ret_1").over(w.rowsBetween(-11, 0))
    return out.withColumn("vol_12", F.when(cnt >= 2, vol))


def delisting_fill(returns: DataFrame, prices: DataFrame, delist_return: float = -0.30,
                   gap_days: int = 10) -> DataFrame:
    """Rolling weekly returns plus a delisting return in the week after the
    last week of each ticker whose quotes stop more than ``gap_days`` before
    the latest trade date of all tickers."""
    last = prices.groupBy("ticker").agg(F.max("trade_date").alias("last_date"))
    overall = prices.agg(F.max("trade_date").alias("max_date"))
    delisted = (last.join(F.broadcast(overall), F.lit(True))
                .where(F.datediff("max_date", "last_date") > gap_days)
                .select("ticker", F.date_add(week_start(F.col("last_date")), 7).alias("week_start")))
    filled = delisted.select("ticker", "week_start", F.lit(delist_return).alias("ret_1"), F.lit(True).alias("filled"))
    base = returns.select("ticker", "week_start", "ret_1", F.lit(False).alias("filled"))
    return base.unionByName(filled)
