"""Join strategies for small dimension tables, date ranges and as-of lookups.

* ``broadcast_if_small`` broadcasts a side only after counting it against a
  limit; above the limit Spark plans a shuffle join (AQE splits skewed keys).
* ``range_join`` turns "right date within [lo, hi] of left" into an
  equi-join on date buckets: each left row is replicated once per bucket its
  interval touches, then the exact bounds are filtered.  Work per join key is
  bounded by one bucket's rows, not by a whole entity.
* ``days_near`` answers "is there an event within +-k days" by expanding each
  event into the 2k+1 days it covers and joining on the day: linear in the
  events, never pairing rows of a hot key.
* ``asof_latest`` finds, per key, the latest right row at or before each left
  time with one sort per key (union + ``last(ignorenulls)``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonefield.session import cut_lineage

# Sides up to this many rows may be broadcast.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def range_join(left: DataFrame, right: DataFrame, keys: list[str], lo: Column, hi: Column,
               right_date: str, bucket_days: int = 30, how: str = "inner") -> DataFrame:
    """Rows of ``left`` with the rows of ``right`` sharing ``keys`` whose
    ``right_date`` lies in [lo, hi] (dates, evaluated on ``left``).
    ``how`` is 'inner' or 'left' (left rows without a match kept once)."""
    def bucket(d: Column) -> Column:
        return F.floor(F.unix_date(d) / bucket_days).cast("long")

    lid = "_lrow"
    l2 = left.withColumn(lid, F.monotonically_increasing_id()).withColumn("_lo", lo).withColumn("_hi", hi)
    if how == "left":
        l2 = cut_lineage(l2)  # the row numbers are read twice and must be the same both times
    probes = l2.withColumn("_bk", F.explode(F.sequence(bucket(F.col("_lo")), bucket(F.col("_hi")))))
    r2 = right.withColumn("_bk", bucket(F.col(right_date)))
    matched = (probes.join(r2, [*keys, "_bk"])
               .where((F.col(right_date) >= F.col("_lo")) & (F.col(right_date) <= F.col("_hi")))
               .drop("_bk"))
    if how == "inner":
        return matched.drop(lid, "_lo", "_hi")
    unmatched = l2.join(matched.select(lid).distinct(), lid, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True).drop(lid, "_lo", "_hi")


def days_near(events: DataFrame, keys: list[str], date_col: str, days: int, flag: str) -> DataFrame:
    """Distinct ``(keys, day, flag=true)`` for every day within +-``days`` of an event."""
    return (events.select(*keys, F.explode(F.sequence(F.date_sub(F.col(date_col), days),
                                                       F.date_add(F.col(date_col), days))).alias("_day"))
            .distinct().withColumn(flag, F.lit(True)))


def asof_latest(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
                value_cols: list[str], order_cols: list[str] | None = None,
                strict: bool = True) -> DataFrame:
    """For each left row, the value columns of the latest right row with the
    same keys and ``right_time`` before (``strict``) or at ``left_time``.
    Ties in time resolve to the right row that sorts last by ``order_cols``."""
    order_cols = order_cols or []
    # At equal times, a strict lookup must see the left row first.
    left_kind, right_kind = (0, 1) if strict else (1, 0)
    lcols = left.columns
    l2 = left.select(*lcols, F.col(left_time).alias("_t"), F.lit(left_kind).alias("_kind"),
                     *[F.lit(None).cast(right.schema[c].dataType).alias(f"_o_{c}") for c in order_cols],
                     F.lit(None).cast("struct<" + ",".join(
                         f"{c}:{right.schema[c].dataType.simpleString()}" for c in value_cols) + ">").alias("_v"))
    r2 = right.select(*[F.col(k) for k in keys], F.col(right_time).alias("_t"), F.lit(right_kind).alias("_kind"),
                      *[F.col(c).alias(f"_o_{c}") for c in order_cols],
                      F.struct(*value_cols).alias("_v"))
    for c in lcols:
        if c not in keys:
            r2 = r2.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    both = l2.unionByName(r2)
    w = (Window.partitionBy(*keys).orderBy("_t", "_kind", *[f"_o_{c}" for c in order_cols])
         .rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("_found", F.last("_v", ignorenulls=True).over(w))
    return (found.where(F.col("_kind") == left_kind)
            .select(*lcols, *[F.col(f"_found.{c}").alias(c) for c in value_cols]))


def next_after(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
               value_cols: list[str], strict: bool = True) -> DataFrame:
    """For each left row, the value columns of the first right row with the
    same keys and ``right_time`` after (``strict``) or at ``left_time``."""
    left_kind, right_kind = (1, 0) if strict else (0, 1)
    lcols = left.columns
    vtype = "struct<" + ",".join(f"{c}:{right.schema[c].dataType.simpleString()}" for c in value_cols) + ">"
    l2 = left.select(*lcols, F.col(left_time).alias("_t"), F.lit(left_kind).alias("_kind"),
                     F.lit(None).cast(vtype).alias("_v"))
    r2 = right.select(*[F.col(k) for k in keys], F.col(right_time).alias("_t"), F.lit(right_kind).alias("_kind"),
                      F.struct(*value_cols).alias("_v"))
    for c in lcols:
        if c not in keys:
            r2 = r2.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    both = l2.unionByName(r2)
    # The nearest following right row is the latest one in descending order;
    # a frame growing from the partition start is evaluated incrementally.
    w = (Window.partitionBy(*keys).orderBy(F.col("_t").desc(), F.col("_kind").desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("_found", F.last("_v", ignorenulls=True).over(w))
    return (found.where(F.col("_kind") == left_kind)
            .select(*lcols, *[F.col(f"_found.{c}").alias(c) for c in value_cols]))
