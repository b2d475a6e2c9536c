"""Running totals over a large table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2000


def bucket_count(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_BUCKET))


def running_totals(df: DataFrame, group: list[str], place: str, ties: list[str], amount: Column, buckets: int) -> DataFrame:
    """Add ``before`` and ``group_total``: the sum of ``amount`` over earlier rows of
    the group, and over all its rows.

    Rows are ordered by ``place``, a number in [0, 1), then by ``ties``.  ``place``
    should be spread evenly: it is cut into ``buckets`` ranges, rows are ordered only
    within their range, and a small table with one row for each range carries the
    totals over.  So a group that holds most of the table is still shared by many tasks.
    """
    amount = F.coalesce(amount.cast("long"), F.lit(0))
    cut = df.withColumn("_bucket", F.least(F.floor(F.col(place) * buckets), F.lit(buckets - 1))).withColumn("_amount", amount)
    keys = [*group, "_bucket"]
    of_group = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    sums = (cut.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
            .withColumn("group_total", F.sum("_sum").over(of_group))
            .withColumn("_earlier", F.sum("_sum").over(of_group.orderBy("_bucket")) - F.col("_sum"))
            .select(*[F.col(k).alias(f"_of{i}") for i, k in enumerate(keys)], "group_total", "_earlier"))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_of{i}"))
    within = Window.partitionBy(*keys).orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (cut.withColumn("_within", F.sum("_amount").over(within) - F.col("_amount"))
            .join(sums, same)
            .withColumn("before", F.col("_earlier") + F.col("_within"))
            .drop("_bucket", "_amount", "_within", "_earlier", *[f"_of{i}" for i in range(len(keys))]))


def seeded_place(seed: int, *columns: str) -> Column:
    """A repeatable number in [0, 1) from the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)
