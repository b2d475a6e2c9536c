"""Order statistics that stay distributed.

A window partitioned only by a label (or by nothing) puts a whole group into
one task.  These helpers split each group into hash or value buckets, work
inside buckets with ordinary windows, and carry bucket offsets through a
small per-bucket table instead, so no task ever holds an unbounded group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonefield.session import cut_lineage

# Rows per bucket: large enough that the per-bucket offset table stays small,
# small enough that one bucket sorts comfortably inside one task.
ROWS_PER_BUCKET = 1 << 20
# Broadcast the per-bucket table only below this many rows.
SMALL_TABLE_ROWS = 1_000_000
# Value buckets per group for rank computations.
VALUE_BUCKETS = 256


def seeded_hash(seed: int | str, id_col: Column) -> Column:
    """A 60-bit integer from md5('<seed>:<id>'): a reproducible random order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _maybe_broadcast(df: DataFrame, est_rows: int) -> DataFrame:
    return F.broadcast(df) if est_rows <= SMALL_TABLE_ROWS else df


def seeded_positions(df: DataFrame, group_cols: list[str], id_col: str, seed: int | str,
                     out_col: str = "position", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add a 0-based position of each row within its group in a seeded random
    order (by hash bucket, then hash, then id).  Positions form an exact
    permutation of 0..n-1 per group and do not depend on partitioning.

    Also adds ``group_size``, the number of rows of the group.
    """
    base = cut_lineage(df.withColumn("_h", seeded_hash(seed, F.col(id_col))))
    n_total = base.count()
    n_buckets = max(1, math.ceil(n_total / rows_per_bucket))
    keyed = base.withColumn("_b", F.pmod(F.col("_h"), F.lit(n_buckets)))
    in_bucket = Window.partitionBy(*group_cols, "_b").orderBy("_h", id_col)
    ranked = keyed.withColumn("_r", F.row_number().over(in_bucket) - 1)
    sizes = keyed.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    by_group = Window.partitionBy(*group_cols).orderBy("_b")
    offsets = (
        sizes.withColumn("_off", F.coalesce(
            F.sum("_cnt").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("group_size", F.sum("_cnt").over(Window.partitionBy(*group_cols)))
        .drop("_cnt")
    )
    est = n_buckets * 16
    joined = ranked.join(_maybe_broadcast(offsets, est), [*group_cols, "_b"])
    return joined.withColumn(out_col, F.col("_off") + F.col("_r")).drop("_h", "_b", "_r", "_off")


def _group_shape(vc: DataFrame, group_cols: list[str], n_buckets: int | None) -> tuple[int, int]:
    """(number of groups, value buckets per group).  Without an explicit
    ``n_buckets``, groups get one bucket per ``ROWS_PER_BUCKET`` distinct
    values of the largest group (at most ``VALUE_BUCKETS``), so small groups
    skip the quantile sketch and large ones are still split."""
    sizes = vc.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
    shape = sizes.agg(F.count(F.lit(1)).alias("g"), F.max("_rows").alias("m")).first()
    n_groups, largest = int(shape["g"] or 0), int(shape["m"] or 0)
    if n_buckets is None:
        n_buckets = min(VALUE_BUCKETS, max(1, math.ceil(largest / ROWS_PER_BUCKET)))
    return max(n_groups, 1), n_buckets


def _value_buckets(vc: DataFrame, group_cols: list[str], value_col: str, n_buckets: int,
                   n_groups: int = 1) -> DataFrame:
    """Assign each distinct value a bucket by approximate per-group quantiles.
    Equal values always share a bucket, so ties never straddle buckets.
    The per-group bounds are broadcast only when ``n_groups`` is small."""
    if n_buckets <= 1:
        return vc.withColumn("_bk", F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = vc.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, probs, 10 * n_buckets).alias("_bounds"))
    v = F.col(value_col)
    keys = group_cols or ["_all"]
    if not group_cols:
        vc = vc.withColumn("_all", F.lit(1))
        bounds = bounds.withColumn("_all", F.lit(1))
    joined = vc.join(_maybe_broadcast(bounds, n_groups), keys)
    if not group_cols:
        joined = joined.drop("_all")
    return joined.withColumn(
        "_bk", F.size(F.filter("_bounds", lambda b: b < v))).drop("_bounds")


def average_ranks(df: DataFrame, group_cols: list[str], value_col: str, out_col: str,
                  n_buckets: int | None = None) -> DataFrame:
    """Add the average rank (1-based, ties get the mean rank) of ``value_col``
    within each group.  Rows with a null value get a null rank."""
    vc = cut_lineage(df.where(F.col(value_col).isNotNull())
                     .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n")))
    n_groups, n_buckets = _group_shape(vc, group_cols, n_buckets)
    vcb = _value_buckets(vc, group_cols, value_col, n_buckets, n_groups)
    in_bucket = Window.partitionBy(*group_cols, "_bk").orderBy(value_col)
    vcb = vcb.withColumn("_before", F.coalesce(
        F.sum("_n").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    totals = vcb.groupBy(*group_cols, "_bk").agg(F.sum("_n").alias("_tot"))
    offsets = totals.withColumn("_off", F.coalesce(
        F.sum("_tot").over(Window.partitionBy(*group_cols).orderBy("_bk")
                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_tot")
    ranked = (vcb.join(_maybe_broadcast(offsets, n_groups * n_buckets), [*group_cols, "_bk"])
              .select(*group_cols, value_col,
                      (F.col("_off") + F.col("_before") + (F.col("_n") + 1) / 2.0).alias(out_col)))
    return df.join(ranked, [*group_cols, value_col], "left")


def benjamini_hochberg(df: DataFrame, p_col: str, out_col: str = "p_adj",
                       n_buckets: int | None = None, group_cols: list[str] | None = None,
                       weight_col: str | None = None) -> DataFrame:
    """Add Benjamini-Hochberg adjusted p-values within each group (or over all
    rows): p_adj(i) = min over j >= i of min(1, p_j * m / j) with p sorted
    ascending.  Tied p-values share the value of the last of them.

    With ``weight_col`` a row counts as that many copies of its test, both in
    ``m`` and in the ranks (a bootstrap draw that picks a unit twice)."""
    g = list(group_cols or [])
    weight = F.col(weight_col) if weight_col else F.lit(1)
    vc = cut_lineage(df.where(F.col(p_col).isNotNull()).groupBy(*g, p_col)
                     .agg(F.sum(weight).alias("_n")))
    n_groups, n_buckets = _group_shape(vc, g, n_buckets)
    vcb = _value_buckets(vc, g, p_col, n_buckets, n_groups)
    in_bucket = Window.partitionBy(*g, "_bk").orderBy(p_col)
    vcb = vcb.withColumn("_upto", F.sum("_n").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    totals = vcb.groupBy(*g, "_bk").agg(F.sum("_n").alias("_tot"))
    by_bucket = Window.partitionBy(*g).orderBy("_bk")
    offsets = (totals
               .withColumn("_off", F.coalesce(F.sum("_tot").over(
                   by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_m", F.sum("_tot").over(Window.partitionBy(*g))))
    q = (vcb.join(_maybe_broadcast(offsets, n_groups * n_buckets), [*g, "_bk"])
         .withColumn("_q", F.least(F.lit(1.0), F.col(p_col) * F.col("_m") / (F.col("_off") + F.col("_upto")))))
    # Suffix minima as running minima in descending order: a frame that grows
    # from the partition start is evaluated incrementally (linear), while a
    # frame running to the partition end is re-evaluated for every row.
    down = Window.partitionBy(*g, "_bk").orderBy(F.col(p_col).desc())
    q = q.withColumn("_suffix", F.min("_q").over(down.rowsBetween(Window.unboundedPreceding, 0)))
    bucket_min = q.groupBy(*g, "_bk").agg(F.min("_q").alias("_bmin"))
    later = bucket_min.withColumn("_later", F.min("_bmin").over(
        Window.partitionBy(*g).orderBy(F.col("_bk").desc()).rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_bmin")
    adj = (q.join(_maybe_broadcast(later, n_groups * n_buckets), [*g, "_bk"])
           .select(*g, p_col, F.least("_suffix", F.coalesce("_later", F.lit(1.0))).alias(out_col)))
    return df.join(adj, [*g, p_col], "left")


def value_positions(df: DataFrame, group_cols: list[str], value_col: str, id_col: str,
                    n_buckets: int | None = None) -> DataFrame:
    """Add ``pos``, the 0-based position of each row in ascending value order
    within its group (ties by ``id_col``), and ``group_n``, the group's size.
    Rows with a null value are dropped."""
    rows = cut_lineage(df.where(F.col(value_col).isNotNull()))
    n_groups, n_buckets = _group_shape(rows, group_cols, n_buckets)
    keys = group_cols or ["_all"]
    if not group_cols:
        rows = rows.withColumn("_all", F.lit(1))
    keyed = _value_buckets(rows, keys, value_col, n_buckets, n_groups)
    in_bucket = Window.partitionBy(*keys, "_bk").orderBy(value_col, id_col)
    keyed = keyed.withColumn("_r", F.row_number().over(in_bucket) - 1)
    sizes = keyed.groupBy(*keys, "_bk").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = (sizes.withColumn("_off", F.coalesce(F.sum("_cnt").over(
        Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("group_n", F.sum("_cnt").over(Window.partitionBy(*keys))).drop("_cnt"))
    out = (keyed.join(_maybe_broadcast(offsets, n_groups * n_buckets), [*keys, "_bk"])
           .withColumn("pos", F.col("_off") + F.col("_r")))
    out = out.drop("_bk", "_r", "_off")
    return out.drop("_all") if not group_cols else out


def equal_tiles(df: DataFrame, group_cols: list[str], value_col: str, id_col: str, n: int, out_col: str,
                n_buckets: int | None = None) -> DataFrame:
    """Add the tile 1..``n`` of each row by ascending value within its group (ties by
    ``id_col``).  Tile sizes differ by at most one row, the lower tiles being larger.
    Rows with a null value are dropped."""
    placed = value_positions(df, group_cols, value_col, id_col, n_buckets)
    size, larger = F.floor(F.col("group_n") / n), F.col("group_n") % n
    in_larger = larger * (size + 1)
    tile = F.when(F.col("pos") < in_larger, F.floor(F.col("pos") / (size + 1))).otherwise(
        larger + F.floor((F.col("pos") - in_larger) / F.greatest(size, F.lit(1))))
    return placed.withColumn(out_col, (tile + 1).cast("int")).drop("pos", "group_n")


def lowest_percent_ranks(df: DataFrame, group_cols: list[str], value_col: str, id_col: str, out_col: str,
                         n_buckets: int | None = None) -> DataFrame:
    """Add (rank - 1) / (n - 1) of each row by ascending value within its group; equal
    values share the lowest rank, and the only row of a group gets 0.  Rows with a null
    value are dropped."""
    placed = value_positions(df, group_cols, value_col, id_col, n_buckets)
    lowest = placed.groupBy(*group_cols, value_col).agg(F.min("pos").alias("_low"))
    share = F.when(F.col("group_n") > 1, F.col("_low") / (F.col("group_n") - 1)).otherwise(F.lit(0.0))
    return (placed.join(lowest, [*group_cols, value_col]).withColumn(out_col, share)
            .drop("pos", "group_n", "_low"))
