"""Shards that all hold the sources in the mixture of the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonefield.llm.running_totals import bucket_count, running_totals, seeded_place


def interleaved_shards(df: DataFrame, shards: int, key: Column, source: Column, seed: int = 11) -> DataFrame:
    """``row, shard, slot``: the input row as a struct, its shard and its place there.

    Rows are shuffled by a seed within their source.  The fraction of the source that
    precedes a row orders the rows of all sources together, and this order is cut into
    shards whose row counts differ by one at most.  So every shard has each source's
    share of the table, and any run of rows within a shard nearly so.

    ``key`` tells rows apart; rows with equal keys and sources may swap places.  A null
    source is a source of its own, and nulls elsewhere are carried along.  Slots count
    from 0 without gaps.  With fewer rows than shards some shards stay empty.
    """
    rows = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"),
                     key.alias("key"), source.alias("source"))
    total = rows.count()
    buckets = bucket_count(total)
    rows = rows.withColumn("place", seeded_place(seed, "key", "source"))
    rows = running_totals(rows, ["source"], "place", ["key"], F.lit(1), buckets)
    # Each source starts at its own fraction of a step, so that small sources spread out.
    start = seeded_place(seed + 1, "source")
    rows = rows.withColumn("fraction", (F.col("before") + start) / F.col("group_total")).drop("before", "group_total", "place")
    rows = running_totals(rows, [], "fraction", ["source", "key"], F.lit(1), buckets)
    shard = F.expr(f"before * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (rows.withColumn("shard", shard).withColumn("slot", F.col("before") - first)
            .select("row", F.col("shard").cast("int").alias("shard"), "slot"))
