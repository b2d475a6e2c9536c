"""Mix sources to target weights, repeating no source beyond a limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonefield.llm.running_totals import bucket_count, running_totals, seeded_place


def water_filled_targets(sources: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Add ``target`` to a small table ``source, source_size`` with a row for each source.

    The sources, in order of code points with null last, take the weights in turn.
    Together the targets equal the sum of all sizes.  A source stops at ``max_epochs``
    times its size; what it leaves is shared among the others by weight, until none is
    above its limit.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    at = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), at))
               .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs))))
    # Sources reach their limit in order of limit / weight.  A source is full if the level
    # that all sources before it leave would lift it to its limit.
    everyone = Window.partitionBy(F.lit(0))
    filling = everyone.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    limits, others = F.sum("limit").over(filling) - F.col("limit"), F.sum("weight").over(filling) - F.col("weight")
    level = ((F.sum("source_size").over(everyone) - limits) / (F.sum("weight").over(everyone) - others))
    levels = weighed.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("weight") * F.col("level"))
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(everyone)
    return levels.select("source", "source_size", F.when(
        F.col("full") | final.isNull(), F.col("limit")).otherwise(F.col("weight") * final).alias("target"))


def mixed_repeats(df: DataFrame, weights: Sequence[float], max_epochs: int, key: Column, source: Column,
                  size: Column, seed: int = 13) -> DataFrame:
    """``row, size, source_size, target, repeats``: how often the mix takes each row.

    Every row of a source is taken as many whole times as fit into its target.  The
    rest of the target is filled with further whole rows in seeded order, so a
    source misses its target by at most half of one row.  Nothing exceeds
    ``max_epochs`` repeats, and a run with the same seed takes the same rows.

    Null sizes count as 0; such rows and null sources are kept in the table like all
    others.  A source without any size has target 0 and repeats 0.
    """
    rows = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), key.alias("key"),
                     source.cast("string").alias("source"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"))
    targets = water_filled_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    rows = running_totals(rows.withColumn("place", seeded_place(seed, "key", "source")), ["source"], "place",
                          ["key", "size"], F.col("size"), bucket_count(df.count()))
    targets = targets.withColumnRenamed("source", "of_source")
    whole = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0))
    left = F.col("target") - F.col("whole") * F.col("source_size")
    further = (F.col("size") > 0) & (F.col("whole") < max_epochs) & (F.col("before") + F.col("size") / 2 <= left)
    return (rows.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("whole", whole)
            .select("row", "size", "source_size", "target", (F.col("whole") + further.cast("int")).cast("int").alias("repeats")))
