"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonefield.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(a, b)``: each node ``a`` with the smallest node ``b`` of its component.

    The smallest nodes themselves are not listed.  Each pass points the larger
    neighbours of every node at the smallest node it knows, then does the same for
    its smaller neighbours.  The link table never grows, chains shorten by half in
    each pass, and the work ends when only stars are left.  Self-links and nulls
    are ignored.
    """
    # Each step reads its input several times, so it is stored in between.
    links = scratch.store(_distinct(links.select("a", "b")), "links")
    while True:
        links = scratch.store(_point_larger(links), "links")
        links = scratch.store(_point_smaller(links), "links")
        if _only_stars(links):
            return links


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _point_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return _distinct(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _point_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a")
    return _distinct(moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .unionByName(smallest.select("a", F.col("m").alias("b"))))


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, or only links from larger ones."""
    ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    both = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")
    return both.isEmpty()
