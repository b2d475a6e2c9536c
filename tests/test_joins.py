"""As-of and range joins against brute force on small hand-built rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tonefield.operators.joins import asof_latest, next_after, range_join


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(9)
    left = [(i, "ab"[i % 2], rnd.randint(0, 30)) for i in range(60)]
    # Right times repeat within a key and some equal left times exactly.
    right = [("ab"[j % 2], rnd.randint(0, 30), j) for j in range(40)]
    return left, right


def _frames(spark, rows):
    left, right = rows
    ldf = spark.createDataFrame(left, "lid long, k string, t long")
    rdf = spark.createDataFrame(right, "k string, rt long, v long")
    return ldf, rdf


@pytest.mark.parametrize("strict", [True, False])
def test_next_after_matches_brute_force(spark, rows, strict):
    ldf, rdf = _frames(spark, rows)
    got = {r.lid: r.rt for r in next_after(ldf, rdf, ["k"], "t", "rt", ["rt", "v"], strict=strict).collect()}
    left, right = rows
    for lid, k, t in left:
        later = [rt for kk, rt, _ in right if kk == k and (rt > t if strict else rt >= t)]
        assert got[lid] == (min(later) if later else None)


@pytest.mark.parametrize("strict", [True, False])
def test_asof_latest_matches_brute_force(spark, rows, strict):
    ldf, rdf = _frames(spark, rows)
    got = {r.lid: (r.rt, r.v) for r in asof_latest(ldf, rdf, ["k"], "t", "rt", ["rt", "v"], order_cols=["v"],
                                                  strict=strict).collect()}
    left, right = rows
    for lid, k, t in left:
        earlier = [(rt, v) for kk, rt, v in right if kk == k and (rt < t if strict else rt <= t)]
        # Ties in time go to the right row that sorts last by v.
        assert got[lid] == (max(earlier) if earlier else (None, None))


def test_range_join_matches_brute_force(spark):
    import datetime as dt
    base = dt.date(2024, 1, 1)
    left = [(i, "x", base + dt.timedelta(days=3 * i), 10) for i in range(20)]
    right = [("x", base + dt.timedelta(days=d)) for d in range(0, 90, 4)] + [("y", base)]
    ldf = spark.createDataFrame(left, "lid long, k string, d date, span int")
    rdf = spark.createDataFrame(right, "k string, rd date")
    got = sorted((r.lid, r.rd) for r in range_join(
        ldf, rdf, ["k"], F.col("d"), F.date_add("d", F.col("span")), "rd", bucket_days=7).collect())
    exp = sorted((lid, rd) for lid, k, d, span in left for kk, rd in right
                 if kk == k and d <= rd <= d + dt.timedelta(days=span))
    assert got == exp
