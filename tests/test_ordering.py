"""Distributed order statistics against direct computations."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from tonefield.operators import ordering


def test_seeded_positions_form_a_permutation(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(500)], "id long, g string")
    pos = ordering.seeded_positions(df, ["g"], "id", 42, rows_per_bucket=37).toPandas()
    for _, grp in pos.groupby("g"):
        assert sorted(grp.position) == list(range(len(grp)))
    again = ordering.seeded_positions(df.repartition(7), ["g"], "id", 42, rows_per_bucket=37).toPandas()
    assert pos.sort_values("id").position.tolist() == again.sort_values("id").position.tolist()


def test_average_ranks_match_pandas(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(0, 30))) for g in "xyz" for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = ordering.average_ranks(df, ["g"], "v", "r", n_buckets=8).toPandas()
    exp = pd.DataFrame(rows, columns=["g", "v"])
    exp["r"] = exp.groupby("g")["v"].rank(method="average")
    merged = sorted(zip(got.g, got.v, got.r)) == sorted(zip(exp.g, exp.v, exp.r))
    assert merged


def test_benjamini_hochberg_matches_brute_force(spark):
    rnd = random.Random(5)
    ps = [round(rnd.random() ** 3, 3) for _ in range(300)]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(ps)], "id long, p double")
    got = dict(ordering.benjamini_hochberg(df, "p", n_buckets=16).select("id", "p_adj").collect())
    m = len(ps)
    order = sorted(range(m), key=lambda i: ps[i])
    adj = [0.0] * m
    running = 1.0
    for rank in range(m, 0, -1):
        i = order[rank - 1]
        running = min(running, min(1.0, ps[i] * m / rank))
        adj[i] = running
    for i in range(m):
        assert got[i] == pytest.approx(adj[i])


def test_value_positions(spark):
    df = spark.createDataFrame([(i, "g", float(i % 17)) for i in range(100)], "id long, k string, v double")
    out = ordering.value_positions(df, ["k"], "v", "id", n_buckets=5).toPandas().sort_values("pos")
    assert out.pos.tolist() == list(range(100))
    assert out.v.tolist() == sorted(out.v.tolist())


def test_tiles_and_percent_ranks_equal_single_window_results(spark):
    rnd = random.Random(8)
    rows = [(i, g, None if i % 40 == 3 else float(rnd.randint(0, 25)))
            for i, g in enumerate(["big"] * 203 + ["small"] * 3 + ["one"])]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    kept = df.where("v is not null")
    expected = kept.selectExpr("id", "ntile(5) over (partition by g order by v, id) tile",
                               "percent_rank() over (partition by g order by v) share")
    tiles = ordering.equal_tiles(df, ["g"], "v", "id", 5, "tile", n_buckets=7).select("id", "tile")
    shares = ordering.lowest_percent_ranks(df, ["g"], "v", "id", "share", n_buckets=7).select("id", "share")
    assert sorted(tiles.join(shares, "id").collect()) == sorted(expected.collect())
