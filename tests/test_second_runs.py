"""Stored tables stay right when a job runs again, and lexicons may have any size."""

from __future__ import annotations

from pyspark.sql import functions as F

from tonefield.operators.drift import DriftInputs, category_deltas, forward_looking_drift
from tonefield.operators.lexicon import category_shares, prepare_lexicon
from tonefield.plans import insider_jobs, run_jobs
from tonefield.sources.tables import read_raw


def test_appending_the_same_trades_adds_nothing(spark, tiny, tmp_path):
    table = str(tmp_path / "trades")
    stored = insider_jobs.ingest_insider_trades(spark, tiny, table)
    before = stored.count()
    kept = f"{table}/status=kept"
    assert insider_jobs.append_trades(spark, kept, read_raw(spark, tiny, "insider_trades")) == 0
    assert spark.read.parquet(kept).count() == before


def test_signal_run_twice_in_one_folder(spark, tiny, tmp_path):
    first, second = (run_jobs.headline_signal_run(spark, tiny, str(tmp_path / "run")).collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, second)) and first


def large_lexicon(spark, n=50_500):
    made_up = spark.range(n).select(F.concat(F.lit("madeup"), "id").alias("term"), F.lit("category").alias("kind"),
                                    F.lit(None).cast("double").alias("value"), F.lit("forward_looking").alias("category"))
    return prepare_lexicon(made_up.unionByName(spark.createDataFrame(
        [("expect", "category", None, "forward_looking"), ("maybe", "category", None, "weak_modal")],
        "term string, kind string, value double, category string")))


def test_category_shares_with_a_large_lexicon(spark):
    docs = spark.createDataFrame([(1, ["we", "expect", "expect", "maybe"]), (2, [])], "doc_id long, tokens array<string>")
    found = {(r.doc_id, r.category): r.share for r in category_shares(docs, large_lexicon(spark), ["doc_id"]).collect()}
    assert found == {(1, "forward_looking"): 0.5, (1, "weak_modal"): 0.25, (2, "forward_looking"): 0.0, (2, "weak_modal"): 0.0}


def test_drift_does_not_depend_on_the_size_of_the_lexicon(spark, tiny):
    drift = DriftInputs(read_raw(spark, tiny, "filing_sections"))
    given = prepare_lexicon(read_raw(spark, tiny, "lexicon"))
    unused = large_lexicon(spark).where("term like 'madeup%'")
    for measure in (forward_looking_drift, category_deltas):
        small, large = (sorted(map(str, measure(drift, lexicon).collect())) for lexicon in (given, given.unionByName(unused)))
        assert small == large and small
