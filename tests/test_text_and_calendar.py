"""Cleaning, tokens, week buckets, labels and business-day dealing."""

from __future__ import annotations

import datetime as dt
import tracemalloc
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tonefield.functions.scalar import score_label, week_start
from tonefield.functions.text import CLEAN_BYTES, clean, clean_batch, clean_batches, clean_python, tokens
from tonefield.operators.headlines import business_days, nth_business_day

# Made-up damaged headlines for the test: tabs, NBSP, ligature, full-width digits, diaeresis.
EDGE_TEXTS = [
    "\tProfit rose", " Profit rose", "¨x marks", "ﬁnance gains", "Q３ results",
    "NA", 'He said "up"\nthen down', "Café résumé", "   ", "ALL UPPER CASE",
    "　ideographic　space",
]


def _python_clean(s: str) -> str:
    import re
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKD", s.strip()).lower())


def test_clean_matches_python_rules(spark):
    df = spark.createDataFrame([(t,) for t in EDGE_TEXTS], "t string")
    got = [r.c for r in df.select(clean(F.col("t")).alias("c")).collect()]
    assert got == [_python_clean(t) for t in EDGE_TEXTS]
    assert clean_python("¨x") == " ̈x"
    assert clean_python("ﬁne") == "fine"
    assert clean_python("Q３") == "q3"
    assert clean_python("NA") == "na"
    assert clean_python("   ") == ""


def test_every_character_is_cleaned_by_the_python_rules(spark):
    known = [c for c in map(chr, range(1, 0x110000)) if unicodedata.category(c) not in ("Cn", "Co", "Cs")]
    texts = [" A".join(known[i:i + 200]) for i in range(0, len(known), 200)] + [c + "Z" + c for c in known[:3000]]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    got = df.select("t", clean(F.col("t")).alias("c")).collect()
    assert [r.c for r in got] == [clean_python(r.t) for r in got]


def test_clean_needs_no_python_workers(spark, tmp_path):
    spark.range(3).select(F.col("id").cast("string").alias("t")).write.parquet(f"{tmp_path}/t")
    plan = spark.read.parquet(f"{tmp_path}/t").select(clean(F.col("t")))._jdf.queryExecution().toString()
    assert "java_method" in plan or "reflect" in plan
    assert "Python" not in plan


def test_long_texts_are_cleaned_one_at_a_time():
    texts = pa.array(["Größe “quoted” \n" * 2000] * 100 + [None])
    tracemalloc.start()
    cleaned = clean_batch(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cleaned.to_pylist() == [clean_python(t) for t in texts.to_pylist()]
    assert peak < 1.5 * cleaned.nbytes


def test_cleaned_texts_leave_in_small_parts():
    batches = [pa.array(["Größe “quoted” \n" * 2000] * 200 + [None, ""]), pa.array(["É"] * 3), pa.array([None], pa.string())]
    parts = list(clean_batches(iter(batches)))
    assert [t for part in parts for t in part.to_pylist()] == [clean_python(t) for b in batches for t in b.to_pylist()]
    assert batches[0].nbytes > 5 * CLEAN_BYTES
    assert max(part.nbytes for part in parts) < 1.5 * CLEAN_BYTES


def test_tokens_break_at_combining_marks(spark):
    df = spark.createDataFrame([(clean_python("été a bc_d x2 1"),)], "t string")
    toks = df.select(tokens(F.col("t")).alias("k")).first().k
    assert toks == ["te", "bc_d", "x2"]


def test_week_start_is_latest_tuesday(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(9)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(week_start(F.col("d")).alias("w")).collect()]
    expected = [dt.date(2023, 12, 26)] + [dt.date(2024, 1, 2)] * 7 + [dt.date(2024, 1, 9)]
    assert got == expected


@pytest.mark.parametrize("score,label", [(0.1, "neutral"), (-0.1, "neutral"), (0.1001, "positive"),
                                         (-0.5, "negative"), (None, "neutral")])
def test_thresholds_are_strict(spark, score, label):
    df = spark.createDataFrame([(score,)], "s double")
    assert df.select(score_label(F.col("s")).alias("l")).first().l == label


def test_business_day_dealing(spark):
    assert business_days(dt.date(2020, 1, 1), dt.date(2025, 12, 31)) == 1566
    df = spark.range(0, 12).select(nth_business_day(dt.date(2020, 1, 1), F.col("id")).alias("d"))
    days = [r.d for r in df.collect()]
    assert days[0] == dt.date(2020, 1, 1) and all(d.weekday() < 5 for d in days)
    assert days == sorted(set(days))
