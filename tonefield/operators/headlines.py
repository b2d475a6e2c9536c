"""Headline feed operators: ingest, label counts, splits, pseudo-dates, copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonefield.functions.scalar import code_label
from tonefield.functions.text import clean
from tonefield.operators.ordering import seeded_positions

HEADLINE_COLUMNS = ["doc_id", "ticker", "published_at", "source", "lang", "text", "text_clean", "true_label"]


def annotate_headlines(raw: DataFrame) -> DataFrame:
    """One row per distinct doc_id with ``text_clean``, ``true_label`` and a
    ``reject_reason`` (null for kept rows).

    Rows equal in doc_id are copies, so de-duplication keeps any one of them.
    Reasons, first match wins: null_sentence, invalid_label, empty_text.
    """
    return annotate_rows(raw.dropDuplicates(["doc_id"]))


def annotate_rows(rows: DataFrame) -> DataFrame:
    """Row-level part of the ingest (no de-duplication): clean text, label
    names and the reject reason.  Usable on streams."""
    out = (
        rows
        .withColumn("text", F.col("sentence"))
        .withColumn("text_clean", clean(F.col("sentence")))
        .withColumn("true_label", code_label(F.col("label")))
    )
    reason = (
        F.when(F.col("sentence").isNull(), F.lit("null_sentence"))
        .when(F.col("label").isNotNull() & F.col("true_label").isNull(), F.lit("invalid_label"))
        .when(F.col("text_clean").isNull() | (F.col("text_clean") == ""), F.lit("empty_text"))
    )
    return out.withColumn("reject_reason", reason)


def kept_headline_rows(raw: DataFrame) -> DataFrame:
    """Kept headlines with every column, including the time of their arrival."""
    return annotate_headlines(raw).where(F.col("reject_reason").isNull())


def kept_headlines(raw: DataFrame) -> DataFrame:
    """The clean headline table: rows of ``annotate_headlines`` without a reason."""
    return annotate_headlines(raw).where(F.col("reject_reason").isNull()).select(*HEADLINE_COLUMNS)


def label_distribution(kept: DataFrame) -> DataFrame:
    """Labelled documents per class and their percentage of all labelled ones."""
    counts = kept.where(F.col("true_label").isNotNull()).groupBy("true_label").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.withColumn(
        "share_pct", F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy()))


def stratified_split(kept: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Exactly round(test_share * n) test documents per label, chosen by a
    seeded hash order; reproducible whatever the partitioning."""
    labelled = kept.where(F.col("true_label").isNotNull()).select("doc_id", "true_label")
    pos = seeded_positions(labelled, ["true_label"], "doc_id", seed)
    n_test = F.round(F.lit(test_share) * F.col("group_size"))
    return pos.select(
        "doc_id", "true_label",
        F.when(F.col("position") < n_test, "test").otherwise("train").alias("split"))


def business_days(start: dt.date, end: dt.date) -> int:
    """Number of Monday-to-Friday days in [start, end]."""
    total = 0
    day = start
    while day <= end and day.weekday() > 4:
        day += dt.timedelta(days=1)
    if day > end:
        return 0
    span = (end - day).days + 1
    full, rest = divmod(span, 7)
    total = full * 5 + sum(1 for i in range(rest) if (day.weekday() + i) % 7 < 5)
    return total


def nth_business_day(start: dt.date, k):
    """Column: the k-th (0-based) business day on or after ``start``."""
    first = start
    while first.weekday() > 4:
        first += dt.timedelta(days=1)
    monday = first - dt.timedelta(days=first.weekday())
    shifted = k + F.lit(first.weekday())
    return F.date_add(F.lit(monday), (F.floor(shifted / 5) * 7 + F.pmod(shifted, F.lit(5))).cast("int"))


def assign_pseudo_dates(kept: DataFrame, seed: int = 42,
                        start: dt.date = dt.date(2020, 1, 1), end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Deal undated documents round-robin over business days in a seeded
    random order: the k-th document (from 0) gets day k mod n_days."""
    n_days = business_days(start, end)
    undated = kept.where(F.col("published_at").isNull()).select("doc_id")
    pos = seeded_positions(undated, [], "doc_id", seed)
    return pos.select("doc_id", nth_business_day(start, F.pmod(F.col("position"), F.lit(n_days)))
                      .alias("pseudo_date"))


def syndicated_copy_groups(kept: DataFrame) -> DataFrame:
    """Clean texts published under two or more doc_ids."""
    return (
        kept.groupBy("text_clean").agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.min("doc_id").alias("min_doc_id"),
            F.count_distinct("ticker").alias("n_tickers"),
            F.min("published_at").alias("first_published_at"),
        ).where(F.col("n_docs") >= 2)
    )
