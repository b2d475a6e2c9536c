"""Scalar column functions: calendar buckets, score normalisation, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELS = ("negative", "neutral", "positive")
# Raw class codes of the labelled feed.
LABEL_CODES = {0: "negative", 1: "neutral", 2: "positive"}

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """The instant of UTC midnight starting date ``d``."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def week_start(d: Column, anchor: str = "TUE") -> Column:
    """Latest ``anchor`` weekday on or before ``d``.

    The default Tuesday anchor gives weeks that end on Monday.
    """
    dow = {"SUN": 1, "MON": 2, "TUE": 3, "WED": 4, "THU": 5, "FRI": 6, "SAT": 7}[anchor]
    return F.date_sub(d, F.pmod(F.dayofweek(d) - F.lit(dow), F.lit(7)))


def month_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def quarter_label(d: Column) -> Column:
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def quarter_index(d: Column) -> Column:
    """Calendar quarters since year 0, so that neighbours differ by one."""
    return F.year(d) * 4 + F.quarter(d) - 1


def index_quarter(index: Column) -> Column:
    """The label of a quarter index, such as 2024-Q3."""
    return F.concat(F.floor(index / 4).cast("string"), F.lit("-Q"), (index % 4 + 1).cast("string"))


def clamp(x: Column, lo: float = -1.0, hi: float = 1.0) -> Column:
    return F.greatest(F.lit(lo), F.least(F.lit(hi), x))


def is_clamped(x: Column, lo: float = -1.0, hi: float = 1.0) -> Column:
    return (x < F.lit(lo)) | (x > F.lit(hi))


def score_label(score: Column, positive: float = 0.1, negative: float = -0.1,
                null_label: str | None = "neutral") -> Column:
    """positive when score > positive, negative when < negative, else neutral.
    A null score gets ``null_label``."""
    out = (F.when(score > F.lit(positive), "positive")
           .when(score < F.lit(negative), "negative")
           .otherwise("neutral"))
    return F.when(score.isNull(), F.lit(null_label)).otherwise(out)


def code_label(code: Column) -> Column:
    """Map raw class codes 0/1/2 to label names; other codes give null."""
    mapping = F.create_map(*[x for k, v in LABEL_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, code)


def simple_return(start: Column, end: Column) -> Column:
    return F.try_divide(end - start, start)


def logistic(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def log_sum_exp2(a: Column, b: Column) -> Column:
    m = F.greatest(a, b)
    return m + F.log(F.exp(a - m) + F.exp(b - m))
