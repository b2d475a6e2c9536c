"""Filing sections: ingest with amendment resolution, comparable pairs, texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonefield.functions.scalar import utc_date
from tonefield.functions.text import clean, strip_markup, tokens

SECTION_COLUMNS = ["section_id", "filing_id", "cik", "form_base", "fiscal_year", "fiscal_quarter",
                   "period_end", "filed_at", "section", "body_clean", "amended"]


def resolve_periods(sections: DataFrame, mode: str = "last_filed") -> DataFrame:
    """The filing kept per period (cik, fiscal_year, fiscal_quarter).

    ``last_filed``: the latest filed_at wins, ties by larger filing_id.
    ``original``: the original report wins (earliest filed non-amendment,
    ties by smaller filing_id), so originals are compared with originals;
    a period with amendments only keeps its earliest filing.
    """
    filings = sections.groupBy("filing_id").agg(
        F.first("cik").alias("cik"), F.first("fiscal_year").alias("fiscal_year"),
        F.first("fiscal_quarter").alias("fiscal_quarter"), F.first("filed_at").alias("filed_at"),
        F.max("amends_filing_id").alias("amends_filing_id"))
    period = ["cik", "fiscal_year", "fiscal_quarter"]
    if mode == "last_filed":
        pick = F.max_by("filing_id", F.struct("filed_at", "filing_id"))
    elif mode == "original":
        pick = F.min_by("filing_id", F.struct(F.col("amends_filing_id").isNotNull(), "filed_at", "filing_id"))
    else:
        raise ValueError(f"unknown amendment mode {mode!r}")
    return filings.groupBy(*period).agg(pick.alias("filing_id"))


def annotate_sections(sections: DataFrame, mode: str = "last_filed") -> DataFrame:
    """Sections of kept filings with ``body_clean`` and a ``reject_reason``
    (``empty_body`` when nothing is left after markup removal and cleaning)."""
    kept_ids = resolve_periods(sections, mode).select("filing_id")
    kept = sections.join(kept_ids, "filing_id", "left_semi")
    out = (kept
           .withColumn("form_base", F.regexp_replace("form", "/A$", ""))
           .withColumn("body_clean", strip_markup(F.col("body")))
           .withColumn("body_clean", clean(F.col("body_clean")))
           .withColumn("amended", F.col("amends_filing_id").isNotNull()))
    return out.withColumn("reject_reason", F.when(
        F.col("body_clean").isNull() | (F.col("body_clean") == ""), F.lit("empty_body")))


def kept_sections(sections: DataFrame, mode: str = "last_filed") -> DataFrame:
    return (annotate_sections(sections, mode).where(F.col("reject_reason").isNull())
            .select(*SECTION_COLUMNS))


def kept_filings(kept: DataFrame) -> DataFrame:
    """One row per kept filing."""
    return kept.groupBy("filing_id").agg(
        F.first("cik").alias("cik"), F.first("fiscal_year").alias("fiscal_year"),
        F.first("fiscal_quarter").alias("fiscal_quarter"), F.first("filed_at").alias("filed_at"),
        F.first("form_base").alias("form_base"))


def prior_comparable_pairs(filings: DataFrame) -> DataFrame:
    """Each filing paired with the same company's filing of the same fiscal
    quarter one fiscal year earlier."""
    cur = filings.alias("c")
    prior = filings.select(
        F.col("filing_id").alias("prior_filing_id"), F.col("cik").alias("p_cik"),
        (F.col("fiscal_year") + 1).alias("p_year"), F.col("fiscal_quarter").alias("p_quarter"),
        F.col("filed_at").alias("prior_filed_at"))
    joined = cur.join(prior, (F.col("c.cik") == F.col("p_cik")) & (F.col("c.fiscal_year") == F.col("p_year"))
                      & (F.col("c.fiscal_quarter") == F.col("p_quarter")))
    return joined.select(
        "filing_id", "prior_filing_id", "cik", "fiscal_year", "fiscal_quarter",
        F.datediff(utc_date(F.col("filed_at")), utc_date(F.col("prior_filed_at"))).alias("days_between"),
        "filed_at", "prior_filed_at")


def section_pairs(kept: DataFrame, pairs: DataFrame) -> DataFrame:
    """(filing_id, section, prior_filing_id, cur_section_id, prior_section_id)
    for sections present in both filings of a pair."""
    cur = kept.select("filing_id", "section", F.col("section_id").alias("cur_section_id"))
    prior = kept.select(F.col("filing_id").alias("prior_filing_id"), "section",
                        F.col("section_id").alias("prior_section_id"))
    return (pairs.select("filing_id", "prior_filing_id").join(cur, "filing_id")
            .join(prior, ["prior_filing_id", "section"]))


def filing_texts(kept: DataFrame) -> DataFrame:
    """Per filing: the kept sections joined by one space, in section_id order."""
    parts = kept.groupBy("filing_id").agg(
        F.array_sort(F.collect_list(F.struct("section_id", "body_clean"))).alias("_parts"),
        F.first("cik").alias("cik"), F.first("fiscal_year").alias("fiscal_year"),
        F.first("filed_at").alias("filed_at"))
    return parts.select("filing_id", "cik", "fiscal_year", "filed_at",
                        F.array_join(F.transform("_parts", lambda p: p["body_clean"]), " ").alias("text"))


def section_tokens(kept: DataFrame) -> DataFrame:
    return kept.select("section_id", "filing_id", "cik", "section", tokens(F.col("body_clean")).alias("tokens"))


def section_order_window() -> Window:
    return Window.partitionBy("cik").orderBy("filed_at", "filing_id")
