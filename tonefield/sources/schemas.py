"""Explicit schemas of the raw input tables.

Readers always pass these, so a file with drifted types fails loudly at the
scan instead of being silently re-inferred.
"""

from pyspark.sql import types as T

HEADLINES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

QUOTES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("as_of", T.TimestampType()),
])

FILING_SECTIONS = T.StructType([
    T.StructField("section_id", T.LongType()),
    T.StructField("filing_id", T.LongType()),
    T.StructField("cik", T.LongType()),
    T.StructField("form", T.StringType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("fiscal_quarter", T.IntegerType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("filed_at", T.TimestampType()),
    T.StructField("amends_filing_id", T.LongType()),
    T.StructField("section", T.StringType()),
    T.StructField("body", T.StringType()),
])

INSIDER_TRADES = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("cik", T.LongType()),
    T.StructField("insider_id", T.LongType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("tx_code", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("filed_at", T.TimestampType()),
    T.StructField("shares", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("shares_owned_after", T.DoubleType()),
    T.StructField("planned_trade", T.BooleanType()),
])

CORP_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("cik", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("announced_at", T.TimestampType()),
    T.StructField("detail", T.StringType()),
])

ENTITY_PANEL = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("t", T.IntegerType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("s", T.DoubleType()),
    T.StructField("delta", T.IntegerType()),
    T.StructField("o", T.IntegerType()),
    T.StructField("a_s", T.IntegerType()),
    T.StructField("a_d", T.IntegerType()),
    T.StructField("z", T.IntegerType()),
    T.StructField("cohort", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("category", T.StringType()),
])

FIRMS = T.StructType([
    T.StructField("cik", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("firm_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("size_bucket", T.StringType()),
    T.StructField("fiscal_year_end_month", T.IntegerType()),
    T.StructField("listed_on", T.DateType()),
])

RAW_TABLES = {
    "headlines": HEADLINES,
    "quotes": QUOTES,
    "filing_sections": FILING_SECTIONS,
    "insider_trades": INSIDER_TRADES,
    "corp_events": CORP_EVENTS,
    "entity_panel": ENTITY_PANEL,
    "lexicon": LEXICON,
    "firms": FIRMS,
}
