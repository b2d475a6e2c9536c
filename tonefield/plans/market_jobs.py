"""Daily price jobs: ingest with read-through reuse, quality report, upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.functions.scalar import utc_midnight
from tonefield.operators import quality
from tonefield.operators import quotes as q
from tonefield.session import new_output_dir
from tonefield.sources.tables import materialize, read_raw, write_table


def ingest_quotes(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Latest valid revision per ticker and day, stored partitioned by month.
    An existing complete table at ``table_dir`` is reused as is."""
    table_dir = table_dir or new_output_dir(spark, "quotes")
    stored = materialize(
        spark, table_dir,
        lambda: q.ingest_quotes(read_raw(spark, root, "quotes")).withColumn(
            "month", F.date_format("trade_date", "yyyy-MM")),
        partition_by=["month"])
    return stored.select(*q.QUOTE_COLUMNS)


def quote_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quote_quality_report(read_raw(spark, root, "quotes"))


def merge_quotes(spark: SparkSession, table_dir: str, batch: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Merge ``batch`` into the price table stored at ``table_dir`` and write
    the merged table as a new version to ``out_dir`` (a fresh folder by
    default).  The stored table is only read, so a failed merge never loses
    it; merging the same batch into the result again gives the same rows."""
    out_dir = out_dir or new_output_dir(spark, "quotes_merged")
    stored = spark.read.parquet(table_dir).select(*q.QUOTE_COLUMNS)
    write_table(q.upsert_quotes(stored, batch), out_dir)
    return spark.read.parquet(out_dir).select(*q.QUOTE_COLUMNS)


def quote_upsert(spark: SparkSession, root: str, cutoff: str = "2023-01-01", table_dir: str | None = None) -> DataFrame:
    """Store the table of revisions published before ``cutoff`` (UTC), then
    merge every later row into it as one batch."""
    table_dir = table_dir or new_output_dir(spark, "quotes_upsert")
    raw = read_raw(spark, root, "quotes")
    early = F.col("as_of") < utc_midnight(F.lit(cutoff).cast("date"))
    write_table(q.ingest_quotes(raw.where(early)), table_dir)
    return merge_quotes(spark, table_dir, raw.where(~early | F.col("as_of").isNull()))
