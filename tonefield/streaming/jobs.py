"""Structured Streaming jobs over folders of arriving parquet files.

Every job reads a file-source stream with an explicit schema, keeps its
state in a checkpoint folder, and writes to an exactly-once sink, so a
stopped job resumes from its checkpoint without repeating or skipping a
micro-batch.  ``run`` drives a job to the end of the currently available
input (``availableNow``) and returns the final table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tonefield.functions.scalar import utc_date, utc_midnight, week_start
from tonefield.operators import hmm
from tonefield.operators.headlines import annotate_rows
from tonefield.operators.insider import annotate_distinct_trades
from tonefield.operators.scoring import default_scorers, score_documents
from tonefield.sources import schemas
from tonefield.streaming.changelog import ChangeLog

# Weekly windows aligned to Tuesday 00:00 UTC (the epoch is a Thursday).
WEEK = "7 days"
TUESDAY_OFFSET = "5 days"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""
    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    """Parquet files arriving in ``source_dir``, oldest first.

    A micro-batch takes ``files_per_batch`` files, or with None all that have arrived."""
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**limit).parquet(source_dir)


def await_end(query: StreamingQuery) -> None:
    """Wait until a query has taken all available input; raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- weekly sentiment

def weekly_sentiment_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, lexicon: DataFrame,
                            late_days: int = 14, files_per_batch: int | None = 1) -> DataFrame:
    """Weekly per-ticker volume and mean lexicon sentiment from a headline stream.

    A row is late when it is ingested more than ``late_days`` after it was
    published; late rows go to a side table and do not count.  Each doc_id
    counts once (de-duplication within the watermark).  Returns the final
    weekly table after all available input."""
    raw = file_stream(spark, source_dir, schemas.HEADLINES, files_per_batch)
    rows = annotate_rows(raw).where(F.col("reject_reason").isNull()
                                    & F.col("ticker").isNotNull() & F.col("published_at").isNotNull())
    late = F.col("ingested_at") > F.col("published_at") + F.expr(f"INTERVAL {late_days} DAYS")
    side = (rows.where(late).select("doc_id", "ticker", "published_at", "ingested_at", "sentence")
            .writeStream.format("parquet").option("path", paths.table("late_rows"))
            .option("checkpointLocation", os.path.join(paths.checkpoint, "late_rows"))
            .trigger(availableNow=True).start())
    timely = (rows.where(~late)
              .withWatermark("published_at", f"{late_days + 1} days")
              .dropDuplicatesWithinWatermark(["doc_id"]))
    log = ChangeLog(paths.table("weekly"))

    def count(batch: DataFrame, batch_id: int) -> None:
        # A large lexicon is joined by window functions, which only a finished batch allows.
        scored = score_documents(batch, default_scorers(lexicon)[:1])
        log.write_batch(scored.groupBy("ticker", week_start(utc_date(F.col("published_at"))).alias("week_start")).agg(
            F.count(F.lit(1)).alias("n_docs"), F.sum("lexicon_score").alias("lexicon_sum")), batch_id)

    main = (timely.writeStream.foreachBatch(count)
            .option("checkpointLocation", os.path.join(paths.checkpoint, "weekly"))
            .trigger(availableNow=True).start())
    await_end(side)
    await_end(main)
    if not log.exists(spark):
        return spark.createDataFrame([], "ticker string, week_start date, n_docs long, lexicon_mean double")
    return (log.read_all(spark).groupBy("ticker", "week_start").agg(
        F.sum("n_docs").alias("n_docs"), (F.sum("lexicon_sum") / F.sum("n_docs")).alias("lexicon_mean")))


# ---------------------------------------------------------------- cluster alerts

def cluster_alert_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, max_late_days: int = 400,
                         min_insiders: int = 2, files_per_batch: int | None = 1) -> DataFrame:
    """Per (company, direction, Tuesday week of the trade): distinct insiders,
    trades and first/last trade dates of open-market trades, updated as late
    reports arrive; returns the weeks with at least ``min_insiders`` insiders."""
    raw = file_stream(spark, source_dir, schemas.INSIDER_TRADES, files_per_batch)
    trades = (annotate_distinct_trades(raw).where(F.col("reject_reason").isNull() & (F.col("class") == "open_market"))
              .withColumn("trade_ts", utc_midnight(F.col("trade_date")))
              .withWatermark("trade_ts", f"{max_late_days + 1} days")
              .dropDuplicatesWithinWatermark(["trade_id"]))
    weekly = (trades.groupBy("cik", "direction", F.window("trade_ts", WEEK, WEEK, TUESDAY_OFFSET).alias("w"))
              .agg(F.size(F.collect_set("insider_id")).cast("long").alias("n_insiders"),
                   F.count(F.lit(1)).alias("n_trades"),
                   F.min("trade_date").alias("first_trade_date"), F.max("trade_date").alias("last_trade_date"))
              .select("cik", "direction", utc_date(F.col("w.start")).alias("week_start"),
                      "n_insiders", "n_trades", "first_trade_date", "last_trade_date"))
    log = ChangeLog(paths.table("alerts"))
    q = (weekly.writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: log.write_batch(df, batch_id))
         .option("checkpointLocation", os.path.join(paths.checkpoint, "alerts"))
         .trigger(availableNow=True).start())
    await_end(q)
    if not log.exists(spark):
        return spark.createDataFrame([], "cik long, direction string, week_start date, n_insiders long, "
                                         "n_trades long, first_trade_date date, last_trade_date date")
    return (log.latest(spark, ["cik", "direction", "week_start"])
            .where(F.col("n_insiders") >= min_insiders))


# ---------------------------------------------------------------- online filtered posterior

FILTER_OUTPUT = T.StructType([
    T.StructField("entity_id", T.LongType()), T.StructField("t", T.IntegerType()),
    T.StructField("p_filtered", T.DoubleType()), T.StructField("loglik_to_t", T.DoubleType())])
FILTER_STATE = T.StructType([
    T.StructField("f0", T.DoubleType()), T.StructField("f1", T.DoubleType()),
    T.StructField("ll", T.DoubleType()), T.StructField("last_t", T.IntegerType())])


def _filter_update(m: hmm.TwoStateModel):
    log_pi = np.log(np.array(m.start))
    log_a = m.log_transition()

    def update(key, pdfs, state):
        rows = pd.concat(list(pdfs)).sort_values("t")
        if state.exists:
            f0, f1, ll, last_t = state.get
            log_f = np.array([f0, f1])
        else:
            log_f, ll, last_t = None, 0.0, -1
        out = []
        for t, le0, le1 in rows[["t", "le0", "le1"]].itertuples(index=False):
            if t <= last_t:
                continue
            le = np.array([le0, le1])
            a = log_pi + le if log_f is None else le + hmm._logsumexp(log_f[:, None] + log_a, 0)
            c = float(hmm._logsumexp(a, 0))
            log_f = a - c
            ll += c
            last_t = int(t)
            out.append((int(key[0]), last_t, float(np.exp(log_f[1])), ll))
        if log_f is not None:
            state.update((float(log_f[0]), float(log_f[1]), float(ll), int(last_t)))
        yield pd.DataFrame(out, columns=["entity_id", "t", "p_filtered", "loglik_to_t"])

    return update


def online_posterior_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                            m: hmm.TwoStateModel = hmm.FIXED_MODEL, files_per_batch: int | None = 1) -> DataFrame:
    """Filtered P(state 1) and log-likelihood to date, updated per arriving row,
    with each entity's normalised forward vector kept as streaming state."""
    raw = file_stream(spark, source_dir, schemas.ENTITY_PANEL, files_per_batch)
    rows = hmm.with_emissions(raw, m).select("entity_id", "t", "le0", "le1")
    out = rows.groupBy("entity_id").applyInPandasWithState(
        _filter_update(m), FILTER_OUTPUT, FILTER_STATE, "append", GroupStateTimeout.NoTimeout)
    q = (out.writeStream.format("parquet").option("path", paths.table("filtered"))
         .option("checkpointLocation", os.path.join(paths.checkpoint, "filtered"))
         .outputMode("append").trigger(availableNow=True).start())
    await_end(q)
    return spark.read.schema(FILTER_OUTPUT).parquet(paths.table("filtered"))


# ---------------------------------------------------------------- incremental master

MASTER_SCHEMA = ("doc_id long, text_clean string, true_label string, lexicon_score double, "
                 "lexicon_label string, dict_score double, dict_label string")


def incremental_scoring_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, lexicon: DataFrame,
                               files_per_batch: int | None = 1) -> DataFrame:
    """Clean and score each arriving batch of headlines and upsert it into the
    stored master by doc_id (a later arrival replaces the stored row);
    rejected rows of each batch go to a quarantine table."""
    master = ChangeLog(paths.table("master"))
    quarantine = ChangeLog(paths.table("quarantine"))
    scorers = default_scorers(lexicon)
    cols = ["doc_id", "text_clean", "true_label", "lexicon_score", "lexicon_label", "dict_score", "dict_label"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        annotated = annotate_rows(batch).cache()
        quarantine.write_batch(annotated.where(F.col("reject_reason").isNotNull())
                               .select("doc_id", "ingested_at", "reject_reason"), batch_id)
        kept = (annotated.where(F.col("reject_reason").isNull())
                .groupBy("doc_id").agg(F.max_by(F.struct("text_clean", "true_label", "ingested_at"),
                                                "ingested_at").alias("r"))
                .select("doc_id", "r.*"))
        scored = score_documents(kept, scorers).select(*cols, "ingested_at")
        master.write_batch(scored, batch_id)
        annotated.unpersist()

    q = (file_stream(spark, source_dir, schemas.HEADLINES, files_per_batch).writeStream
         .foreachBatch(upsert).option("checkpointLocation", os.path.join(paths.checkpoint, "master"))
         .trigger(availableNow=True).start())
    await_end(q)
    if not master.exists(spark):
        return spark.createDataFrame([], MASTER_SCHEMA)
    return master.latest(spark, ["doc_id"], ["ingested_at"]).select(*cols)


def weeks_of(df: DataFrame, ts: str) -> DataFrame:
    """The Tuesday week of a timestamp column, as used by the stream windows."""
    return df.withColumn("week_start", week_start(utc_date(F.col(ts))))
