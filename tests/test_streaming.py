"""Stream jobs give the batch result and resume from their checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tonefield.operators import hmm
from tonefield.operators.headlines import kept_headlines
from tonefield.operators.lexicon import MAX_MAP_TERMS, prepare_lexicon
from tonefield.operators.scoring import default_scorers, score_documents
from tonefield.operators.temporal import dated_scores
from tonefield.sources import schemas
from tonefield.streaming import jobs, live_states
from tests.compare import rows_of

LEX = [("gain", "valence", 2.0, None), ("loss", "valence", -2.0, None), ("beat", "category", None, "positive")]


def _write_chunks(df, target, chunks):
    for c in chunks:
        df.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(target)


def test_weekly_stream_equals_batch(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(60):
        pub = base + dt.timedelta(days=i % 20, hours=i)
        ing = pub + dt.timedelta(days=30 if i % 13 == 0 else 0, minutes=5)
        rows.append((i, "AB" if i % 2 else "CD", pub, ing, "wire", "en", "gain" if i % 3 else "loss x", 1))
    rows.append(rows[5])  # a repeated report
    df = spark.createDataFrame(rows, schemas.HEADLINES)
    lex = prepare_lexicon(spark.createDataFrame(LEX, schemas.LEXICON))
    work = tempfile.mkdtemp(prefix="stream-")
    keyed = df.withColumn("_chunk", F.floor(F.unix_seconds("ingested_at") / 86400 / 5))
    chunks = sorted(r._chunk for r in keyed.select("_chunk").distinct().collect())
    _write_chunks(keyed, os.path.join(work, "in"), chunks)
    got = jobs.weekly_sentiment_stream(spark, os.path.join(work, "in"), jobs.StreamPaths(os.path.join(work, "job")), lex)
    kept = kept_headlines(df).where(
        F.col("ticker").isNotNull()).join(df.select("doc_id", "ingested_at").distinct(), "doc_id")
    timely = kept.where(F.col("ingested_at") <= F.col("published_at") + F.expr("INTERVAL 14 DAYS"))
    batch = (dated_scores(score_documents(timely, default_scorers(lex)[:1]))
             .groupBy("ticker", "week_start").agg(F.count(F.lit(1)).alias("n_docs"),
                                                  F.avg("lexicon_score").alias("lexicon_mean")))
    cols = ["ticker", "week_start", "n_docs", "lexicon_mean"]
    assert rows_of(got.toPandas(), cols) == rows_of(batch.toPandas(), cols)
    assert spark.read.parquet(os.path.join(work, "job", "late_rows")).count() == 5


def test_online_filter_resumes_without_repeats(spark):
    rng = np.random.default_rng(4)
    rows = []
    for eid in (1, 2, 3):
        for t in range(10):
            a_s = int(rng.random() < 0.8)
            rows.append((eid, t, None, float(rng.normal()), float(rng.normal()) if a_s else None, 0, 0, a_s, 0, 0, "mixed"))
    panel = spark.createDataFrame(rows, schemas.ENTITY_PANEL)
    work = tempfile.mkdtemp(prefix="filter-")
    src, paths = os.path.join(work, "in"), jobs.StreamPaths(os.path.join(work, "job"))
    keyed = panel.withColumn("_chunk", F.floor(F.col("t") / 3))
    _write_chunks(keyed, src, [0, 1])
    jobs.online_posterior_stream(spark, src, paths)
    _write_chunks(keyed, src, [2, 3])
    got = jobs.online_posterior_stream(spark, src, paths).toPandas()
    assert len(got) == 30 and not got.duplicated(["entity_id", "t"]).any()
    batch = hmm.posteriors(panel).toPandas()
    m = got.merge(batch, on=["entity_id", "t"])
    assert np.allclose(m.p_filtered_x, m.p_filtered_y, atol=1e-12)
    assert np.allclose(m.loglik_to_t_x, m.loglik_to_t_y, atol=1e-9)


def test_weekly_stream_takes_a_lexicon_of_any_size(spark):
    """More terms than fit into a column expression give the same weeks."""
    base = dt.datetime(2024, 1, 1)
    rows = [(i, "AB", base + dt.timedelta(hours=9 * i), base + dt.timedelta(hours=9 * i + 1), "wire", "en",
             ["not a gain", "very loss", "flat"][i % 3], 1) for i in range(40)]
    small = LEX + [("not", "negation", None, None), ("very", "booster", 0.293, None)]
    padding = spark.range(MAX_MAP_TERMS + 500).select(
        F.concat(F.lit("unused"), "id").alias("term"), F.lit("valence").alias("kind"), F.lit(1.0).alias("value"), F.lit(None).cast("string").alias("category"))
    work = tempfile.mkdtemp(prefix="large-lexicon-")
    spark.createDataFrame(rows, schemas.HEADLINES).repartition(2).write.parquet(os.path.join(work, "in"))
    lexicon = spark.createDataFrame(small, schemas.LEXICON)
    found = [jobs.weekly_sentiment_stream(spark, os.path.join(work, "in"), jobs.StreamPaths(os.path.join(work, name)), prepare_lexicon(table)).toPandas()
             for name, table in (("small", lexicon), ("large", lexicon.unionByName(padding)))]
    cols = ["ticker", "week_start", "n_docs", "lexicon_mean"]
    assert rows_of(found[0], cols) == rows_of(found[1], cols) and found[0].n_docs.sum() == 40 and found[0].lexicon_mean.nunique() > 1


def test_live_states_do_not_depend_on_the_order_of_arrival(spark):
    rng = np.random.default_rng(5)
    rows = [(eid, t, None, float(rng.normal()), float(rng.normal()) if t % 4 else None, -(t % 2), t % 2, int(t % 4 > 0), t % 2, 0, "mixed")
            for eid in (1, 2, 3) for t in range(1 if eid == 3 else 12)]
    order = rng.permutation(len(rows))
    chunks = [[rows[i] for i in part] for part in np.array_split(order, 4)]
    chunks[2] += chunks[0][:3]  # weeks that are received again
    work = tempfile.mkdtemp(prefix="live-")
    src, paths = os.path.join(work, "in"), jobs.StreamPaths(os.path.join(work, "job"))
    panel = spark.createDataFrame(rows, schemas.ENTITY_PANEL)
    batch = hmm.posteriors(panel)
    for day, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schemas.ENTITY_PANEL).coalesce(1).write.mode("append").parquet(src)
        live_states.update_states(spark, src, paths)
        if day != 2:
            live_states.smooth_states(spark, paths, day)
        if day == 2:  # changed weeks show their filtered estimate until the next night
            seen = live_states.current_states(spark, paths).toPandas()
            so_far = hmm.posteriors(spark.createDataFrame(sum(chunks[:3], []), schemas.ENTITY_PANEL).distinct()).toPandas()
            m = seen.merge(so_far, on=["entity_id", "t"])
            assert len(m) == len(seen) == len(so_far) and np.allclose(m.p_filtered_x, m.p_filtered_y)
    found = live_states.current_states(spark, paths).toPandas()
    expected = (hmm.smoothed_posterior(batch).toPandas().merge(hmm.concept_drift_trigger(batch).toPandas(), on=["entity_id", "t"]))
    m = found.merge(expected, on=["entity_id", "t"])
    assert len(found) == len(m) == len(rows)
    for column in ("p_filtered", "p_smoothed", "entropy"):
        assert np.allclose(m[f"{column}_x"], m[f"{column}_y"], atol=1e-12)
    assert (m.drift_flag_x == m.drift_flag_y).all() and set(m.refit) == {bool(expected.entropy.mean() > 0.31)}
