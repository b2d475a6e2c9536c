"""Weekly signals, text features and splits on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tonefield.operators import features, headlines, hmm, metrics, saydo, temporal

TUESDAY = dt.date(2024, 1, 2)


def week(n: int) -> dt.date:
    return TUESDAY + dt.timedelta(days=7 * n)


def test_weekly_panel_skips_weeks_without_headlines(spark):
    docs = [("A", "2024-01-02 00:00:00Z", 0.5, 0.2), ("A", "2024-01-08 23:59:00Z", -0.1, None),
            ("A", "2024-01-17 12:00:00Z", 0.3, 0.1), ("B", "2024-01-03 12:00:00Z", 0.9, 0.9),
            (None, "2024-01-03 12:00:00Z", 0.9, 0.9), ("A", None, 0.9, 0.9)]
    scored = spark.createDataFrame(docs, "ticker string, published_at string, lexicon_score double, dict_score double")
    scored = scored.withColumn("published_at", F.col("published_at").cast("timestamp"))
    closes = [("A", 0, 100.0), ("A", 3, 90.0), ("A", 6, 110.0), ("A", 7, 110.0), ("A", 10, 99.0),
              ("A", 14, 100.0), ("A", 20, 125.0), ("B", 0, 10.0), ("B", 1, 11.0)]
    prices = spark.createDataFrame([(t, TUESDAY + dt.timedelta(days=d), c) for t, d, c in closes],
                                   "ticker string, trade_date date, close double")
    panel = temporal.weekly_sentiment_panel(temporal.dated_scores(scored), prices)
    row, = panel.collect()
    assert (row.ticker, row.week_start, row.volume) == ("A", TUESDAY, 2)
    assert [row.lexicon_mean, row.lexicon_std, row.dict_mean, row.weekly_return, row.next_return] == pytest.approx(
        [0.2, math.sqrt(0.18), 0.2, 0.1, 0.25])
    assert temporal.volume_sentiment_scatter(panel).first().direction == "up"
    still = panel.withColumn("next_return", F.lit(0.0))
    assert temporal.volume_sentiment_scatter(still).first().direction == "down"


def test_correlation_with_the_next_return(spark):
    rows = [(1.0, 7.0, 2.0), (2.0, 7.0, 1.0), (3.0, 7.0, 4.0), (4.0, 7.0, 3.0), (5.0, None, 6.0)]
    panel = spark.createDataFrame(rows, "lexicon_mean double, dict_mean double, next_return double")
    found = {r.method: r for r in temporal.sentiment_return_correlation(panel).collect()}

    def p_value(r: float) -> float:  # Student's t with three degrees of freedom
        t = r * math.sqrt(3 / (1 - r * r)) / math.sqrt(3)
        return 1 - 2 / math.pi * (t / (1 + t * t) + math.atan(t))

    pearson = 10 / math.sqrt(10 * 14.8)
    row = found["lexicon"]
    assert row.n == 5
    assert [row.pearson_r, row.spearman_rho] == pytest.approx([pearson, 0.8])
    assert [row.pearson_p, row.spearman_p] == pytest.approx([p_value(pearson), p_value(0.8)], abs=1e-6)
    assert tuple(found["dictionary"]) == ("dictionary", 4, None, None, None, None)


def test_say_score_weighs_by_tokens(spark):
    rows = [("A", week(0), "profits rise strongly", 0.6), ("A", week(0), "profits", -0.2), ("A", week(0), "", 0.9),
            ("A", week(1), "sales", 0.0), ("A", week(2), "costs", -0.4), ("B", week(0), "sales", 0.5),
            ("unlisted", week(0), "sales", 0.5)]
    dated = spark.createDataFrame(rows, "ticker string, week_start date, text_clean string, lexicon_score double")
    companies = spark.createDataFrame([("A", 1), ("B", 2)], "ticker string, cik long")
    found = {(r.cik, r.week_start): (r.n_docs, r.say_raw, r.say_z) for r in saydo.say_score(dated, companies).collect()}
    assert set(found) == {(1, week(0)), (1, week(1)), (1, week(2)), (2, week(0))}
    assert found[1, week(0)] == pytest.approx((2, 0.4, 1.0))
    assert found[1, week(2)] == pytest.approx((1, -0.4, -1.0))
    assert found[2, week(0)] == (1, 0.5, None)


def test_divergence_of_say_and_do(spark):
    say = spark.createDataFrame([(1, week(0), -1.0), (1, week(1), 0.5), (1, week(2), 0.0), (1, week(3), 2.0),
                                 (1, week(4), None)], "cik long, week_start date, say_z double")
    trades = [(1, week(0), 30.0), (1, week(0), -10.0), (1, week(1), 0.0), (1, week(2), -20.0), (2, week(0), 5.0)]
    do = spark.createDataFrame([(*t, 1) for t in trades], "cik long, week_start date, raw double, n_trades long")
    found = {r.week_start: r for r in saydo.say_do_divergence(say, do).collect()}
    assert {w: r["class"] for w, r in found.items()} == {
        week(0): "bullish_divergence", week(1): "bearish_divergence", week(2): "aligned_bear"}
    assert [found[week(i)].divergence for i in range(3)] == pytest.approx([x / math.sqrt(2) for x in (-2, 0.5, 1)])


def test_change_points_restart_after_a_flag(spark):
    values = [3.0, 3.5, None, 1.0, -6.0]
    say = spark.createDataFrame([(1, week(i), z) for i, z in enumerate(values)], "cik long, week_start date, say_z double")
    found = saydo.cusum_flags(say).orderBy("week_start").collect()
    assert [(r.s_pos, r.s_neg, r.flag) for r in found] == [
        (2.5, 0.0, False), (5.5, 0.0, True), (0.5, 0.0, False), (0.0, 5.5, True)]


def test_absorbed_and_thin_states(spark):
    said = {1: [1.0, 2.0, 3.0, None], 2: [0.5] * 4, 3: [1.0, None, None, None]}
    rows = [(e, t, s, 2.0 * t, 0.75) for e, own in said.items() for t, s in enumerate(own)]
    panel = spark.createDataFrame(rows, "entity_id long, t int, s double, x double, p_smoothed double")
    found = {r.entity_id: r for r in hmm.absorption_check(panel, panel, min_occupancy=0.5).collect()}
    assert {e: (r.absorbed, r.thin_state) for e, r in found.items()} == {1: (True, False), 2: (False, False), 3: (False, False)}
    assert (found[1].r2, found[2].r2, found[3].r2) == (pytest.approx(1), None, None)
    assert (found[1].occupancy_0, found[1].occupancy_1) == (1.0, 3.0)


def test_weekly_grid_fills_gaps(spark):
    say = spark.createDataFrame([(1, week(0), 0.5, 2)], "cik long, week_start date, say_raw double, n_docs long")
    do = spark.createDataFrame([(1, week(2), 7.0, 3)], "cik long, week_start date, raw double, n_trades long")
    found = saydo.weekly_entity_grid(say, do).orderBy("t").collect()
    assert [(r.t, r.week_start, r.say_raw, r.do_raw, r.a_s, r.a_d, r.n_docs, r.n_trades) for r in found] == [
        (0, week(0), 0.5, None, 1, 0, 2, 0), (1, week(1), None, None, 0, 0, 0, 0), (2, week(2), None, 7.0, 0, 1, 0, 3)]


def test_vocabulary_and_term_weights(spark):
    docs = spark.createDataFrame([(1, "good news"), (2, "good good"), (3, "")], "doc_id long, text_clean string")
    terms = features.vocabulary_topk(docs, 3).orderBy("rank").collect()
    assert [tuple(r) for r in terms] == [("good", 1, 3, 2), ("good good", 2, 1, 1), ("good news", 3, 1, 1)]
    common, rare = math.log(4 / 3) + 1, math.log(4 / 2) + 1
    found = {(r.doc_id, r.term): r.weight for r in features.tfidf_features(docs, 3).collect()}
    one, two = math.hypot(common, rare), math.hypot(2 * common, rare)
    assert found == pytest.approx({(1, "good"): common / one, (1, "good news"): rare / one,
                                   (2, "good"): 2 * common / two, (2, "good good"): rare / two})


def test_disagreement_of_methods(spark):
    rows = [(1, "positive", "positive", "negative"), (2, "positive", "neutral", "negative"),
            (3, "positive", "neutral", "neutral"), (4, "neutral", "neutral", "neutral")]
    wide = spark.createDataFrame(rows, "doc_id long, true_label string, lexicon_label string, dict_label string")
    found = {r.true_label: r for r in metrics.disagreement_breakdown(wide).collect()}
    row = found["positive"]
    assert (row.n, row.top_lexicon_error, row.top_dictionary_error) == (3, "neutral", "negative")
    assert (row.pair_disagree_pct, row.all_differ_pct) == pytest.approx((200 / 3, 100 / 3))
    assert tuple(found["neutral"]) == ("neutral", 1, 0.0, 0.0, None, None)


def test_split_is_exact_and_repeatable(spark):
    rows = [(i, "positive" if i < 23 else "negative") for i in range(26)] + [(99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, true_label string")
    found = {r.doc_id: r for r in headlines.stratified_split(docs, 42, 0.2).collect()}
    assert set(found) == set(range(26))
    test = [r.true_label for r in found.values() if r.split == "test"]
    assert (test.count("positive"), test.count("negative")) == (5, 1)
    again = headlines.stratified_split(docs.repartition(5), 42, 0.2).collect()
    assert {r.doc_id: r for r in again} == found
