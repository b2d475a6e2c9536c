"""Lexicon-and-rules and dictionary scoring on hand-worked sentences."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.compare import plan_of
from tonefield.operators.lexicon import prepare_lexicon, score_with_dictionary, score_with_lexicon
from tonefield.operators.scoring import with_tokens

LEXICON = [
    ("gain", "valence", 2.0, None), ("Gain", "valence", 1.0, None), ("loss ", "valence", -2.0, None),
    ("very", "booster", 0.293, None), ("not", "negation", None, None),
    ("beat", "category", None, "positive"), ("miss", "category", None, "negative"),
]


def _expected(x: float) -> float:
    v = x / math.sqrt(x * x + 15)
    return math.floor(abs(v) * 10000 + 0.5) / 10000 * (1 if v >= 0 else -1)


def _scores(spark, texts, max_terms=50_000):
    lex = prepare_lexicon(spark.createDataFrame(LEXICON, "term string, kind string, value double, category string"))
    docs = with_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text_clean string"))
    out = score_with_dictionary(score_with_lexicon(docs, lex, max_terms=max_terms), lex, max_terms=max_terms)
    return {r.doc_id: r for r in out.collect()}


def test_rules(spark):
    texts = ["a gain here", "very gain", "not a big gain", "xx not yy zz ww gain", "loss", "nothing here",
             "very very loss", "beat beat miss", "gain"]
    s = _scores(spark, texts)
    avg_gain = 1.5  # 'gain' and 'Gain' average after lower-casing
    assert s[0].lexicon_score == _expected(avg_gain)
    assert s[1].lexicon_score == _expected(avg_gain + 0.293)
    assert s[2].lexicon_score == _expected(avg_gain * -0.74)
    assert s[3].lexicon_score == _expected(avg_gain)  # negation four tokens back does not count
    assert s[4].lexicon_score == _expected(-2.0)
    assert s[5].lexicon_score == 0.0 and s[5].lexicon_label == "neutral"
    assert s[6].lexicon_score == _expected(-2.0 - 0.293)
    assert s[7].dict_score == (2 - 1) / 3 and s[7].dict_label == "positive"
    assert s[5].dict_score is None and s[5].dict_label == "neutral"


def test_join_strategy_equals_map_strategy(spark, tiny):
    from tonefield.plans import inputs
    lex = inputs.lexicon(spark, tiny)
    docs = with_tokens(inputs.headlines(spark, tiny).select("doc_id", "text_clean"))
    a = score_with_lexicon(docs, lex).select("doc_id", F.col("lexicon_score").alias("a"))
    b = score_with_lexicon(docs, lex, max_terms=0).select("doc_id", F.col("lexicon_score").alias("b"))
    c = score_with_dictionary(docs, lex).select("doc_id", F.col("dict_score").alias("c"))
    d = score_with_dictionary(docs, lex, max_terms=0).select("doc_id", F.col("dict_score").alias("d"))
    j = a.join(b, "doc_id").join(c, "doc_id").join(d, "doc_id")
    assert j.count() == docs.count()
    assert j.where(~F.col("a").eqNullSafe(F.col("b")) | ~F.col("c").eqNullSafe(F.col("d"))).count() == 0


def test_a_filter_on_the_score_takes_the_tokens_once(spark):
    lex = prepare_lexicon(spark.createDataFrame(LEXICON, "term string, kind string, value double, category string"))
    docs = with_tokens(spark.range(3).selectExpr("id AS doc_id", "concat('not a gain ', id) AS text_clean"))
    found = score_with_lexicon(docs, lex).where("lexicon_score < 0").select("doc_id", "lexicon_score")
    tested = [line for line in plan_of(found).splitlines() if "Filter" in line]
    assert len(tested) == 1 and tested[0].count("regexp_extract_all") == 1
    assert found.count() == 3
