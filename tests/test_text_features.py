"""Vocabulary and term weights on made-up headlines, and how their terms move between tasks."""

from __future__ import annotations

import math
import re

import pytest

from tests.compare import plan_of
from tonefield.operators import features


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["up up and up", "up and down", "x", None]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text_clean string")


def test_vocabulary_counts_terms_without_a_table_of_documents(docs):
    top = features.vocabulary_topk(docs, 4)
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [("up", 1, 4, 2), ("and", 2, 2, 2), ("up and", 3, 2, 2), ("and down", 4, 1, 1)]
    assert "keys=[doc_id" not in plan_of(top)


def test_weights_move_texts_and_not_their_terms(docs):
    found = features.tfidf_features(docs, 2)
    assert not re.search(r"hashpartitioning\(doc_id#\d+L, term", plan_of(found))
    weights = {(r.doc_id, r.term): r.weight for r in found.collect()}
    half = 1 / math.sqrt(2)
    assert weights == pytest.approx({(0, "up"): 3 / math.sqrt(10), (0, "and"): 1 / math.sqrt(10), (1, "up"): half, (1, "and"): half})
