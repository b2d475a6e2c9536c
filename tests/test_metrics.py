"""Evaluation metrics: published confusion matrices, kappa edge cases."""

from __future__ import annotations

import pytest

from tonefield.operators import metrics

# Published confusion matrices: rows true positive/neutral/negative, columns predicted in the same order.
PUBLISHED = {
    "lexicon": [[183, 68, 22], [243, 297, 36], [45, 37, 39]],
    "logreg": [[221, 30, 22], [293, 242, 41], [12, 20, 89]],
    "transformer": [[263, 5, 5], [197, 335, 44], [1, 1, 119]],
}
# Published accuracy and macro / positive / neutral / negative F1 of those matrices.
EXPECTED = {
    "lexicon": (0.535, 0.486, 0.492, 0.607, 0.358),
    "logreg": (0.569, 0.588, 0.553, 0.558, 0.652),
    "transformer": (0.739, 0.757, 0.717, 0.731, 0.824),
}
ORDER = ["positive", "neutral", "negative"]


def test_published_matrices_reproduce_published_scores(spark):
    rows = [(m, ORDER[i], ORDER[j], mat[i][j]) for m, mat in PUBLISHED.items() for i in range(3) for j in range(3)]
    cm = spark.createDataFrame(rows, "method string, true_label string, pred_label string, n long")
    summary = {r.method: r for r in metrics.metrics_summary(metrics.classification_report(cm)).collect()}
    for m, (acc, f1m, f1p, f1u, f1n) in EXPECTED.items():
        r = summary[m]
        assert round(r.accuracy, 3) == acc
        assert round(r.f1_macro, 3) == f1m
        assert (round(r.f1_positive, 3), round(r.f1_neutral, 3), round(r.f1_negative, 3)) == (f1p, f1u, f1n)


def test_never_predicted_class_has_zero_precision(spark):
    labels = [(1, "x", "positive", "positive"), (2, "x", "negative", "positive"), (3, "x", "neutral", "neutral")]
    long = spark.createDataFrame(labels, "doc_id long, method string, true_label string, pred_label string")
    rep = {r["class"]: r for r in metrics.classification_report(metrics.confusion_matrix(long, ["x"])).collect()}
    assert rep["negative"].precision == 0.0 and rep["negative"].f1 == 0.0
    assert rep["accuracy"].f1 == pytest.approx(2 / 3)


def test_kappa_identical_and_constant(spark):
    rows = [(i, "positive" if i % 2 else "neutral", "positive" if i % 2 else "neutral", "neutral") for i in range(10)]
    wide = spark.createDataFrame(rows, "doc_id long, a string, b string, c string")
    out = {(r.method_a, r.method_b): r for r in metrics.method_agreement(wide, {"a": "a", "b": "b", "c": "c"}).collect()}
    assert out[("a", "b")].kappa == pytest.approx(1.0) and out[("a", "b")].agreement_pct == 100.0
    assert out[("c", "c")].kappa == 1.0
    assert out[("a", "c")].kappa == pytest.approx(0.0)
    assert out[("a", "c")].agreement_pct == out[("c", "a")].agreement_pct
