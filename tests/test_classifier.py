"""The stored text classifier: what it learns, when it is refused, and when it is trained anew."""

from __future__ import annotations

import pytest

from tonefield.operators.headlines import stratified_split
from tonefield.plans import inputs, text_jobs
from tonefield.sources.tables import read_raw


def macro_f1(true, predicted):
    classes = sorted(set(true))
    scores = []
    for c in classes:
        hits = ((true == c) & (predicted == c)).sum()
        scores.append(2 * hits / max((true == c).sum() + (predicted == c).sum(), 1))
    return sum(scores) / len(classes)


def test_stored_classifier_scores_and_beats_a_constant_label(spark, sf001, tmp_path):
    folder = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError, match="train one first"):
        text_jobs.classifier_scores(spark, sf001, folder)
    trained = text_jobs.train_text_classifier(spark, sf001, folder).toPandas()
    assert len(trained) == 3 and (trained.train_recall >= 0.5).all()
    scores = text_jobs.classifier_scores(spark, sf001, folder).toPandas()
    assert len(scores) == inputs.headlines(spark, sf001).count() and scores.logreg_score.between(-1, 1).all()
    label = scores.logreg_score.map(lambda s: "positive" if s > 0.1 else "negative" if s < -0.1 else "neutral")
    assert (scores.logreg_label == label).all()
    kept = inputs.headlines(spark, sf001)
    test = stratified_split(kept).where("split = 'test'").select("doc_id").join(kept, "doc_id").select("doc_id", "true_label").toPandas()
    found = test.merge(scores, on="doc_id")
    constant = max(macro_f1(found.true_label, found.true_label.map(lambda _, c=c: c)) for c in set(found.true_label))
    assert macro_f1(found.true_label, found.logreg_label) > constant


def test_changed_headlines_get_a_model_of_their_own(spark, tiny, tmp_path):
    names = []
    for rows in (50, 50, 49):
        root = tmp_path / "tables"
        table = read_raw(spark, tiny, "headlines").orderBy("doc_id").limit(rows)
        table.write.mode("overwrite").parquet(str(root / "headlines.parquet"))
        names.append(text_jobs.default_model_dir(spark, str(root)))
    assert names[0] == names[1] != names[2]
