"""Text feature, classifier and distribution jobs over a folder of raw tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.functions.scalar import utc_date, week_start
from tonefield.functions.text import tokens
from tonefield.operators import classifier as clf
from tonefield.operators import distributions as dist
from tonefield.operators import features as feat
from tonefield.operators.headlines import stratified_split
from tonefield.plans import inputs
from tonefield.session import work_dir
from tonefield.sources.tables import path_exists, read_raw

METHOD_SCORES = {"lexicon": "lexicon_score", "dictionary": "dict_score"}


def vocabulary_topk(spark: SparkSession, root: str, k: int = 10_000) -> DataFrame:
    return feat.vocabulary_topk(inputs.headlines(spark, root), k)


def tfidf_features(spark: SparkSession, root: str, k: int = 10_000) -> DataFrame:
    return feat.tfidf_features(inputs.headlines(spark, root), k)


def keyword_spectrogram(spark: SparkSession, root: str) -> DataFrame:
    return feat.keyword_spectrogram(inputs.headlines(spark, root))


def score_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return dist.score_quartiles(dist.method_scores(inputs.scored_headlines(spark, root), METHOD_SCORES))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return dist.score_histogram(dist.method_scores(inputs.scored_headlines(spark, root), METHOD_SCORES))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return dist.approx_deciles(inputs.scored_headlines(spark, root))


def approx_weekly_distinct(spark: SparkSession, root: str) -> DataFrame:
    docs = inputs.headlines(spark, root).where(F.col("published_at").isNotNull())
    weekly = docs.select("ticker", week_start(utc_date(F.col("published_at"))).alias("week_start"),
                         tokens(F.col("text_clean")).alias("tokens"))
    return dist.approx_weekly_distinct(weekly)


def default_model_dir(spark: SparkSession, root: str) -> str:
    """Where the classifier of a table folder is stored (below the shared work folder).

    The name follows from the labelled headlines, so changed ones get a model of their own."""
    row = F.shiftrightunsigned(F.xxhash64("doc_id", "sentence", "label"), 32)
    state = read_raw(spark, root, "headlines").agg(F.count(F.lit(1)), F.sum(row)).first()
    tag = hashlib.md5(f"{os.path.abspath(root)} {tuple(state)}".encode()).hexdigest()[:12]
    return os.path.join(work_dir(spark), "models", f"text_classifier_{tag}")


def _train_docs(spark: SparkSession, root: str) -> DataFrame:
    kept = inputs.headlines(spark, root)
    split = stratified_split(kept).where(F.col("split") == "train").select("doc_id")
    return kept.join(split, "doc_id", "left_semi").select("doc_id", "text_clean", "true_label")


def train_text_classifier(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit the TF-IDF logistic regression on the train split, save it, and
    report per-class training recall."""
    model_dir = model_dir or default_model_dir(spark, root)
    docs = _train_docs(spark, root)
    model = clf.train(docs, model_dir)
    return clf.train_recall(model, docs)


def ensure_model(spark: SparkSession, root: str, model_dir: str | None = None) -> str:
    """The folder of a stored classifier.

    A folder that is given must hold one, else this raises ``FileNotFoundError``.  Without a
    folder, the classifier of the present headlines is reused, or trained and stored."""
    own_dir = model_dir or default_model_dir(spark, root)
    if not path_exists(spark, os.path.join(own_dir, "metadata")):
        if model_dir:
            raise FileNotFoundError(f"no classifier is stored in {model_dir}; train one first")
        clf.train(_train_docs(spark, root), own_dir)
    return own_dir


def classifier_scores(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Score every kept headline with the stored classifier; one in ``model_dir`` is never trained here."""
    scorer = clf.ClassifierScorer(spark, ensure_model(spark, root, model_dir))
    docs = inputs.headlines(spark, root).select("doc_id", "text_clean")
    return scorer.transform(docs).select("doc_id", "logreg_score", "logreg_label")


def model_inference_scores(spark: SparkSession, root: str, model_dir: str | None = None,
                           batch_size: int = 16) -> DataFrame:
    """Score every kept headline in batches with an external model: here the
    stored classifier exported as a numpy model, run in Python workers."""
    from pyspark.ml import PipelineModel

    from tonefield.functions.scalar import LABELS
    from tonefield.operators.model_scoring import LinearTextModel, model_scores

    exported = LinearTextModel.from_pipeline(PipelineModel.load(ensure_model(spark, root, model_dir)), list(LABELS))

    def factory() -> LinearTextModel:
        return exported

    return model_scores(inputs.headlines(spark, root), factory, batch_size=batch_size)
