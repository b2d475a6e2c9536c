"""TF-IDF + multinomial logistic regression scorer (Spark ML).

The vocabulary (top k unigrams and bigrams by corpus count, ties by term)
and the smoothed idf are computed relationally on the training documents
and frozen into a ``CountVectorizerModel`` and an ``ElementwiseProduct``;
rows are then L2-normalised and fed to ``LogisticRegression`` with balanced
class weights.  The whole chain is one ``PipelineModel`` that is saved and
loaded as a unit, so scoring never refits anything.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, NGram, Normalizer,
                                RegexTokenizer, SQLTransformer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tonefield.functions.scalar import LABELS, clamp, is_clamped, score_label
from tonefield.functions.text import TOKEN_PATTERN
from tonefield.session import cut_lineage
from tonefield.operators.features import doc_terms, term_stats, top_terms
from tonefield.sources.tables import path_exists


class ModelMissingError(FileNotFoundError):
    """Raised when scoring is asked for but no fitted model is stored."""


def _feature_stages(vocab: list[str], scale: list[float]) -> list:
    return [
        RegexTokenizer(inputCol="text_clean", outputCol="_uni", pattern=TOKEN_PATTERN, gaps=False,
                       toLowercase=False, minTokenLength=1),
        NGram(n=2, inputCol="_uni", outputCol="_bi"),
        SQLTransformer(statement="SELECT *, concat(_uni, _bi) AS _terms FROM __THIS__"),
        CountVectorizerModel.from_vocabulary(vocab, inputCol="_terms", outputCol="_tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol="_tf", outputCol="_tfidf"),
        Normalizer(p=2.0, inputCol="_tfidf", outputCol="features"),
    ]


def train(train_docs: DataFrame, model_dir: str, vocab_size: int = 10_000, max_iter: int = 1000,
          c: float = 1.0) -> PipelineModel:
    """Fit and save the classifier on ``(doc_id, text_clean, true_label)`` rows."""
    # Vocabulary, document count, class weights and the fit all read the
    # training rows; materialise them once.
    train_docs = cut_lineage(train_docs.select("doc_id", "text_clean", "true_label"))
    dt = doc_terms(train_docs)
    vocab_rows = top_terms(term_stats(dt), vocab_size).orderBy("rank").collect()
    n_docs = train_docs.count()
    vocab = [r.term for r in vocab_rows]
    scale = [math.log((1.0 + n_docs) / (1.0 + r.doc_count)) + 1.0 for r in vocab_rows]
    features = PipelineModel(stages=_feature_stages(vocab, scale))
    counts = {r.true_label: r["count"] for r in train_docs.groupBy("true_label").count().collect()}
    n_classes = len(LABELS)
    weights = F.create_map(*[x for lab, n in counts.items() for x in (F.lit(lab), F.lit(n_docs / (n_classes * n)))])
    label_index = F.create_map(*[x for i, lab in enumerate(LABELS) for x in (F.lit(lab), F.lit(float(i)))])
    data = (features.transform(train_docs)
            .withColumn("label", F.try_element_at(label_index, F.col("true_label")))
            .withColumn("w", F.try_element_at(weights, F.col("true_label"))))
    total_w = n_docs
    lr = LogisticRegression(family="multinomial", featuresCol="features", labelCol="label", weightCol="w",
                            regParam=1.0 / (c * total_w), elasticNetParam=0.0, standardization=False,
                            maxIter=max_iter, tol=1e-6)
    lr_model = lr.fit(data)
    model = PipelineModel(stages=[*features.stages, lr_model])
    model.write().overwrite().save(model_dir)
    return model


def train_recall(model: PipelineModel, train_docs: DataFrame) -> DataFrame:
    """Per class: training documents and the share whose most probable class is theirs."""
    label_of = F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("prediction").cast("int") + 1)
    scored = model.transform(train_docs).withColumn("pred_label", label_of)
    return scored.groupBy(F.col("true_label").alias("class")).agg(
        F.count(F.lit(1)).alias("n_train"),
        F.avg((F.col("pred_label") == F.col("true_label")).cast("double")).alias("train_recall"))


class ClassifierScorer:
    """Scores clean documents with a stored model: P(positive) - P(negative),
    clamped to [-1, 1] and labelled by thresholds.  Loads the model once."""
    method = "logreg"
    prefix = "logreg"

    def __init__(self, spark: SparkSession, model_dir: str, enabled: bool = True):
        if not path_exists(spark, model_dir) and not path_exists(spark, model_dir + "/metadata"):
            raise ModelMissingError(f"no trained classifier at {model_dir}")
        self.model = PipelineModel.load(model_dir)
        self.enabled = enabled
        self.clamped = None

    def transform(self, docs: DataFrame) -> DataFrame:
        probs = vector_to_array(F.col("probability"))
        pos, neg = LABELS.index("positive"), LABELS.index("negative")
        raw = F.get(probs, pos) - F.get(probs, neg)
        cols = docs.columns
        out = self.model.transform(docs).withColumn("_raw", raw)
        self.clamped = Observation("clamped_scores")
        out = out.observe(self.clamped, F.count_if(is_clamped(F.col("_raw"))).alias("clamped"))
        out = out.withColumn("logreg_score", clamp(F.col("_raw")))
        return out.select(*cols, "logreg_score", score_label(F.col("logreg_score")).alias("logreg_label"))
