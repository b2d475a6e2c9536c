"""Batched scoring with an external text model in Python workers.

``model_scores`` runs a user model over Arrow batches with ``mapInPandas``:
the model is built once per Python worker from ``model_factory``, its class
order is checked by name, texts are passed in slices of ``batch_size``, and
the three logits become P(positive) - P(negative) by a max-shifted softmax,
clamped to [-1, 1] and labelled by thresholds.  Any object with an
``id2label`` mapping and ``__call__(list[str]) -> array (n, 3)`` works.

``LinearTextModel`` is such a model: the stored TF-IDF logistic regression
exported as arrays, so the learned classifier can run as an external model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tonefield.functions.text import TOKEN_PATTERN

REQUIRED_CLASSES = ("positive", "neutral", "negative")
_MODELS: dict[int, object] = {}


class ClassOrderError(ValueError):
    """Raised when a model's labels do not name the three sentiment classes."""


def class_indices(id2label: dict[int, str]) -> tuple[int, int]:
    names = {str(v).lower(): int(k) for k, v in id2label.items()}
    if set(names) != set(REQUIRED_CLASSES):
        raise ClassOrderError(f"model classes {sorted(names)} are not {sorted(REQUIRED_CLASSES)}")
    return names["positive"], names["negative"]


def softmax(logits: np.ndarray) -> np.ndarray:
    z = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _label(score: np.ndarray, positive: float, negative: float) -> np.ndarray:
    return np.where(score > positive, "positive", np.where(score < negative, "negative", "neutral"))


def model_scores(docs: DataFrame, model_factory: Callable[[], object], batch_size: int = 16,
                 prefix: str = "model", text_col: str = "text_clean",
                 positive: float = 0.1, negative: float = -0.1) -> DataFrame:
    """Add ``<prefix>_score`` and ``<prefix>_label`` computed by an external model."""
    key = id(model_factory)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _MODELS.get(key)
        if model is None:
            model = model_factory()
            _MODELS[key] = model
        pos, neg = class_indices(model.id2label)
        for pdf in batches:
            texts = pdf[text_col].fillna("").tolist()
            scores = np.empty(len(texts))
            for lo in range(0, len(texts), batch_size):
                probs = softmax(np.asarray(model(texts[lo:lo + batch_size]), dtype=float))
                scores[lo:lo + batch_size] = probs[:, pos] - probs[:, neg]
            scores = np.clip(scores, -1.0, 1.0)
            out = pdf[["doc_id"]].copy()
            out[f"{prefix}_score"] = scores
            out[f"{prefix}_label"] = _label(scores, positive, negative)
            yield out

    schema = f"doc_id long, {prefix}_score double, {prefix}_label string"
    return docs.select("doc_id", text_col).mapInPandas(run, schema)


class LinearTextModel:
    """Smoothed TF-IDF features and a multinomial linear layer, in numpy."""

    def __init__(self, vocab: list[str], scale: np.ndarray, coef: np.ndarray, intercept: np.ndarray,
                 labels: list[str]):
        self.index = {t: i for i, t in enumerate(vocab)}
        self.scale = np.asarray(scale, dtype=float)
        self.coef = np.asarray(coef, dtype=float)
        self.intercept = np.asarray(intercept, dtype=float)
        self.id2label = dict(enumerate(labels))

    @staticmethod
    def from_pipeline(model: PipelineModel, labels: list[str]) -> "LinearTextModel":
        stages = {type(s).__name__: s for s in model.stages}
        vocab = list(stages["CountVectorizerModel"].vocabulary)
        scale = np.array(stages["ElementwiseProduct"].getScalingVec().toArray())
        lr = stages["LogisticRegressionModel"]
        return LinearTextModel(vocab, scale, lr.coefficientMatrix.toArray(), lr.interceptVector.toArray(), labels)

    def _features(self, text: str) -> np.ndarray:
        import regex
        toks = regex.findall(TOKEN_PATTERN, text)
        terms = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
        v = np.zeros(len(self.scale))
        for t in terms:
            i = self.index.get(t)
            if i is not None:
                v[i] += 1.0
        v *= self.scale
        n = np.linalg.norm(v)
        return v / n if n > 0 else v

    def __call__(self, texts: list[str]) -> np.ndarray:
        x = np.vstack([self._features(t) for t in texts]) if texts else np.zeros((0, len(self.scale)))
        return x @ self.coef.T + self.intercept
