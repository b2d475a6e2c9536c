"""Scorer protocol, the scored master table and its long form.

A scorer adds ``<prefix>_score`` (in [-1, 1]) and ``<prefix>_label``
columns to a DataFrame of clean documents; it is usable with
``DataFrame.transform``.  The master table is wide (one score/label pair per
method); the long form ``(doc_id, method, score, label)`` is the fact table
for evaluation and distributions.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonefield.functions.text import tokens
from tonefield.operators.lexicon import score_with_dictionary, score_with_lexicon


class Scorer(Protocol):
    """A named scoring method; ``transform`` adds its score and label columns."""
    method: str
    prefix: str
    enabled: bool

    def transform(self, docs: DataFrame) -> DataFrame: ...


class LexiconScorer:
    """Lexicon-and-rules sentiment onto [-1, 1] (``lexicon_score``, ``lexicon_label``)."""
    method = "lexicon"
    prefix = "lexicon"

    def __init__(self, prepared_lexicon: DataFrame, enabled: bool = True):
        self.lexicon = prepared_lexicon
        self.enabled = enabled

    def transform(self, docs: DataFrame) -> DataFrame:
        return score_with_lexicon(docs, self.lexicon)


class DictionaryScorer:
    """Balance of positive and negative category words (``dict_score``, ``dict_label``)."""
    method = "dictionary"
    prefix = "dict"

    def __init__(self, prepared_lexicon: DataFrame, enabled: bool = True):
        self.lexicon = prepared_lexicon
        self.enabled = enabled

    def transform(self, docs: DataFrame) -> DataFrame:
        return score_with_dictionary(docs, self.lexicon)


def default_scorers(prepared_lexicon: DataFrame) -> list[Scorer]:
    return [LexiconScorer(prepared_lexicon), DictionaryScorer(prepared_lexicon)]


def with_tokens(docs: DataFrame, text_col: str = "text_clean") -> DataFrame:
    return docs.withColumn("tokens", tokens(F.col(text_col)))


def score_documents(docs: DataFrame, scorers: list[Scorer], text_col: str = "text_clean") -> DataFrame:
    """Apply every enabled scorer; fails on a missing text column."""
    if text_col not in docs.columns:
        raise ValueError(f"missing text column {text_col!r}")
    out = with_tokens(docs, text_col)
    for scorer in scorers:
        if scorer.enabled:
            out = out.transform(scorer.transform)
    return out.drop("tokens")


MASTER_COLUMNS = ["doc_id", "text_clean", "true_label"]


def scored_master(kept: DataFrame, scorers: list[Scorer]) -> DataFrame:
    """Clean headlines with one score/label pair per enabled method."""
    cols = list(MASTER_COLUMNS)
    for s in scorers:
        if s.enabled:
            cols += [f"{s.prefix}_score", f"{s.prefix}_label"]
    return score_documents(kept.select(*MASTER_COLUMNS), scorers).select(*cols)


def long_form(master: DataFrame, scorers: list[Scorer], extra: list[str] | None = None) -> DataFrame:
    """Unpivot the wide master into ``(doc_id, [extra,] method, score, label)``."""
    keep = ["doc_id", *(extra or [])]
    items = [F.struct(F.lit(s.method).alias("method"),
                      F.col(f"{s.prefix}_score").alias("score"),
                      F.col(f"{s.prefix}_label").alias("label"))
             for s in scorers if s.enabled]
    return master.select(*keep, F.explode(F.array(*items)).alias("_m")).select(*keep, "_m.*")
