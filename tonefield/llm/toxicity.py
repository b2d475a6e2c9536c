"""Toxicity by comparing compression with a toxic and an ordinary dictionary.

Two zstandard dictionaries share a base of common words.  One then continues with
words characteristic of toxic texts, the other with words characteristic of
ordinary ones.  Each word of a text is a window: the more bytes it saves with the
toxic dictionary, the more toxic it looks, and spellings related to a known word
save bytes as well.  The numbers of windows beyond several thresholds, calibrated on
the labelled texts, give the score of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonefield.llm.running_totals import seeded_place
from tonefield.llm.scratch import Scratch
from tonefield.llm.texts import utf8

# Training samples about so many different labelled texts of each class by a hash of the
# text; up to this number it uses all of them.
SAMPLE_TEXTS = 8000
BASE_BYTES, OWN_BYTES = 4096, 2048
# A characteristic word follows at least MIN_CONTEXTS different words in its class,
# and this many times more than in the other class.  Copies of one text add no
# context, so a text that occurs often doesn't make its words characteristic.
MIN_CONTEXTS, TOXIC_FACTOR, ORDINARY_FACTOR = 3, 8, 3
# Both dictionaries end with this text and every window stands between two copies of
# it: zstandard's fixed costs are then equal, and it searches the whole word.
FRAME = b"\n0123456789ABCDEFGHIJ\n"
SAVED_BYTES = (3, 4, 5, 6)
REMEMBERED_WORDS = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of the dictionaries, and weights of the calibrated window counts."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] | None


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row.

    ``score`` is the probability of a toxic label, from the whole text alone;
    ``predicted`` is 1 from 0.5 on.  Null, empty and blank texts have no windows and
    get the model's score for that.  Repeated rows each get their score, and other
    columns are ignored.
    """
    return _counted(docs.select(docs[id_col].cast("long").alias("doc_id"), utf8(docs[text_col]).alias("text")),
                    model, "doc_id").mapInArrow(_weigher(model), "doc_id long, score double, predicted int")


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """``text, toxic``: about ``SAMPLE_TEXTS`` different texts of each class, by the labels of their ids.

    Only ids and checksums of texts meet the labels; texts are read for the chosen ids alone.
    Rows without an id, and labels other than 0 and 1, are ignored."""
    scratch = Scratch(docs.sparkSession, "toxicity-sample")
    ids = docs.select(F.col(id_col).alias("id"), F.xxhash64(utf8(docs[text_col])).alias("text"))
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    different = scratch.store(ids.join(marked, "id").groupBy("text", "toxic").agg(F.min("id").alias("id")), "different")
    chosen = different.where(seeded_place(23, "text") < _share(different)).select("id", "toxic")
    texts = docs.select(F.col(id_col).alias("id"), utf8(docs[text_col]).alias("text"))
    return scratch.store(texts.join(F.broadcast(chosen), "id").select("text", "toxic"), "texts")


def _share(texts: DataFrame) -> Column:
    """The share of different texts of a row's class that makes up the sample."""
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    return F.when(F.col("toxic") == 1, SAMPLE_TEXTS / max(sizes.get(1, 0), 1)).otherwise(SAMPLE_TEXTS / max(sizes.get(0, 0), 1))


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit dictionaries and calibration to labelled texts (label 1: toxic, 0: ordinary).

    Uses about ``SAMPLE_TEXTS`` texts of each class at most, and repeated ones once.  Rows
    with another or no label are ignored.  Without texts of both classes every score is 0.
    """
    scratch = Scratch(labelled.sparkSession, "toxicity")
    rows = labelled.select(utf8(labelled[text_col]).alias("text"), labelled[label_col].cast("int").alias("toxic"))
    rows = rows.where("toxic in (0, 1)")
    texts = rows.select("toxic", F.xxhash64("text").alias("text")).distinct()
    sample = scratch.store(rows.where(seeded_place(17, "text") < _share(texts)).distinct(), "sample")
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(FRAME, FRAME, None)
    ratio = sizes[0] / sizes[1]
    contexts = scratch.store(
        sample.mapInArrow(_word_contexts, "word binary, before long, toxic int").distinct()
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")), "contexts")
    of_toxic = ((F.col("toxic") >= MIN_CONTEXTS)
                & (F.col("toxic") * ratio >= TOXIC_FACTOR * (F.col("ordinary") + 1)))
    common = _most_used(contexts.where((F.col("ordinary") > 0) & ~of_toxic), "ordinary", BASE_BYTES)
    toxic = _most_used(contexts.where(of_toxic), "toxic", OWN_BYTES)
    ordinary = _most_used(contexts.where((F.col("ordinary") >= MIN_CONTEXTS)
                                         & (F.col("ordinary") >= ORDINARY_FACTOR * ratio * (F.col("toxic") + 1))),
                          "ordinary", OWN_BYTES)
    model = ToxicityModel(common + toxic + b" " + FRAME, common + ordinary + b" " + FRAME, None)
    counted = _counted(sample.withColumnRenamed("toxic", "doc_id"), model, "doc_id").collect()
    label = np.array([row["doc_id"] for row in counted], float)
    features = _features(np.array([row["words"] for row in counted]), np.array([row["beyond"] for row in counted]))
    return ToxicityModel(model.toxic, model.ordinary, tuple(_logistic(features, label)))


def _word_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = text.as_py().lower().split()
            pairs = list(set(zip([b"", *words], words)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for _, w in pairs], pa.binary()),
                 pa.array([xxhash.xxh3_64_intdigest(b) >> 1 for b, _ in pairs], pa.int64()),
                 pa.array([toxic] * len(pairs), pa.int32())], ["word", "before", "toxic"])


def _most_used(contexts: DataFrame, by: str, size: int) -> bytes:
    """The words with most contexts up to ``size`` bytes, the foremost last."""
    words, room = [], size
    for row in contexts.orderBy(F.desc(by), "word").limit(size).select("word").collect():
        room -= len(row["word"]) + 1
        if room < 0:
            break
        words.append(bytes(row["word"]))
    return b"".join(b" " + word for word in reversed(words))


class _SavedBytes(dict):
    """How many bytes the toxic dictionary saves on a word, against the ordinary one."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        settings = zstandard.ZstdCompressionParameters(
            window_log=14, hash_log=12, chain_log=13, search_log=4, min_match=4, target_length=32,
            strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_checksum=False, write_dict_id=False)
        self.compress = []
        for content in (model.ordinary, model.toxic):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compress.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        window = b"%b %b %b" % (FRAME, word, FRAME)
        ordinary, toxic = self.compress
        value = self[word] = len(ordinary(window)) - len(toxic(window))
        return value


def _counted(rows: DataFrame, model: ToxicityModel, key: str) -> DataFrame:
    """``key``, the number of words, and how many save each of SAVED_BYTES or more."""
    kind = rows.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saved = _SavedBytes(model)
        for batch in batches:
            words, beyond = [], []
            for text in batch["text"]:
                found = text.as_py().lower().split()
                value = np.fromiter(map(saved.__getitem__, found), np.int32, len(found))
                words.append(len(found))
                beyond.append([int((value >= least).sum()) for least in SAVED_BYTES])
            yield pa.RecordBatch.from_arrays(
                [batch[key], pa.array(words, pa.int64()), pa.array(beyond, pa.list_(pa.int64()))], [key, "words", "beyond"])

    return rows.select(key, "text").mapInArrow(count, f"{key} {kind}, words long, beyond array<long>")


def _features(words: np.ndarray, beyond: np.ndarray) -> np.ndarray:
    """Counts and shares of windows beyond each threshold, and the text's length."""
    beyond = beyond.reshape(-1, len(SAVED_BYTES))
    share = 100 * beyond / (words + 20.0)[:, None]
    return np.column_stack([np.ones(len(words)), np.log1p(words), np.log1p(beyond), np.minimum(share, 10)])


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(weights))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step * min(1.0, 5.0 / np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _weigher(model: ToxicityModel):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model.weights is None:
                score = np.zeros(batch.num_rows)
            else:
                beyond = batch["beyond"].flatten().to_numpy()
                x = _features(batch["words"].to_numpy(), beyond)
                score = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])
    return weigh
