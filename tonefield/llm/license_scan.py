"""Licence notices in texts, by an index of their rarest words with positions.

The index holds, for every notice, the words that occur in the fewest texts of the
corpus, with their places in the notice.  Each occurrence of such a word in a text votes
for the place where the notice would have to start.  Where the votes of one notice agree,
within the room that small changes need, and its mandatory phrases follow, it is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonefield.llm.texts import utf8

# Lower-cases A-Z and makes a space of every ASCII character that isn't a letter or digit.
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())
RARE_WORDS = 10
# The share of a notice's rare words, by weight, that must stand in place.
MIN_SHARE = 0.6
_FOUND = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")


class Notice(NamedTuple):
    label: str
    words: list[bytes]
    weights: dict[int, float]  # by place in the notice, of its rare words
    phrases: list[bytes]
    room: int  # words by which places may differ; none in an exact phrase


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_PLAIN).split()


def license_scan(docs: DataFrame, phrases: list[tuple[str, str]], notices: list[tuple[str, str, list[str]]],
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``phrases`` are pairs of a label and a phrase that is found only word for word.
    ``n_base`` counts the places where one starts, the first and last of which (in words
    from 0) are given.  ``notices`` are a label, a longer text and its mandatory phrases;
    they are found with changed, added or missing words too.  ``base_labels`` are those of
    the phrases, ``labels`` those of both, sorted and joined by commas.  ``score`` is the
    largest share of a found notice's rare words that stand in place, 1 for a phrase, and
    0 where nothing is found.

    Null and empty texts have no words and no labels.  Repeated rows and rows without an
    id are scanned like others.  Other columns are ignored.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), utf8(docs[text_col]).alias("text"))
    split = ([(label, words_of(phrase.encode()), None) for label, phrase in phrases]
             + [(label, words_of(text.encode()), must) for label, text, must in notices])
    rarity = _rarity(texts, {word for _, words, _ in split for word in words})
    index = _index([_notice(label, words, must, rarity) for label, words, must in split])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_scanned(words_of(text.as_py()), index) for text in batch["text"]]
            columns = zip(*rows) if rows else [[]] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns, types)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return texts.mapInArrow(scan, _FOUND)


def _rarity(texts: DataFrame, vocabulary: set[bytes]) -> dict[bytes, float]:
    """Inverse document frequency of each licence word over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = dict.fromkeys(vocabulary, 0), 0
        for batch in batches:
            total += batch.num_rows
            for text in batch["text"]:
                for word in vocabulary.intersection(words_of(text.as_py())):
                    counts[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array([b"", *counts]), pa.array([total, *counts.values()], pa.int64())], ["word", "n"])

    found = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {bytes(row.word): row.n for row in found.collect()}  # one row for each licence word
    total = counts.get(b"", 0)
    return {word: math.log((1 + total) / (1 + counts.get(word, 0))) + 1 for word in vocabulary}


def _notice(label: str, words: list[bytes], phrases: list[str] | None, rarity: dict[bytes, float]) -> Notice:
    rarest = sorted(set(words), key=lambda word: (-rarity[word], word))
    if phrases is None:
        return Notice(label, words, {words.index(rarest[0]): 1.0}, [b" ".join(words)], 0)
    rare = set(rarest[:RARE_WORDS])
    weights = {place: rarity[word] for place, word in enumerate(words) if word in rare}
    return Notice(label, words, weights, [b" ".join(words_of(phrase.encode())) for phrase in phrases], 2 + len(words) // 8)


def _index(notices: list[Notice]) -> dict[bytes, list[tuple[Notice, int]]]:
    """Each rare word's notices and places."""
    index: dict[bytes, list[tuple[Notice, int]]] = {}
    for notice in notices:
        for place in notice.weights:
            index.setdefault(notice.words[place], []).append((notice, place))
    return index


def _scanned(words: list[bytes], index: dict[bytes, list[tuple[Notice, int]]]) -> tuple:
    votes: dict[int, tuple[Notice, list[tuple[int, int]]]] = {}
    for i, word in enumerate(words):
        if word in index:
            for notice, place in index[word]:
                votes.setdefault(id(notice), (notice, []))[1].append((i - place, place))
    starts, base, labels, score = [], set(), set(), 0.0
    for notice, places in votes.values():
        if notice.room:
            share = _best_share(words, notice, sorted(places))
            if share:
                labels.add(notice.label)
                score = max(score, share)
        else:
            found = [start for start, _ in places if start >= 0 and words[start:start + len(notice.words)] == notice.words]
            starts += found
            if found:
                base.add(notice.label)
                score = 1.0
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), score)


def _best_share(words: list[bytes], notice: Notice, votes: list[tuple[int, int]]) -> float:
    """The largest share of the notice's rare words whose votes for a start agree, at
    starts with all mandatory phrases; 0 without any."""
    best, total, first, weight = 0.0, sum(notice.weights.values()), 0, 0.0
    present = dict.fromkeys(notice.weights, 0)
    for start, place in votes:
        weight += 0 if present[place] else notice.weights[place]
        present[place] += 1
        while votes[first][0] < start - notice.room:
            left = votes[first][1]
            present[left] -= 1
            weight -= 0 if present[left] else notice.weights[left]
            first += 1
        share = min(weight / total, 1.0)
        if share >= MIN_SHARE and share > best:
            near = words[max(votes[first][0] - notice.room, 0):start + len(notice.words) + notice.room]
            line = b" %b " % b" ".join(near)
            if all(b" %b " % phrase in line for phrase in notice.phrases):
                best = share
    return best
