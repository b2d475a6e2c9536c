"""Benchmark passages in documents, found in a latent semantic space.

The passages of a benchmark span a TF-IDF space whose main directions come from a
distributed randomised singular value decomposition.  Every window of every document is
projected onto them and compared by cosine with all passages of about its length.  A
short or common passage can drown in the words around it, so places that hold one of a
passage's telling word pairs count as near too; a copy that lacks up to a fifth of the
words always keeps such a pair.  What comes near is checked on the words themselves: by
the longest common subsequence, and for loose paraphrases by whether the passage's last
words, where the answer stands, occur too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonefield.llm.texts import utf8

DIMENSIONS, EXTRA, POWER_STEPS = 128, 16, 1
# Passages that share one space; a larger benchmark is searched in several blocks.
PASSAGES_PER_BLOCK = 2000
# A longer item is cut into passages of so many words that overlap by half, so that an
# excerpt of 58 words or more fills enough of one of them wherever it begins.
PASSAGE_WORDS = 64
STRIDE = 8
# Passages of fewer words are compared with windows of two strides, which start at every
# stride; others with windows of four, which start at every second one.
LONG_WORDS = 32
MIN_COSINE = 0.5
# Shares of a passage's words that occur in order: enough alone, or with the answer.
COPIED, PARAPHRASED, ANSWER_SHARE = 0.8, 0.6, 0.8
ANSWER_WORDS = 8
CHUNK_WORDS = 60_000
# An item of fewer different words says too little: any text may hold it.
TELLING_WORDS = 3


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, contaminated, item_ids`` for every row of ``docs``.

    ``item_ids`` lists the benchmark items found in the whole text, sorted; it is empty
    for a clean document.  Letters of all alphabets match in either case.  Null, empty and
    blank texts are clean, items of fewer than three different words are found nowhere, and
    without items all documents are clean.
    Repeated rows each get their answer; other columns are ignored.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), _lowered(docs[text_col]).alias("text"))
    items = benchmark.select(benchmark[item_col].cast("long").alias("item_id"), _lowered(benchmark[item_text_col]).alias("text"))
    passages = items.mapInArrow(_cut, "item_id long, text binary").distinct()
    blocks = max(1, -(-passages.count() // PASSAGES_PER_BLOCK))
    words = passages.select(F.explode(F.split(F.col("text").cast("string"), " ")).alias("word")).distinct()
    total, holding = _document_counts(rows, {row.word.encode() for row in words.collect()})
    spaces = [latent_space(passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), total, holding)
              for block in range(blocks)]
    found = rows.mapInArrow(_searcher(spaces), "doc_id long, item_ids array<long>")
    ids = F.array_sort(F.array_distinct("item_ids"))
    return found.select("doc_id", (F.size("item_ids") > 0).alias("contaminated"), ids.alias("item_ids"))


def _lowered(text: Column) -> Column:
    return utf8(F.lower(text.cast("string")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = [], []
        for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
            words = text.split()
            # The last passage keeps its full length by starting earlier.
            last = max(0, len(words) - PASSAGE_WORDS)
            for start in [*range(0, last, PASSAGE_WORDS // 2), last] if len(set(words)) >= TELLING_WORDS else []:
                ids.append(item)
                texts.append(b" ".join(words[start:start + PASSAGE_WORDS]))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.binary())], ["item_id", "text"])


@dataclass
class LatentSpace:
    """Weighted directions of each term, and the passages as unit vectors."""

    terms: dict[bytes, int]
    directions: np.ndarray  # a row per term, and a last one of zeros for all other words
    items: list[int]
    passages: list[list[bytes]]
    vectors: np.ndarray
    marks: np.ndarray  # telling word pairs as sorted numbers, see _pair_numbers
    marked: np.ndarray  # the passage of each mark


def latent_space(passages: DataFrame, total: int, holding: dict[bytes, int]) -> LatentSpace:
    """Fit the space to one block of passages; terms weigh by how many of ``total`` documents hold them."""
    found = passages.orderBy("item_id", "text").collect()
    items, words = [row["item_id"] for row in found], [bytes(row["text"]).split() for row in found]
    terms = {word: i for i, word in enumerate(sorted({w for passage in words for w in passage}))}
    if not terms:
        return LatentSpace({}, np.zeros((1, 1), np.float32), [], [], np.zeros((0, 1), np.float32), *np.zeros((2, 0), int))
    weight = np.log((total + 1) / (np.array([holding.get(word, 0) for word in terms], float) + 1)) + 0.1
    size = min(DIMENSIONS, len(words), len(terms))
    basis = np.random.default_rng(3).standard_normal((len(terms), min(size + EXTRA, len(terms))))
    for _ in range(POWER_STEPS):
        basis, _ = np.linalg.qr(_gram_product(passages, terms, weight, basis))
    small = basis.T @ _gram_product(passages, terms, weight, basis)
    strength, turn = np.linalg.eigh((small + small.T) / 2)
    directions = basis @ turn[:, np.argsort(-strength)[:size]]
    directions = np.vstack([weight[:, None] * directions, np.zeros(size)]).astype(np.float32)
    vectors = np.array([directions[[terms[w] for w in passage]].sum(axis=0) for passage in words])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return LatentSpace(terms, directions, items, words, vectors.astype(np.float32), *_marks(words, terms, weight))


def _marks(passages: list[list[bytes]], terms: dict[bytes, int], weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest word pairs of each passage, sorted, and the passage of each.

    A word that is lost or replaced spoils two pairs, and a missing end of n words spoils
    n.  Each passage has one mark more than what it may lack can spoil.
    """
    found = set()
    for passage, words in enumerate(passages):
        at = np.array([terms[w] for w in words])
        spoilt = len(at) - math.ceil(PARAPHRASED * len(at))
        rarest = np.argsort(-(weight[at[:-1]] + weight[at[1:]]), kind="stable")[:spoilt + 1]
        found.update((int(number), passage) for number in _pair_numbers(at, len(terms))[rarest])
    marks, marked = np.array(sorted(found)).T
    return marks, marked


def _pair_numbers(places: np.ndarray, terms: int) -> np.ndarray:
    """A number for each two neighbouring words."""
    return places[:-1].astype(np.int64) * (terms + 1) + places[1:]


def _document_counts(docs: DataFrame, words: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of documents, and of those that hold each of the benchmark's words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = Counter()
        for batch in batches:
            holding[b""] += batch.num_rows
            for text in batch["text"]:
                holding.update(words.intersection(text.as_py().split()))
        yield pa.RecordBatch.from_arrays([pa.array(holding, pa.binary()), pa.array(holding.values(), pa.int64())], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {bytes(row.word): row.n for row in found}
    return counts.pop(b"", 0), counts


def _gram_product(passages: DataFrame, terms: dict[bytes, int], weight: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'(A basis) for the TF-IDF matrix A of the passages, added up over partitions."""
    columns = [f"c{i}" for i in range(basis.shape[1])]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, touched = np.zeros_like(basis), np.zeros(len(basis), bool)
        for batch in batches:
            for text in batch["text"]:
                at = np.array([terms[w] for w in text.as_py().split()])
                projected = (weight[at, None] * basis[at]).sum(axis=0)
                np.add.at(total, at, weight[at, None] * projected)
                touched[at] = True
        at = np.flatnonzero(touched)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), *(pa.array(c) for c in total[at].T)], ["term", *columns])

    schema = "term int, " + ", ".join(f"{c} double" for c in columns)
    out = np.zeros_like(basis)
    for row in passages.mapInArrow(multiply, schema).groupBy("term").agg(*[F.sum(c) for c in columns]).collect():
        out[row[0]] = row[1:]
    return out


def _searcher(spaces: list[LatentSpace]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[int]] = [[] for _ in range(batch.num_rows)]
            chunk, size = [], 0
            for row, text in enumerate(batch["text"]):
                words = text.as_py().split()
                if words:
                    chunk.append((row, words))
                    size += len(words)
                if size >= CHUNK_WORDS or row == batch.num_rows - 1:
                    for space in spaces:
                        for at, item in _matches(space, chunk) if space.terms else ():
                            found[at].append(item)
                    chunk, size = [], 0
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["doc_id", "item_ids"])
    return search


def _matches(space: LatentSpace, chunk: list[tuple[int, list[bytes]]]) -> Iterator[tuple[int, int]]:
    """``(row, item)`` for the texts of a chunk; long texts are searched in slices of it."""
    for i in range(0, len(chunk)):
        if len(chunk[i][1]) > 2 * CHUNK_WORDS:
            row, words = chunk[i]
            step = CHUNK_WORDS
            for at in range(0, len(words), step):
                yield from _matches(space, [(row, words[at:at + step + 2 * PASSAGE_WORDS])])
    chunk = [(row, words) for row, words in chunk if len(words) <= 2 * CHUNK_WORDS]
    if not chunk:
        return
    # Every text is filled up to whole strides with the word that weighs nothing.
    lengths = np.array([len(words) for _, words in chunk])
    strides = -(-lengths // STRIDE)
    owner = np.repeat(np.arange(len(chunk)), strides)
    first = STRIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(strides) - strides, strides))
    other = len(space.directions) - 1
    places = np.full(len(owner) * STRIDE, other, np.int32)
    gaps = strides * STRIDE - lengths
    filled = np.arange(lengths.sum()) + np.repeat(np.cumsum(gaps) - gaps, lengths)
    every_word = chain.from_iterable(words for _, words in chunk)
    places[filled] = np.fromiter(map(space.terms.get, every_word, repeat(other)), np.int32, len(filled))
    sums = np.zeros((len(owner), space.directions.shape[1]), np.float32)
    for nth in places.reshape(-1, STRIDE).T:
        sums += space.directions[nth]
    checked = set()
    for at, size, passage in chain(_marked_places(space, places), _near_windows(space, sums, owner, first)):
        (row, words), start = chunk[owner[at // STRIDE]], first[at // STRIDE] + at % STRIDE
        item, own = space.items[passage], space.passages[passage]
        if (row, item) not in checked and leaked(own, words[max(0, start - len(own)):start + size + len(own)]):
            checked.add((row, item))
            yield row, item


def _marked_places(space: LatentSpace, places: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(place, words, passage)`` wherever a mark of a passage stands."""
    numbers = _pair_numbers(places, len(space.terms))
    low = np.searchsorted(space.marks, numbers)
    at = np.flatnonzero(space.marks[np.minimum(low, len(space.marks) - 1)] == numbers)
    for place, begin, end in zip(at.tolist(), low[at].tolist(), np.searchsorted(space.marks, numbers[at], "right").tolist()):
        for passage in space.marked[begin:end].tolist():
            yield place, 2, passage


def _near_windows(space: LatentSpace, sums: np.ndarray, owner: np.ndarray,
                  first: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(place, words, passage)`` of the windows whose direction is near a passage's."""
    long = np.array([len(words) >= LONG_WORDS for words in space.passages])
    short_windows = sums.copy()
    same = owner[1:] == owner[:-1]
    short_windows[:-1][same] += sums[1:][same]
    starts = np.flatnonzero(first % (2 * STRIDE) == 0)
    long_windows = short_windows[starts]
    # A text's next long window begins where the second half of this one does.
    same = owner[starts[1:]] == owner[starts[:-1]]
    long_windows[:-1][same] += short_windows[starts[1:]][same]
    for windows, at, size, passages in ((short_windows, np.arange(len(owner)), 2 * STRIDE, np.flatnonzero(~long)),
                                        (long_windows, starts, 4 * STRIDE, np.flatnonzero(long))):
        if len(passages):
            windows /= np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-6)
            near = np.argwhere(windows @ space.vectors[passages].T >= MIN_COSINE)
            yield from zip((at[near[:, 0]] * STRIDE).tolist(), repeat(size), passages[near[:, 1]].tolist())


def leaked(passage: list[bytes], text: list[bytes]) -> bool:
    """Whether a stretch of text holds the passage, or a paraphrase with its answer."""
    if sum(map(set(text).__contains__, passage)) < PARAPHRASED * len(passage):
        return False  # a common subsequence can't be longer than the words in common
    shared = common_subsequence(passage, text)
    if shared >= COPIED * len(passage):
        return True
    answer = passage[-ANSWER_WORDS:]
    return shared >= PARAPHRASED * len(passage) and common_subsequence(answer, text) >= ANSWER_SHARE * len(answer)


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    where: dict[bytes, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        at = where.get(word)
        if at:
            hit = row & at
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()
