"""Words grouped with the spellings they probably vary.

The words of all texts are counted, and for each the words one edit away are found by
range searches in k-d trees over letter counts (see ``letter_trees``).  There is one
tree for each word length: a word searches the tree of its own length for replaced
letters and the next one for inserted letters.  The upper levels of the trees deal the
words out to tasks, and each task searches its own part.  A rare word's form is the most
frequent word near it, if that is much more frequent.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonefield.llm.letter_trees import LetterTree, code_points, letter_counts, near_pairs
from tonefield.llm.scratch import Scratch

LETTERS = rb"[A-Za-z\xC0-\xFF]"
# A part of a tree has about so many words.
PART_WORDS = 8192
# The trees' upper levels follow so many words.  They decide where words meet, not what is found.
TREE_SAMPLE = 200_000
# Distinct words that a task holds before it passes its counts on.
COUNTER_WORDS = 500_000


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5,
                      text_col: str = "text") -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z
    lower-cased.  Those of at least ``min_letters`` letters that occur at least
    ``min_count`` times (``n``) count.  ``n_near`` is the number of such words that differ
    by one inserted, deleted or replaced letter.  ``form`` is the most frequent of them
    (ties: the first in code-point order) if it occurs at least ``ratio`` times as often
    as the word, with ``form_n`` occurrences.  ``root`` is the end of the chain of forms,
    and the word itself if it has none.

    Null and empty texts hold no words.  Repeated rows count each time.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "spelling-variants")
    words = scratch.store(word_counts(docs, min_letters, text_col).where(F.col("n") >= min_count), "words")
    near = (_near_words(words).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")))
    best_n = -F.col("best.order")
    is_form = best_n >= ratio * F.col("n")
    found = scratch.store(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, best_n).alias("form_n")), "forms")
    roots = _chain_ends(found.where("form is not null").select("word", F.col("form").alias("root")), scratch)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(docs: DataFrame, min_letters: int = 1, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each word of at least ``min_letters`` letters occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In Latin-1, other characters become question marks, which separate words too.
        runs = re.compile(LETTERS + b"{%d,}" % min_letters)
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(runs.findall((text or "").encode("latin-1", "replace").lower()))
            if len(counts) > COUNTER_WORDS:
                yield _counted(counts)
                counts = Counter()
        yield _counted(counts)

    return (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counted(counts: Counter) -> pa.RecordBatch:
    words = pa.array([word.decode("latin-1") for word in counts], pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])


class _Parts:
    """The parts of one length's tree.  A leaf that letter counts can't split further
    has several parts, and its words are dealt to them by a checksum."""

    def __init__(self, length: int, words: list[bytes], share: float):
        tree = LetterTree(letter_counts(code_points(words)), max(32, PART_WORDS * share)) if words else LetterTree(
            np.zeros((0, 1), int), 1)
        sizes = [len(rows) for rows in tree.leaves]
        self.count = np.array([max(1, round(size / (2 * PART_WORDS * share))) for size in sizes])
        self.first = (length << 32) + np.cumsum(self.count) - self.count
        tree.leaves = []
        self.tree = tree

    def home(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        leaf = self.tree.home(counts)
        spread = np.array([zlib.crc32(word) for word in words]) if (self.count > 1).any() else 0
        return self.first[leaf] + spread % self.count[leaf]

    def near(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        for leaf, rows in self.tree.near(counts, more, fewer):
            for part in range(self.count[leaf]):
                yield int(self.first[leaf]) + part, rows


def _near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: for each word and part of a tree with near words,
    their number and the most frequent one."""
    total = words.count()
    share = min(1.0, TREE_SAMPLE / max(total, 1))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))).select("word")
    by_length: dict[int, list[bytes]] = {}
    for row in sample.collect():
        by_length.setdefault(len(row.word), []).append(row.word.encode("latin-1"))
    trees = {length: _Parts(length, some, share) for length, some in by_length.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [word.encode("latin-1") for word in batch["word"].to_pylist()]
            lengths = np.array(list(map(len, texts)), np.int64)
            for length in np.unique(lengths).tolist():
                where = np.flatnonzero(lengths == length)
                own = [texts[i] for i in where]
                counts = letter_counts(code_points(own))
                home = _tree(trees, length).home(own, counts)
                parts, rows = [home], [where]
                for part, near in _tree(trees, length).near(counts, 1, 1):
                    away = near[home[near] != part]
                    parts.append(np.full(len(away), part))
                    rows.append(where[away])
                for part, near in _tree(trees, length + 1).near(counts, 1, 0):
                    parts.append(np.full(len(near), part))
                    rows.append(where[near])
                taken = batch.take(pa.array(np.concatenate(rows)))
                lives = np.zeros(len(taken), bool)
                lives[:len(where)] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(parts), pa.int64()), pa.array(lives), taken["word"], taken["n"]],
                    ["part", "lives", "word", "n"])

    dealt = words.select("word", "n").mapInArrow(deal, "part long, lives boolean, word string, n long")
    return dealt.groupBy("part").applyInArrow(_search_part, "word string, n_near long, form string, form_n long")


def _tree(trees: dict[int, _Parts], length: int) -> _Parts:
    """The tree of a length; one that the sample lacks has a single part."""
    if length not in trees:
        trees[length] = _Parts(length, [], 1.0)
    return trees[length]


def _search_part(part: pa.Table) -> pa.Table:
    """Near words among those that live in a part and those that search it."""
    texts = [word.encode("latin-1") for word in part["word"].to_pylist()]
    n, lives = part["n"].to_numpy(), part["lives"].to_numpy()
    lengths = np.array(list(map(len, texts)))
    members = np.flatnonzero(lives)
    words, near = [], []
    if len(members):
        letters = code_points([texts[i] for i in members])
        for length in (letters.shape[1], letters.shape[1] - 1):
            searching = np.flatnonzero(lengths == length)
            if len(searching):
                a, b = near_pairs(code_points([texts[i] for i in searching]), letters)
                words.append(searching[a])
                near.append(members[b])
        # A word finds replaced letters in every part itself, but doesn't search for deleted ones.
        if len(words) == 2:
            words, near = [words[0], words[1], near[1]], [near[0], near[1], words[1]]
    word, other = (np.concatenate([np.empty(0, np.int64), *found]) for found in (words, near))
    spelling = np.array(texts, dtype=bytes)
    order = np.lexsort((spelling[other], -n[other], word))
    word, other = word[order], other[order]
    present, first, count = np.unique(word, return_index=True, return_counts=True)
    best = other[first]
    return pa.table({"word": part["word"].take(pa.array(present)), "n_near": pa.array(count, pa.int64()),
                     "form": part["word"].take(pa.array(best)), "form_n": pa.array(n[best], pa.int64())})


def _chain_ends(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``word, root``: where the links ``word`` to ``root`` lead in the end.  Each pass
    doubles the length of the chains that are followed."""
    links = scratch.store(links, "chains")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = scratch.store(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "chains")
        if steps.where("moved").isEmpty():
            return links
        links = steps.select("word", "root")
