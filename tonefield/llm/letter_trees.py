"""K-d trees over letter counts, for finding words one edit apart.

A word of Latin letters becomes a vector of letter counts.  An edit raises at most one
count by one and lowers at most one by one, so the vectors of two near words are at
most two apart.  A tree halves its words by the count of one letter at a time.  A search
carries many words down at once and leaves out every branch whose box of counts is too
far away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# a to z count by themselves; the letters from U+00C0 share a few counts.
_DIMENSIONS = 32
_DIMENSION_OF = np.zeros(256, np.int64)
_DIMENSION_OF[ord("a"):ord("z") + 1] = np.arange(26)
_DIMENSION_OF[0xC0:] = 26 + np.arange(0x40) % 6


def code_points(words: list[bytes]) -> np.ndarray:
    """The letters of Latin-1 words of one length, one row a word."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """One row of letter counts for each row of letters."""
    rows = np.arange(len(letters))[:, None] * _DIMENSIONS
    counts = np.bincount((rows + _DIMENSION_OF[letters]).ravel(), minlength=len(letters) * _DIMENSIONS)
    return counts.reshape(-1, _DIMENSIONS).astype(np.int32)


class LetterTree:
    """Splits of the space of letter counts; ``leaves`` holds the rows in each leaf."""

    def __init__(self, counts: np.ndarray, leaf_rows: float):
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), leaf_rows)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf_rows: float):
        if len(rows) > leaf_rows:
            dimension, limit, share = _most_even_split(counts[rows])
            if share:
                low = counts[rows, dimension] <= limit
                return dimension, limit, self._grow(counts, rows[low], leaf_rows), self._grow(counts, rows[~low], leaf_rows)
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def home(self, counts: np.ndarray) -> np.ndarray:
        """The leaf that each row belongs to."""
        leaf = np.zeros(len(counts), np.int64)
        for number, rows in self.near(counts, 0, 0):
            leaf[rows] = number
        return leaf

    def near(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the rows of ``counts`` they may hold a match for: one that has at
        most ``more`` letters that the row lacks and lacks at most ``fewer`` of its letters."""
        n, top = len(counts), np.iinfo(np.int32).max
        start = np.zeros(_DIMENSIONS, np.int64), np.full(_DIMENSIONS, top, np.int64)
        stack = [(self.root, np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64), *start)]
        while stack:
            node, rows, above, below, low, high = stack.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            dimension, limit, left, right = node
            own = counts[rows, dimension]
            lacking = below - np.maximum(own - high[dimension], 0) + np.maximum(own - limit, 0)
            extra = above - np.maximum(low[dimension] - own, 0) + np.maximum(limit + 1 - own, 0)
            less, raised = high.copy(), low.copy()
            less[dimension], raised[dimension] = limit, limit + 1
            stay = lacking <= fewer
            stack.append((left, rows[stay], above[stay], lacking[stay], low, less))
            stay = extra <= more
            stack.append((right, rows[stay], extra[stay], below[stay], raised, high))


def _most_even_split(counts: np.ndarray) -> tuple[int, int, int]:
    """The letter and count that halve the rows best, and the size of the smaller half."""
    best = (0, 0, 0)
    for dimension in range(_DIMENSIONS):
        up_to = np.cumsum(np.bincount(counts[:, dimension]))
        smaller = np.minimum(up_to, len(counts) - up_to)
        limit = int(smaller.argmax())
        if smaller[limit] > best[2]:
            best = dimension, limit, int(smaller[limit])
    return best


def one_edit_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether each pair of rows of letters differs by one replaced letter or, where the
    second rows are one longer, by one inserted letter."""
    length = shorter.shape[1]
    if longer.shape[1] == length:
        return (shorter != longer).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= length


def near_pairs(words: np.ndarray, others: np.ndarray, leaf_rows: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``words`` and ``others`` that are one edit apart.

    All words have one length; the others have the same or one letter more.
    """
    counts, other_counts = letter_counts(words), letter_counts(others)
    inserted = others.shape[1] - words.shape[1]
    tree = LetterTree(other_counts, leaf_rows)
    found = [], []
    for leaf, rows in tree.near(counts, 1, 1 - inserted):
        members = tree.leaves[leaf]
        for start in range(0, len(rows), 4096):
            part = rows[start:start + 4096]
            apart = np.zeros((len(part), len(members)), np.int32)
            for dimension in range(_DIMENSIONS):
                apart += np.abs(counts[part, dimension, None] - other_counts[members, dimension])
            a, b = np.nonzero(apart <= 2 - inserted)
            a, b = part[a], members[b]
            near = one_edit_apart(words[a], others[b])
            found[0].append(a[near])
            found[1].append(b[near])
    empty = [np.empty(0, np.int64)]
    return np.concatenate(found[0] or empty), np.concatenate(found[1] or empty)
