"""Token counts that follow edits without encoding a text anew.

A tokenizer first splits a text into pre-tokens and then encodes each by itself.  Every
document keeps a segment tree over runs of its pre-tokens, whose nodes hold the characters
and tokens below them.  An edit re-encodes the runs it touches, goes on until the split
meets an old boundary again, and updates the sums above.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split of byte-level BPE vocabularies with 50,000 merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
# The split decides on a pre-token by looking at most so many characters past its end.
LOOKAHEAD = 2
RUN_CHARS = 400
REMEMBERED = 300_000
EDIT_TYPE = "array<struct<start:int,stop:int,replacement:string>>"


class TokenLengths(dict):
    """Number of tokens of each pre-token, remembered for up to REMEMBERED of them."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[piece] = len(self.encoding.encode_ordinary(piece))
        return value

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, SPLIT.findall(text)))


class SegmentTree:
    """Sums of characters and tokens over the runs of a text.

    Node 1 is the root and the children of node i are 2i and 2i+1; the second half of
    the arrays are the runs, padded with empty ones.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.leaves = 1 << max(0, len(chars) - 1).bit_length()
        pad = [0] * (self.leaves - len(chars))
        self.chars, self.tokens = [0] * self.leaves + chars + pad, [0] * self.leaves + tokens + pad
        for node in range(self.leaves - 1, 0, -1):
            self._sum(node)

    @classmethod
    def from_sums(cls, chars: list[int], tokens: list[int]) -> SegmentTree:
        tree = cls.__new__(cls)
        tree.leaves, tree.chars, tree.tokens = len(chars) // 2, chars, tokens
        return tree

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def find(self, char: int) -> tuple[int, int]:
        """The run that holds a character, and where that run starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if char >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        """Put other runs in the place of those from ``first`` to ``last``.

        Only the sums above them change, unless there are more runs than before.
        """
        if len(chars) > last - first + 1:
            old = range(self.leaves, 2 * self.leaves)
            kept = [[i for i in own if self.chars[i]] for own in (old[:first], old[last + 1:])]
            self.__init__(*([sums[i] for i in kept[0]] + new + [sums[i] for i in kept[1]]
                            for sums, new in ((self.chars, chars), (self.tokens, tokens))))
            return
        for run in range(first, last + 1):
            at = run - first
            new = (chars[at], tokens[at]) if at < len(chars) else (0, 0)
            if new[0] or self.chars[self.leaves + run]:
                self.set(run, *new)

    def set(self, run: int, chars: int, tokens: int) -> None:
        node = run + self.leaves
        self.chars[node], self.tokens[node] = chars, tokens
        while node > 1:
            node //= 2
            self._sum(node)


def build_tree(text: str, lengths: TokenLengths) -> SegmentTree:
    chars, tokens, size, count = [], [], 0, 0
    for piece in SPLIT.findall(text):
        size += len(piece)
        count += lengths[piece]
        if size >= RUN_CHARS:
            chars.append(size)
            tokens.append(count)
            size = count = 0
    return SegmentTree([*chars, size], [*tokens, count])


def apply_edit(text: str, tree: SegmentTree, start: int, stop: int, replacement: str, lengths: TokenLengths) -> tuple[str, int]:
    """Replace ``text[start:stop]`` and update the tree.

    Returns the new text and the number of its characters that were encoded anew.
    """
    size = len(text)
    start = min(max(start, 0), size)
    stop = min(max(stop, start), size)
    new = text[:start] + replacement + text[stop:]
    change = len(new) - size
    first, begin = tree.find(min(max(0, start - LOOKAHEAD), max(size - 1, 0)))
    last, end = first, begin + tree.chars[tree.leaves + first]  # ``end``: where the old run ``last`` ended
    pieces, at = SPLIT.finditer(new, begin), begin
    chars, tokens = [0], [0]
    while True:
        while last + 1 < tree.leaves and (end < stop or end + change < at):
            last += 1
            end += tree.chars[tree.leaves + last]
        if end >= stop and end + change == at:
            break  # an old boundary behind the edit: all that follows is split as before
        piece = next(pieces)
        if chars[-1] >= RUN_CHARS:
            chars.append(0)
            tokens.append(0)
        chars[-1] += len(piece[0])
        tokens[-1] += lengths[piece[0]]
        at = piece.end()
    if len(chars) > 1 and chars[-1] < RUN_CHARS:  # a short rest stays with the run before it
        rest = chars.pop(), tokens.pop()
        chars[-1] += rest[0]
        tokens[-1] += rest[1]
    tree.replace(first, last, chars, tokens)
    return new, at - begin


def token_trees(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, n_tokens, tree_chars, tree_tokens``: every row with its segment tree.

    ``vocabulary`` is the path of a rank file of a byte-level BPE tokenizer.  A null text
    is an empty one, with no tokens.  Repeated rows each keep a tree; other columns are
    ignored.
    """
    shared = _vocabulary(docs, vocabulary)
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = TokenLengths(shared.value)
        for batch in batches:
            trees = [build_tree(text.as_py(), lengths) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], *_columns(trees)],
                                             ["doc_id", "text", "n_tokens", "tree_chars", "tree_tokens"])

    return rows.mapInArrow(build, _TREES)


def edited_trees(trees: DataFrame, edits: Column, vocabulary: str) -> DataFrame:
    """The table of ``token_trees`` after edits, with ``n_tokens_before``, the tokens before
    them, and ``n_chars_encoded``, the characters that were encoded anew for them.

    ``edits`` holds the edits of a row as EDIT_TYPE.  They are applied in their order;
    positions are code points of the text as it then stands, cut to its length.  A null
    start is 0, a null stop is the start, a null replacement is empty, and null edits
    change nothing.
    """
    shared = _vocabulary(trees, vocabulary)
    rows = trees.select("doc_id", "text", "tree_chars", "tree_tokens", edits.cast(EDIT_TYPE).alias("edits"))

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = TokenLengths(shared.value)
        for batch in batches:
            texts, found, before, encoded = [], [], [], []
            for text, chars, tokens, own in zip(*(batch[c] for c in ("text", "tree_chars", "tree_tokens", "edits"))):
                text, tree, count = text.as_py(), SegmentTree.from_sums(chars.as_py(), tokens.as_py()), 0
                before.append(tree.tokens[1])
                for edit in filter(None, own.as_py() or []):
                    start = edit["start"] or 0
                    stop = start if edit["stop"] is None else edit["stop"]
                    text, more = apply_edit(text, tree, start, stop, edit["replacement"] or "", lengths)
                    count += more
                texts.append(text)
                found.append(tree)
                encoded.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), *_columns(found), pa.array(before, pa.int64()),
                 pa.array(encoded, pa.int64())],
                ["doc_id", "text", "n_tokens", "tree_chars", "tree_tokens", "n_tokens_before", "n_chars_encoded"])

    return rows.mapInArrow(update, _TREES + ", n_tokens_before long, n_chars_encoded long")


_TREES = "doc_id long, text string, n_tokens long, tree_chars array<int>, tree_tokens array<int>"


def _columns(trees: list[SegmentTree]) -> list[pa.Array]:
    return [pa.array([tree.tokens[1] for tree in trees], pa.int64()),
            pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
            pa.array([tree.tokens for tree in trees], pa.list_(pa.int32()))]


def _vocabulary(df: DataFrame, path: str) -> Broadcast:
    """The rank file's content; its size is that of a vocabulary, whatever the data."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
