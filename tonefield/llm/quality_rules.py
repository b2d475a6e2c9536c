"""Text quality rules, applied as a cascade that stops at the first rejection.

The rules' costs and rejection rates are estimated on a sample; the rules that reject
most per second run first.  The order changes how long the work takes, never what is
kept, since a text has to pass every rule.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonefield.llm.texts import GOLDEN, WordHashes, mix, utf8

SPACES = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
WINDOW = 5  # words that repeat together
SAMPLE_ROWS = 500


class TextView:
    """What rules measure of a text, each computed when first asked for."""

    def __init__(self, text: bytes, hashes: WordHashes):
        self.text, self.hashes = text, hashes

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.translate(None, SPACES + CONTINUATION_BYTES))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any run of WINDOW words that occurs at least twice."""
        n = len(self.words) - WINDOW + 1
        if n < 2:
            return 0
        h, runs = self.hashes.of(self.words), np.zeros(n, np.uint64)
        for i in range(WINDOW):
            runs = mix(runs * GOLDEN + h[i:i + n])
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        starts = times[which] > 1
        edges = np.zeros(len(self.words) + 1, np.int64)
        edges[:n] += starts
        edges[WINDOW:] -= starts
        return int((np.cumsum(edges) > 0).sum())

    @cached_property
    def upper_share(self) -> float:
        """Share of ASCII letters that are capitals."""
        letters = len(self.text) - len(self.text.translate(None, _LETTERS))
        return (len(self.text) - len(self.text.translate(None, _CAPITALS))) / max(letters, 1)


_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LETTERS = _CAPITALS + _CAPITALS.lower()


@dataclass(frozen=True)
class Rule:
    """A named test; texts for which ``rejects`` holds are not kept."""

    name: str
    rejects: Callable[[TextView], bool]


RULES = (
    Rule("few_words", lambda t: len(t.words) < 10),
    Rule("word_length", lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)),
    Rule("symbols", lambda t: 10 * t.n_symbols > 3 * len(t.words)),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("repeated_words", lambda t: 5 * t.n_repeat_words > len(t.words)),
    Rule("capitals", lambda t: t.upper_share > 0.5),
)


def quality_verdicts(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id",
                     text_col: str = "text", measures: bool = True) -> DataFrame:
    """One row per input row with its measures and whether it passes every rule.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, kept``.
    Without ``measures`` it returns ``doc_id, kept``, and nothing more is computed of a
    text once a rule has rejected it.
    ``word_chars`` counts code points outside white space, ``n_dup_lines`` lines that
    hold a word and equal an earlier line, ``n_repeat_words`` words in runs of five that
    occur more than once.  A null text is measured as an empty one.  Repeated rows are
    judged one by one; other columns are ignored.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), utf8(docs[text_col]).alias("text"))
    ordered = cascade_order(rows, rules)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"] if measures else []

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            kept, measured = [], []
            for text in batch["text"]:
                view = TextView(text.as_py(), hashes)
                kept.append(not any(rule.rejects(view) for rule in ordered))
                if measures:
                    measured.append((len(view.words), view.word_chars, view.n_symbols, view.n_dup_lines, view.n_repeat_words))
            columns = np.array(measured, np.int64).reshape(-1, len(names)).T if measures else []
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns), pa.array(kept, pa.bool_())],
                                             ["doc_id", *names, "kept"])

    return rows.mapInArrow(judge, ", ".join(["doc_id long", *(f"{n} long" for n in names), "kept boolean"]))


def cascade_order(rows: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """The rules by falling rejections per second, estimated on up to SAMPLE_ROWS texts.

    The sample is drawn from every partition and measured where it lies.  Only its sums
    for each rule come back.
    """
    share = min(1.0, 2 * SAMPLE_ROWS / max(rows.count(), 1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected, seen = Counter(), Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                if seen >= SAMPLE_ROWS:
                    break
                seen += 1
                for number, rule in enumerate(rules):
                    view = TextView(text.as_py(), WordHashes())
                    start = time.perf_counter()
                    rejected[number] += rule.rejects(view)
                    spent[number] += time.perf_counter() - start
        n = range(len(rules))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(n), pa.int32()), pa.array([spent[i] for i in n], pa.float64()),
             pa.array([rejected[i] for i in n], pa.int64())], ["rule", "seconds", "rejected"])

    sums = (rows.sample(share, seed=5).select("text").mapInArrow(measure, "rule int, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    worth = {row["rule"]: row["rejected"] / max(row["seconds"], 1e-9) for row in sums}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-worth.get(i, 0.0), i))]
