"""A hidden Markov language model trained and applied over a whole corpus.

The latent states of the model capture what a stretch of text has in common,
such as its language or register.  A state emits word classes and a class emits
its words: the most frequent words are classes of their own, all others are
grouped by their ending.  This keeps the parameters of the states at a fixed size
while the word counts, which grow with the corpus, stay in a distributed table.

The text of a document is the sequence of its words and one end mark.  Its
probability comes from the scaled forward recursion, exactly and over its whole
length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonefield.llm.scratch import Scratch
from tonefield.llm.texts import utf8

STATES = 10
OWN_CLASSES = 1500  # the most frequent words, one class each
ENDING_CLASSES = 1500  # all other words, by a hash of their last bytes
ENDING_BYTES = 3
CLASSES = 1 + OWN_CLASSES + ENDING_CLASSES  # class 0 is the end mark
# Training first visits disjoint parts of the training documents, one update after each.
TRAINING_PARTS = 8
BLOCK_BYTES = 14 << 20  # text that shares one word list
PIECE = 4096  # tokens of a longer text that are worked through in one go, beside its other pieces
GROUP_TOKENS = 120_000  # tokens whose state probabilities are held at once


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the model's and a unigram baseline's score.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``;
    scores are log10 probabilities of the whole text, A-Z lower-cased.  The model
    learns from the rows where ``learn`` is true; the others are held out.

    A null text counts as empty: its one token is the end mark.  ``n_known`` counts
    tokens seen in training.  A null ``learn`` is false.  With no training rows at
    all the baseline gives every token probability 1 and the model spreads evenly.
    Repeated rows count as often as they occur; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "hidden-markov")
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       utf8(docs[text_col]).alias("text"))
    coded = scratch.store(rows.mapInArrow(_code_blocks, _CODED), "coded")
    words = coded.where("word is not null").select("block", "word", "place", "seen")
    counts = scratch.store(words.groupBy("word").agg(F.sum("seen").alias("seen")), "word-counts")
    classes = scratch.store(_word_classes(counts), "word-classes")
    totals = _Totals(classes, coded)
    looked_up = words.drop("seen").join(classes, "word").select(
        F.col("block").alias("word_block"), "place", "seen", "class")
    texts = coded.where("word is null").select("block", "doc_id", "learn", "codes")
    sequences = scratch.store(
        texts.groupBy("block").cogroup(looked_up.groupBy("word_block")).applyInArrow(_sequencer(totals), _SEQUENCE),
        "sequences")
    model = train(sequences.where("learn"), totals.class_tokens)
    return sequences.select("doc_id", "learn", "n_tokens", "n_known", "base_score", "word_score", "classes").mapInArrow(
        _scorer(model, totals.tokens),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


_CODED = "block long, doc_id long, learn boolean, codes binary, word binary, place int, seen long"
_SEQUENCE = ("doc_id long, learn boolean, n_tokens long, n_known long, base_score double, word_score double, "
             "classes binary")


def _code_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as places in the word list of their block, then that list with the
    number of times its words occur in training texts."""
    task, number = TaskContext.get().partitionId(), 0
    names = ["block", "doc_id", "learn", "codes", "word", "place", "seen"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.int32(), pa.int64()]
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        ids, learn, start = batch["doc_id"], batch["learn"].to_pylist(), 0
        while start < batch.num_rows:
            places: defaultdict[bytes, int] = defaultdict()
            places.default_factory = places.__len__
            codes, seen, size, row = [], np.zeros(0, np.int64), 0, start
            while row < batch.num_rows and size < BLOCK_BYTES:
                text = batch["text"][row].as_py()
                found = text.lower().split()
                own = np.fromiter(map(places.__getitem__, found), np.uint32, len(found))
                codes.append(pack(own.tobytes()))
                if len(seen) < len(places):
                    seen = np.concatenate([seen, np.zeros(len(places), np.int64)])
                if learn[row] and len(own):
                    place, times = np.unique(own, return_counts=True)
                    seen[place] += times
                size += len(text)
                row += 1
            block, n, v = (task << 32) | number, row - start, len(places)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * n, types[0]), ids.slice(start, n), pa.array(learn[start:row], types[2]),
                 pa.array(codes, types[3]), *(pa.nulls(n, t) for t in types[4:])], names)
            listed = list(places)
            for at in range(0, v, 100_000):
                some = listed[at:at + 100_000]
                k = len(some)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * k, types[0]), *(pa.nulls(k, t) for t in types[1:4]), pa.array(some, types[4]),
                     pa.array(np.arange(at, at + k, dtype=np.int32)), pa.array(seen[at:at + k])], names)
            start, number = row, number + 1


def _word_classes(counts: DataFrame) -> DataFrame:
    """``word, seen, class`` for every word of the corpus."""
    frequent = counts.where("seen > 0").orderBy(F.desc("seen"), "word").limit(OWN_CLASSES).select("word").collect()
    own = counts.sparkSession.createDataFrame(
        [(bytes(row["word"]), rank + 1) for rank, row in enumerate(frequent)], "word binary, own int")
    ending = F.pmod(F.xxhash64(F.substring("word", -ENDING_BYTES, ENDING_BYTES)), F.lit(ENDING_CLASSES))
    return counts.join(F.broadcast(own), "word", "left").select(
        "word", "seen", F.coalesce("own", 1 + OWN_CLASSES + ending).cast("int").alias("class"))


class _Totals:
    """Sums over the training texts: of all tokens, and of each class."""

    def __init__(self, classes: DataFrame, coded: DataFrame):
        self.ends = coded.where("word is null and learn").count()
        self.class_tokens = np.zeros(CLASSES)
        self.class_words = np.zeros(CLASSES)
        for row in classes.where("seen > 0").groupBy("class").agg(F.sum("seen").alias("n"), F.count("*").alias("v")).collect():
            self.class_tokens[row["class"]], self.class_words[row["class"]] = row["n"], row["v"]
        self.tokens = int(self.class_tokens.sum()) + self.ends
        self.words = int(self.class_words.sum()) + (self.ends > 0)
        self.class_tokens[0], self.class_words[0] = self.ends, self.ends > 0


def _sequencer(totals: _Totals):
    ends, tokens, words = totals.ends, totals.tokens, totals.words
    class_tokens, class_words = totals.class_tokens, totals.class_words

    def sequences(texts: pa.Table, looked_up: pa.Table) -> pa.Table:
        seen = np.zeros(looked_up.num_rows, np.int64)
        own = np.zeros(looked_up.num_rows, np.uint16)
        place = looked_up["place"].to_numpy()
        seen[place], own[place] = looked_up["seen"].to_numpy(), looked_up["class"].to_numpy()
        base = np.log10((seen + 0.5) / (tokens + 0.5 * (words + 1)))
        # A frequent word is all of its class; others share theirs with one unseen word.
        within = np.where(own <= OWN_CLASSES, 0.0,
                          np.log10((seen + 0.5) / (class_tokens[own] + 0.5 * (class_words[own] + 1))))
        end = np.log10((ends + 0.5) / (tokens + 0.5 * (words + 1)))
        unpack = zstandard.ZstdDecompressor().decompress
        columns = [[], [], [], [], []]
        for codes in texts["codes"]:
            at = np.frombuffer(unpack(codes.as_py()), np.uint32)
            row = (len(at) + 1, int((seen[at] > 0).sum()) + (ends > 0), base[at].sum() + end, within[at].sum(),
                   np.append(own[at], np.uint16(0)).tobytes())
            for column, value in zip(columns, row):
                column.append(value)
        types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary()]
        return pa.table([texts["doc_id"], texts["learn"], *map(pa.array, columns, types)],
                        ["doc_id", "learn", "n_tokens", "n_known", "base_score", "word_score", "classes"])
    return sequences


class Model:
    """Start, transition and class probabilities of the states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def first(cls, class_tokens: np.ndarray, states: int = STATES, seed: int = 7) -> Model:
        """States that tend to last, each near the corpus's class shares."""
        noise = np.random.default_rng(seed).gamma(1.0, size=(states, len(class_tokens)))
        emit = (class_tokens + 0.5) * (0.5 + noise)
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray, class_tokens: np.ndarray) -> Model:
        """The model that expected counts give, smoothed by the corpus's class shares."""
        states = len(counts)
        start, move, emit = counts[:, 0] + 0.1, counts[:, 1:1 + states] + 0.1, counts[:, 1 + states:]
        shares = (class_tokens + 0.5) / (class_tokens + 0.5).sum()
        emit = emit + 20.0 * shares
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def train(sequences: DataFrame, class_tokens: np.ndarray, parts: int = TRAINING_PARTS) -> Model:
    """Baum-Welch over all sequences.

    Every update adds up expected counts over partitions.  The first updates each visit one
    part of the corpus, and earlier parts keep a decaying weight.  The last visits all
    sequences with the model so found, and each counts in full.
    """
    model, counts = Model.first(class_tokens), None
    for part in range(parts):
        new = _total_counts(model, sequences.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part))
        counts = new if counts is None else 0.5 * counts + new
        model = Model.from_counts(counts, class_tokens)
    return Model.from_counts(_total_counts(model, sequences), class_tokens)


def _total_counts(model: Model, sequences: DataFrame) -> np.ndarray:
    """Expected counts over a table of sequences."""
    cells = (sequences.select("classes").mapInArrow(_counter(model), "cell int, amount double")
             .groupBy("cell").agg(F.sum("amount").alias("amount")).toPandas())
    states = len(model.start)
    total = np.zeros(states * (1 + states + model.emit.shape[1]))
    total[cells["cell"].to_numpy(int)] = cells["amount"]
    return total.reshape(states, -1)


def _counter(model: Model):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            pieces, before, after = pieces_in_context(
                model, [np.frombuffer(text.as_py(), np.uint16) for text in batch["classes"]])
            order = np.argsort([-len(p) for p in pieces], kind="stable")
            groups = np.cumsum([len(pieces[i]) for i in order]) // GROUP_TOKENS
            for group in np.unique(groups):
                own = order[groups == group]
                found = expected_counts(model, [pieces[i] for i in own], before[own], after[own])
                total = found if total is None else total + found
        if total is not None:
            cell = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(total.ravel()[cell])],
                                             ["cell", "amount"])
    return count


def _by_time(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of sequences, longest first, in order of time; where each time starts."""
    lengths = np.array([len(s) for s in sequences])
    time = np.concatenate([np.arange(n) for n in lengths])
    symbols = np.concatenate(sequences)[np.argsort(time, kind="stable")]
    return symbols, np.concatenate([[0], np.cumsum(np.bincount(time))])


def expected_counts(model: Model, sequences: list[np.ndarray], before: np.ndarray | None = None,
                    after: np.ndarray | None = None) -> np.ndarray:
    """Expected starts, moves and emissions by state, from sequences sorted by falling length.

    For pieces of longer sequences, ``before`` and ``after`` are their context as
    ``pieces_in_context`` gives it.
    """
    symbols, starts = _by_time(sequences)
    states, emit = len(model.start), model.emit.T[symbols]
    before = np.zeros((len(sequences), states)) if before is None else before
    opening = ~before.any(axis=1)
    forward, scale = np.empty_like(emit), np.empty(len(symbols))
    for t in range(len(starts) - 1):
        now = slice(starts[t], starts[t + 1])
        n = now.stop - now.start
        came = (np.where(opening[:, None], model.start, before @ model.move) if t == 0
                else forward[starts[t - 1]:starts[t - 1] + n] @ model.move)
        value = came * emit[now]
        scale[now] = value.sum(axis=1)
        forward[now] = value / scale[now, None]
    backward, moves = np.ones_like(emit), np.zeros((states, states))
    if after is not None:
        lengths = np.array([len(s) for s in sequences])
        last = starts[lengths - 1] + np.arange(len(sequences))
        backward[last] = after / (forward[last] * after).sum(axis=1, keepdims=True)
    for t in range(len(starts) - 2, -1, -1):
        then = slice(starts[t], starts[t + 1])
        n = then.stop - then.start
        ahead = emit[then] * backward[then] / scale[then, None]
        if t == 0:
            moves += before.T @ ahead
        else:
            moves += forward[starts[t - 1]:starts[t - 1] + n].T @ ahead
            backward[starts[t - 1]:starts[t - 1] + n] = ahead @ model.move.T
    held = forward * backward
    emitted = np.stack([np.bincount(symbols, held[:, k], model.emit.shape[1]) for k in range(states)])
    return np.concatenate([held[:starts[1]][opening].sum(axis=0)[:, None], moves * model.move, emitted], axis=1)


def _forward(model: Model, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability and distribution of the last state of each sequence, sorted
    by falling length."""
    symbols, starts = _by_time(sequences)
    emit, total = np.ascontiguousarray(model.emit.T), np.zeros(len(sequences))
    state = np.empty((len(sequences), len(model.start)))
    for t in range(len(starts) - 1):
        n = starts[t + 1] - starts[t]
        value = (model.start if t == 0 else state[:n] @ model.move) * emit[symbols[starts[t]:starts[t + 1]]]
        scale = value.sum(axis=1)
        total[:n] += np.log(scale)
        state[:n] = value / scale[:, None]
    return total, state


def _passages(model: Model, pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What each piece does to every state that may precede it: the distribution of the
    last state, and the natural log probability of the piece."""
    states, emit = len(model.start), np.ascontiguousarray(model.emit.T)
    ends, logs = np.tile(np.eye(states), (len(pieces), 1, 1)), np.zeros((len(pieces), states))
    order = np.argsort([-len(p) for p in pieces], kind="stable")
    for own in np.array_split(order, -(-len(order) * PIECE // GROUP_TOKENS)):
        symbols, starts = _by_time([pieces[i] for i in own])
        end, log = ends[own], logs[own]
        for t in range(len(starts) - 1):
            n = starts[t + 1] - starts[t]
            value = (end[:n].reshape(-1, states) @ model.move).reshape(n, states, states)
            value *= emit[symbols[starts[t]:starts[t + 1]], None]
            scale = value.sum(axis=2)
            log[:n] += np.log(scale)
            end[:n] = value / scale[:, :, None]
        ends[own], logs[own] = end, log
    return ends, logs


def _later_pieces(sequences: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """All pieces but the first of each sequence, and where those of each sequence start."""
    later = [[s[i:i + PIECE] for i in range(PIECE, len(s), PIECE)] for s in sequences]
    return [piece for own in later for piece in own], np.cumsum([0, *map(len, later)])


def pieces_in_context(model: Model, sequences: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Sequences in pieces of bounded length that still count as wholes.

    Beside the pieces stand the distribution of the state before each, given what precedes
    it (zeros at the start of a sequence), and the relative probability of what follows it,
    by its last state.
    """
    long = sorted((s for s in sequences if len(s) > PIECE), key=len, reverse=True)
    pieces = [s for s in sequences if len(s) <= PIECE]
    before, after = [np.zeros((len(pieces), len(model.start)))], [np.ones((len(pieces), len(model.start)))]
    if long:
        later, starts = _later_pieces(long)
        ends, logs = _passages(model, later)
        weights = np.exp(logs - logs.max(axis=1, keepdims=True))
        for text, state, lo, hi in zip(long, _forward(model, [s[:PIECE] for s in long])[1], starts, starts[1:]):
            came, follows = [np.zeros_like(state)], [np.ones_like(state)]
            for i in range(lo, hi):
                came.append(state)
                state = (state * weights[i]) @ ends[i]
                state = state / state.sum()
            for i in range(hi - 1, lo - 1, -1):
                ahead = weights[i] * (ends[i] @ follows[-1])
                follows.append(ahead / ahead.sum())
            pieces += [text[:PIECE], *later[lo:hi]]
            before.append(np.array(came))
            after.append(np.array(follows[::-1]))
    return pieces, np.concatenate(before), np.concatenate(after)


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each sequence, sorted by falling length."""
    total, states = _forward(model, [s[:PIECE] for s in sequences])
    later, starts = _later_pieces(sequences)
    if later:
        ends, logs = _passages(model, later)
        top = logs.max(axis=1)
        weights = np.exp(logs - top[:, None])
        for text in np.flatnonzero(np.diff(starts)):
            state = states[text]
            for i in range(starts[text], starts[text + 1]):
                state = (state * weights[i]) @ ends[i]
                total[text] += top[i] + np.log(state.sum())
                state = state / state.sum()
    return total


def _scorer(model: Model, tokens: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sequences = [np.frombuffer(text.as_py(), np.uint16) for text in batch["classes"]]
            order = np.argsort([-len(s) for s in sequences], kind="stable")
            value = np.empty(len(order))
            value[order] = log_likelihoods(model, [sequences[i] for i in order]) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(~batch["learn"].to_numpy(False)), batch["n_tokens"], batch["n_known"],
                 pa.array(np.full(len(order), tokens)), batch["base_score"],
                 pa.array(value + batch["word_score"].to_numpy())],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return score
