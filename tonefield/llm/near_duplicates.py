"""Near-duplicate documents by HyperMinHash sketches.

Each document's set of word shingles becomes 192 small registers.  A register
keeps the smallest hash that fell into its bucket as a count of leading zeros
and ten mantissa bits, so it takes two bytes.  Documents that agree on all
registers of a band become candidates, candidates are screened by the
similarity the registers estimate, and links are confirmed on the full sets.

A group of n mutually similar documents is never expanded into its n^2 pairs.
Documents with equal sets are merged first.  Then each document is linked to the most
similar of its buckets' pivots, which joins nearly all of a group.  Only members
still outside their bucket's main component are compared with the rest of the
bucket, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonefield.llm.components import connected_components
from tonefield.llm.scratch import Scratch
from tonefield.llm.texts import GOLDEN, WordHashes, mix, shingle_set, utf8

BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
# The estimate's standard deviation at similarity 0.8 is 0.03; candidates this
# far below the threshold are still confirmed.
ESTIMATE_MARGIN = 0.1
# Members of a bucket are compared in blocks of about so many shingles.
BLOCK_SHINGLES = 400_000
# A set that more than one in so many rows share is joined by broadcast; there are fewer such sets.
HOT_SHARE = 1000


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of distinct ``shingle_words``-word
    shingles (A-Z lower-cased) have a Jaccard similarity of at least ``percent``
    hundredths.  ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document that bears it.

    A text shorter than a shingle counts as one shingle.  Null, empty and blank
    texts have no shingles and are linked with nothing.  Rows that share an id
    are one document.  A row without an id takes the component of an equal text
    but links nothing itself.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), utf8(docs[text_col]).alias("text"))
    sketches = scratch.store(texts.mapInArrow(_sketcher(shingle_words), _SKETCH), "sketches")
    same = ["n_shingles", "set_sum", "set_mix"]
    equal = scratch.store(sketches.where("n_shingles > 0").groupBy(same).agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")), "equal-sets")
    hot = equal.where(F.col("copies") * HOT_SHARE > sketches.count())
    rows = _joined(sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_sum")).alias("set_sum"),
                                   "set_mix"), equal.drop("copies"), same, hot)
    members = scratch.store(rows.select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id")).alias("node")),
        "members")
    nodes = members.where("n_shingles > 0 and doc_id = node").select("node").distinct()
    nodes = sketches.where("n_shingles > 0").withColumnRenamed("doc_id", "node").join(nodes, "node", "left_semi")
    links = _links(texts, nodes, members, shingle_words, percent, scratch)
    found = connected_components(links, scratch)
    component = F.coalesce("b", "node")
    return _joined(members, found.withColumnRenamed("a", "node"), ["node"], hot).select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _joined(rows: DataFrame, table: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """Left join of rows to a table that has each key once.

    Rows with one of the ``hot`` keys, fewer than HOT_SHARE in number, stay in their
    partitions, as do those with a null in a key, which match nothing.  So a key that many
    rows share never meets in one task.
    """
    keyed = F.lit(True)
    for key in keys:
        keyed = keyed & F.col(key).isNotNull()
    rows, unmatched = rows.where(keyed), rows.where(~keyed)
    hot = F.broadcast(hot.select(keys).distinct())
    few = F.broadcast(table.join(hot, keys, "left_semi"))
    return rows.join(hot, keys, "left_anti").join(table, keys, "left").unionByName(
        rows.join(hot, keys, "left_semi").join(few, keys, "left")).unionByName(unmatched, allowMissingColumns=True)


def _links(texts: DataFrame, nodes: DataFrame, members: DataFrame, shingle_words: int, percent: int,
           scratch: Scratch) -> DataFrame:
    """Confirmed links ``(a, b)`` that connect every pair of similar nodes."""
    banded = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    shared = scratch.store(banded.join(crowded, "bucket"), "shared-buckets")
    registers = scratch.store(nodes.select("node", "n_shingles", "registers").join(
        shared.select("node").distinct(), "node", "left_semi"), "registers")
    sets = scratch.store(
        texts.join(registers.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .mapInArrow(_set_maker(shingle_words), "node long, shingles binary"), "sets")

    # Rows of one id with different texts are one document.
    links = members.where("doc_id <> node").join(
        members.where("doc_id = node").select("doc_id").distinct(), "doc_id", "left_semi").select(
        F.col("doc_id").alias("a"), F.col("node").alias("b"))
    main = _main_components(shared.withColumn("component", F.col("node"))).withColumnRenamed("main", "pivot")
    pairs = (shared.join(main, "bucket").where("node <> pivot")
             .select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct())
    best = (_estimated(pairs, registers, percent)
            .groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b")))
    links = connected_components(links.unionByName(_confirmed(best, sets, percent)), scratch)
    placed = _placed(shared, links, scratch)
    return links.unionByName(_leftover_links(placed, sets, percent))


def _placed(shared: DataFrame, components: DataFrame, scratch: Scratch) -> DataFrame:
    """Bucket members with their present component, where a bucket has several."""
    placed = shared.join(components.withColumnRenamed("a", "node"), "node", "left").select(
        "bucket", "node", "n_shingles", F.coalesce("b", "node").alias("component"))
    split = (placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo <> hi").select("bucket"))
    return scratch.store(placed.join(split, "bucket", "left_semi"), "placed")


def _main_components(placed: DataFrame) -> DataFrame:
    """The component with most members of each bucket, and the bucket's shingles."""
    return (placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
            .groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                   F.sum("shingles").alias("volume")))


def _leftover_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members outside the main component of a bucket and all its members
    of other components, by their full sets.  Members meet in blocks, so a task never
    holds more than two blocks of one bucket."""
    sized = (placed.join(_main_components(placed), "bucket")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("volume") / BLOCK_SHINGLES)))
             .join(sets, "node"))
    entry = F.collect_list(F.struct("node", "component", "shingles"))
    everyone = sized.groupBy("bucket", "block").agg(entry.alias("everyone"))
    outside = (sized.where("component <> main").groupBy("bucket", F.col("block").alias("outside_block"))
               .agg(entry.alias("outside")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for everyone, outside in zip(batch["everyone"], batch["outside"]):
                a, b = _block_links(outside.values, everyone.values, percent)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return everyone.join(outside, "bucket").select("everyone", "outside").mapInArrow(compare, "a long, b long")


def _estimated(pairs: DataFrame, registers: DataFrame, percent: int) -> DataFrame:
    """Pairs whose estimated similarity is near the threshold or above."""
    a = registers.select(F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), F.col("registers").alias("reg_a"))
    b = registers.select(F.col("node").alias("b"), F.col("n_shingles").alias("n_b"), F.col("registers").alias("reg_b"))
    sized = (pairs.join(a, "a").join(b, "b")
             .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            value = similarity_estimates(_matrix(batch["reg_a"]), _matrix(batch["reg_b"]),
                                         batch["n_a"].to_numpy(), batch["n_b"].to_numpy())
            near = pa.array(value >= percent / 100 - ESTIMATE_MARGIN)
            out = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(value)], ["a", "b", "estimate"])
            yield out.filter(near)

    return sized.mapInArrow(estimate, "a long, b long, estimate double")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                     for x, y in zip(batch["set_a"], batch["set_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.select("a", "b").join(a, "a").join(b, "b").mapInArrow(confirm, "a long, b long").distinct()


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have ``percent`` hundredths of their union in common."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    union = np.sort(np.concatenate([x, y]), kind="stable")
    common = int((union[1:] == union[:-1]).sum())
    return 100 * common >= percent * (len(union) - common)


_SKETCH = "doc_id long, n_shingles long, set_sum long, set_mix long, registers binary, bands array<long>"


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of 64-bit hashes.

    Every hash falls into one bucket, whose register takes the smallest.  Buckets
    left empty are filled by hashing the set anew, as often as needed, and a
    bucket keeps the first such round that reaches it.  So two sets agree on a
    register with the probability of their similarity, however small they are.
    """
    out = np.zeros(REGISTERS, np.uint16)
    empty = np.ones(REGISTERS, bool)
    rounds = max(1, -(-6 * REGISTERS // len(shingles)))
    start = 0
    while empty.any():
        turn = np.arange(start, start + rounds, dtype=np.uint64)
        x = mix(shingles[None, :] + (turn * GOLDEN)[:, None]) >> np.uint64(32)
        x = x * np.uint64(REGISTERS)
        bucket, rest = x >> np.uint64(32), x & np.uint64(0xFFFFFFFF)
        order = (turn - np.uint64(start))[:, None] << np.uint64(32)
        key = np.sort(((bucket << np.uint64(48)) | order | rest).ravel())
        bucket = (key >> np.uint64(48)).astype(np.int64)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        fill = first[empty[bucket[first]]]
        mantissa, length = np.frexp((key[fill] & np.uint64(0xFFFFFFFF)).astype(float))
        zeros = 32 - length
        out[bucket[fill]] = (zeros << MANTISSA_BITS) | (np.maximum(2 * mantissa - 1, 0) * (1 << MANTISSA_BITS)).astype(int)
        empty[bucket[fill]] = False
        start += rounds
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of registers."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in registers.reshape(BANDS, ROWS).T:
        key = mix(key * GOLDEN + column.astype(np.uint64))
    return key.view(np.int64)


def similarity_estimates(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard estimates from register rows, less the share of registers that
    agree by chance because they keep only some bits of their hash."""
    level = np.arange(32)

    def share(n):  # chance of each count of leading zeros, for the minimum of a bucket
        rate = np.maximum(n / REGISTERS, 1.0)[:, None]
        return np.exp(-rate * 0.5 ** (level + 1)) - np.exp(-rate * 0.5 ** level)

    chance = (share(np.asarray(n_a)) * share(np.asarray(n_b))).sum(axis=1) / (1 << MANTISSA_BITS)
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _sketcher(shingle_words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, sums, mixes, registers, bands = [], [], [], [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py().lower().split(), shingle_words, hashes)
                counts.append(len(found))
                sums.append(found.sum(dtype=np.uint64).astype(np.int64))
                mixes.append(mix(found * GOLDEN).sum(dtype=np.uint64).astype(np.int64))
                own = registers_of(found) if len(found) else None
                registers.append(None if own is None else own.tobytes())
                bands.append([] if own is None else band_keys(own))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixes, pa.int64()),
                 pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_sum", "set_mix", "registers", "bands"])
    return sketch


def _set_maker(shingle_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingle_set(text.as_py().lower().split(), shingle_words, hashes).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["node", "shingles"])
    return sets


def _block_links(outside: pa.StructArray, everyone: pa.StructArray, percent: int) -> tuple[list[int], list[int]]:
    """Similar pairs of two blocks of a bucket, one for each member and other component."""
    shingles = [np.frombuffer(x, np.uint64) for block in (everyone, outside) for x in block.field("shingles").to_pylist()]
    sizes = np.array([len(x) for x in shingles])
    distinct, place = np.unique(np.concatenate(shingles), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    n = len(everyone)
    node, component = everyone.field("node").to_numpy(), everyone.field("component").to_numpy()
    own, within = np.zeros(len(distinct), np.int32), place[:starts[n]]
    found_a, found_b = [], []
    for i, (one, home) in enumerate(zip(outside.field("node").to_pylist(), outside.field("component").to_pylist()), n):
        mine = place[starts[i]:starts[i + 1]]
        own[mine] = 1
        common = np.add.reduceat(own[within], starts[:n])
        own[mine] = 0
        similar_to = (100 * common >= percent * (sizes[:n] + sizes[i] - common)) & (component != home)
        _, first = np.unique(component[similar_to], return_index=True)
        found_b += node[similar_to][first].tolist()
        found_a += [one] * len(first)
    return found_a, found_b
