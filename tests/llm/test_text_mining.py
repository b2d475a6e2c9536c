"""Spelling variants, vector clusters and licence scans against brute-force versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonefield.llm import letter_trees, license_templates, spelling_variants
from tonefield.llm.centroid_clusters import centroid_clusters
from tonefield.llm.license_scan import license_scan
from tonefield.llm.spelling_variants import spelling_variants as variants

DOCS = "doc_id long, text string, word string, n long, label string, cluster string"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_variants(texts, min_letters, min_count, ratio):
    letters = {*map(chr, range(ord("a"), ord("z") + 1)), *map(chr, range(0xC0, 0x100))}
    counts = Counter()
    for text in texts:
        plain = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        counts.update("".join(c if c in letters else " " for c in plain).split(" "))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= ratio * words[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def word_texts():
    """Words with up to two edits, some with letters beyond ASCII, joined by odd characters."""
    pick = random.Random(4)
    stems = ["".join(pick.choices("abcÉéß÷", k=pick.randint(4, 9))) for _ in range(25)]
    words = ["caabbcc"] * 60 + ["caabbca"] * 15 + ["caabaca"] * 3  # a chain of two forms
    for stem in stems:
        words += [stem] * pick.choice([1, 5, 30])
        for _ in range(12):
            word = list(stem)
            for _ in range(pick.randint(1, 2)):
                place = pick.randrange(len(word))
                word[place:place + pick.randint(0, 1)] = pick.choice(["", "a", "b", "É"])
            words += ["".join(word)] * pick.choice([1, 2, 5])
    pick.shuffle(words)
    texts = ["".join((w.upper() if w.isascii() and len(w) % 2 else w) + pick.choice([" ", "-", "7", "ſ", "中", "\n"])
                     for w in words[i:i + 9]) for i in range(0, len(words), 9)]
    return [*texts, texts[0], None, "", "  ", "abcabc " * 3000, "b" * 70_000 + " " + "b" * 70_000]


@pytest.mark.parametrize("part_words", [8192, 20])
def test_variants_equal_a_comparison_of_all_words(spark, word_texts, monkeypatch, part_words):
    monkeypatch.setattr(spelling_variants, "PART_WORDS", part_words)
    rows = [(i if i % 5 else None, text, None, None, "x", None) for i, text in enumerate(word_texts)]
    found = variants(spark.createDataFrame(rows, DOCS), min_letters=4, min_count=2, ratio=3)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(row) for row in found.collect()]
    expected = brute_variants(word_texts, 4, 2, 3)
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(form != root and form for _, form, root, *_ in rows)


def test_tree_search_finds_all_pairs_one_edit_apart():
    pick = random.Random(1)
    words = sorted({"".join(pick.choices("abcd", k=6)) for _ in range(600)})
    longer = sorted({"".join(pick.choices("abcd", k=7)) for _ in range(600)})
    for others in (words, longer):
        a, b = letter_trees.near_pairs(*(letter_trees.code_points([w.encode() for w in some]) for some in (words, others)), leaf_rows=5)
        found = list(zip(a.tolist(), b.tolist()))
        assert len(found) == len(set(found))
        assert set(found) == {(i, j) for i, j in itertools.product(range(len(words)), range(len(others))) if one_edit(words[i], others[j])}


def brute_clusters(x, centroids, rounds):
    def nearest():
        return [min((sum((a - b) ** 2 for a, b in zip(row, c)), i) for i, c in enumerate(centroids)) for row in x]
    for _ in range(rounds):
        owner = [i for _, i in nearest()]
        centroids = [[sum(column) // len(column) for column in zip(*own)] if (own := [r for r, o in zip(x, owner) if o == i]) else c
                     for i, c in enumerate(centroids)]
    return nearest(), centroids


def test_clusters_equal_direct_k_means(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(v) for v in row] for row in rng.normal(0, 1, (60, 4)).round(2)]
    vectors += vectors[:5]  # repeated rows
    rows = [(i if i else None, v, "x") for i, v in enumerate(vectors)]
    odd = [(1, None, "x"), (2, [], "x"), (3, [1.0] * 3, "x"), (4, [1.0, None, 1.0, 1.0], "x"),
           (5, [float("nan")] * 4, "x"), (6, [1.0, float("-inf"), 0.0, 0.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, distance string")
    found = centroid_clusters(table, F.coalesce("vec_id", F.lit(0)), clusters=7, rounds=3, dimensions=4, scale=8).collect()

    x = [[int(np.floor(8 * v)) for v in row] for row in vectors]
    nearest, centroids = brute_clusters(x, x[:7], 3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = Counter()
    for distance, i in nearest:
        inertia[i] += distance
    expected = [(i if i else None, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, (d, c) in enumerate(nearest)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_clusters_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    few = centroid_clusters(table, F.col("vec_id"), clusters=5, rounds=2, dimensions=2).collect()
    assert [(r.cluster, r.distance) for r in few] == [(0, 0), (0, 0)]
    assert centroid_clusters(table.limit(0), F.col("vec_id"), 5, 2, 2).count() == 0
    huge = spark.createDataFrame([(1, [1e30, 2.0])], table.schema)
    with pytest.raises(Exception, match="after scaling"):
        centroid_clusters(huge, F.col("vec_id"), 5, 2, 2).count()


def scanned(spark, texts):
    docs = spark.createDataFrame([(i, text, None, None, None, None) for i, text in enumerate(texts)], DOCS)
    return {r.doc_id: r for r in license_scan(docs, license_templates.PHRASES, license_templates.NOTICES).collect()}


def test_exact_phrases_equal_a_search_at_every_word(spark):
    pick = random.Random(2)
    words = ["Under", "the", "MIT", "license", "apache", "License,", "VERSION", "2", "cc", "by", "nc", "BY-NC", "é"]
    texts = [" ".join(pick.choices(words, k=400)) for _ in range(40)] + [None, "", "under the mit license" * 2]
    found = scanned(spark, texts)
    for i, text in enumerate(texts):
        plain = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        starts = [(k, label) for k in range(len(plain)) for label, phrase in license_templates.PHRASES
                  if plain[k:k + len(phrase.split())] == phrase.split()]
        expected = (len(plain), len(starts), min(starts)[0] if starts else None, max(starts)[0] if starts else None,
                    ",".join(sorted({label for _, label in starts})))
        assert (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) == expected


def test_notices_are_found_whole_or_changed_but_not_shuffled(spark):
    filler = " ".join(f"w{i}" for i in range(3000))
    texts, labels = [], []
    for label, text, _ in license_templates.NOTICES:
        words = text.split()
        texts += [f"{filler} {text} {filler}", f"{filler} {' '.join(words[::-1])}"]
        labels += [label, None]
    mit = next(text for label, text, _ in license_templates.NOTICES if label == "mit").split()
    texts += [" ".join(mit[:20] + ["indeed"] + mit[20:40] + mit[42:]), "the software is granted to any person free of charge"]
    found = scanned(spark, texts)
    for i, label in enumerate([*labels, "mit", None]):
        assert (label in found[i].labels.split(",")) if label else found[i].labels == "", (i, label, found[i])
        assert (found[i].score > 0.6) == bool(label) and 0 <= found[i].score <= 1


def test_license_scan_of_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert license_scan(docs, license_templates.PHRASES, license_templates.NOTICES).count() == 0
    assert variants(docs).count() == 0
