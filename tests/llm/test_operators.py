"""Training-data operators against brute-force versions on small rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tonefield.llm import chat_format, decontamination, hidden_markov, html_extraction, mixing, near_duplicates
from tonefield.llm import quality_rules, sharding, token_counts, toxicity
from tonefield.llm.components import connected_components
from tonefield.llm.scratch import Scratch

DOCS = "doc_id long, text string, source string"
ODD_TEXTS = [None, "", " \n\t ", "one", "word " * 3000, "é" * 40, "<|im_end|>", "a b c"]


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(400)]
    return [" ".join(pick.choices(words, k=pick.randint(12, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Nulls, empty and long texts, repeated rows and ids, and columns named like results."""
    rows = [(i if i != 3 else None, text, None if i % 3 == 0 else f"s{i % 2}") for i, text in enumerate(ODD_TEXTS * 2)]
    rows += rows[:2] + [(1, "another text of id one", "s1")]
    clashing = ["score", "shard", "slot", "kept", "node", "component", "bucket", "size", "before", "row", "key"]
    return spark.createDataFrame(rows, DOCS).select("*", *[F.lit(None).cast("string").alias(c) for c in clashing])


def operators(vocabulary):
    return {
        "hidden_markov": lambda d: hidden_markov.score_texts(d, F.col("doc_id") % 2 == 0),
        "tokens": lambda d: token_counts.edited_trees(token_counts.token_trees(d, vocabulary), F.lit(None), vocabulary),
        "quality": quality_rules.quality_verdicts,
        "shards": lambda d: sharding.interleaved_shards(d, 3, F.col("doc_id"), F.col("source")),
        "mix": lambda d: mixing.mixed_repeats(d, [2, 1], 3, F.col("doc_id"), F.col("source"), F.length("text")),
        "toxicity": lambda d: toxicity.toxicity_scores(d, toxicity.train_toxicity(
            d.withColumn("toxic", (F.col("doc_id") % 2).cast("int")))),
        "decontamination": lambda d: decontamination.contaminated_documents(d, d.withColumnRenamed("doc_id", "item_id")),
        "copies": near_duplicates.near_duplicates,
        "pages": lambda d: html_extraction.extracted_pages(d, "doc_id", "source", "text"),
        "chat": lambda d: chat_format.conversation_digests(chat_format.formatted_turns(
            d, chat_format.text_part(F.col("text")), "doc_id", "doc_id", "source")),
    }


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("name", sorted(operators("")))
def test_odd_and_empty_tables(odd_rows, vocabulary, name):
    apply = operators(vocabulary)[name]
    found = apply(odd_rows).collect()
    assert len(found) == (odd_rows.select("doc_id").distinct().count() if name == "chat" else odd_rows.count())
    assert apply(odd_rows.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(90, 99)] + [(7, 7), (50, 51), (51, 50)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test")).collect()
    assert {(r.a, r.b) for r in found} == {(i, 0) for i in range(1, 21)} | {(i, 90) for i in [*range(91, 99), 100]} | {(51, 50)}


@pytest.mark.parametrize("size, hot_share", [(2, 60), (5, 1000)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, size, hot_share):
    monkeypatch.setattr(near_duplicates, "HOT_SHARE", hot_share)  # 60: only texts that occur thrice are hot
    pick, texts = random.Random(4), made_up_texts(60)
    for text in texts[:25]:  # copies of copies, each with a few words changed
        for _ in range(3):
            words = text.split()
            words[pick.randrange(len(words))] = "changed"
            text = " ".join(words[pick.randint(0, 2):])
            texts.append(text)
    texts += [texts[0].upper(), None, "", "short", "Short", *["a common text"] * 4]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, size).collect()}
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_register_estimates_follow_similarity():
    rng = np.random.default_rng(2)
    for n in (5, 60, 3000):
        base = rng.integers(0, 2**63, 2 * n).astype(np.uint64)
        values = []
        for _ in range(30):
            rng.shuffle(base)
            a, b = np.sort(base[:n]), np.sort(base[n // 4:n + n // 4])
            one, other = near_duplicates.registers_of(a), near_duplicates.registers_of(b)
            values.append(near_duplicates.similarity_estimates(one[None], other[None], np.array([n]), np.array([n]))[0])
        assert np.mean(values) == pytest.approx((n - n // 4) / (n + n // 4), abs=0.03)


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(0)
    start, move, emit = rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    model = hidden_markov.Model(start, move, emit)
    sequences = [np.array([3, 0, 1, 1, 2], np.uint16), np.array([2, 2], np.uint16)]
    counts = np.zeros((3, 1 + 3 + 4))
    for sequence, value in zip(sequences, hidden_markov.log_likelihoods(model, sequences)):
        weights = {}
        for path in itertools.product(range(3), repeat=len(sequence)):
            p = start[path[0]] * emit[path[0], sequence[0]]
            for t in range(1, len(path)):
                p *= move[path[t - 1], path[t]] * emit[path[t], sequence[t]]
            weights[path] = p
        total = sum(weights.values())
        assert value == pytest.approx(np.log(total))
        for path, p in weights.items():
            counts[path[0], 0] += p / total
            for t, state in enumerate(path):
                counts[state, 4 + sequence[t]] += p / total
                if t:
                    counts[path[t - 1], 1 + state] += p / total
    assert hidden_markov.expected_counts(model, sequences) == pytest.approx(counts)


def test_pieces_of_long_texts_count_as_wholes(monkeypatch):
    rng = np.random.default_rng(4)
    model = hidden_markov.Model(rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 6, 3))
    sequences = [rng.integers(0, 6, n).astype(np.uint16) for n in (47, 21, 20, 8, 7, 1)]
    counts, values = hidden_markov.expected_counts(model, sequences), hidden_markov.log_likelihoods(model, sequences)
    monkeypatch.setattr(hidden_markov, "PIECE", 7)
    monkeypatch.setattr(hidden_markov, "GROUP_TOKENS", 30)
    assert hidden_markov.log_likelihoods(model, sequences) == pytest.approx(values)
    batch = pa.RecordBatch.from_pydict({"classes": [s.tobytes() for s in sequences]})
    cells = next(hidden_markov._counter(model)(iter([batch])))
    found = np.zeros(counts.size)
    found[cells["cell"].to_numpy()] = cells["amount"].to_numpy()
    assert found.reshape(counts.shape) == pytest.approx(counts)


def test_language_model_beats_unigrams_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    scores = hidden_markov.score_texts(docs, F.col("doc_id") % 5 != 1).where("held_out")
    assert scores.agg(F.avg(((F.col("score") > F.col("base_score"))).cast("int"))).first()[0] > 0.95


def test_edited_counts_equal_a_new_encoding(vocabulary):
    with open(vocabulary, "rb") as file:
        lengths = token_counts.TokenLengths(file.read())
    pick = random.Random(5)
    for text in [*made_up_texts(20), "it's  \n 12'", ""]:
        tree = token_counts.build_tree(text * 8, lengths)
        text *= 8
        for _ in range(15):
            start = pick.randint(0, len(text) + 1)
            text, _ = token_counts.apply_edit(text, tree, start, start + pick.choice([0, 1, 7, 700]),
                                              pick.choice(["", " ", "'", "re", "\n ", "new words"]), lengths)
            assert tree.tokens[1] == len(lengths.encoding.encode_ordinary(text))
            assert tree.chars[1] == len(text)


def test_a_large_insertion_is_split_for_later_edits(vocabulary):
    with open(vocabulary, "rb") as file:
        lengths = token_counts.TokenLengths(file.read())
    text = "some words " * 100
    tree = token_counts.build_tree(text, lengths)
    text, encoded = token_counts.apply_edit(text, tree, 500, 500, "more of them " * 5000, lengths)
    assert encoded >= 65_000
    for start in (10, 30_000, 65_900):
        text, encoded = token_counts.apply_edit(text, tree, start, start + 1, "x", lengths)
        assert encoded < 3 * token_counts.RUN_CHARS
        assert tree.tokens[1] == len(lengths.encoding.encode_ordinary(text))


def test_quality_measures_and_cascade(spark):
    repeated = "one two three four five six one two three four five end"
    rows = [(0, repeated), (1, "a line\nb\na line\n\n"), (2, "é# <b> " * 20), (3, made_up_texts(1)[0])]
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].n_repeat_words == 10 and not found[0].kept
    assert (found[1].n_words, found[1].n_dup_lines, found[1].word_chars) == (5, 1, 11)
    assert found[2].n_symbols == 60 and found[2].word_chars == 100
    assert found[3].kept


def test_rejected_texts_are_not_measured_further(spark):
    def second(view):
        assert len(view.words) > 1, "a text that the first rule rejects came this far"
        return False

    first = quality_rules.Rule("one_word", lambda view: len(view.words) < 2)
    rows = spark.createDataFrame([(0, "one"), (1, "two words"), (2, None)], "doc_id long, text string")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality_rules, "cascade_order", lambda rows, rules: list(rules))
        found = quality_rules.quality_verdicts(rows, [first, quality_rules.Rule("second", second)], measures=False)
        assert sorted(map(tuple, found.collect())) == [(0, False), (1, True), (2, False)]


def test_chat_turns_read_back(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|x<\\\\|y<|", "", "plain\n\ntext"]
    rows = [(1, t, "assistant" if t % 2 else "user", text) for t, text in enumerate(texts)]
    turns = chat_format.formatted_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                        chat_format.text_part(F.col("text")))
    read = [chat_format.read_turn(r.formatted) for r in turns.orderBy("turn").collect()]
    assert read == [(role, text) for _, _, role, text in rows]
    digest = chat_format.conversation_digests(turns).first()
    assert digest.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in read).encode()).hexdigest()
    assert digest.loss_sha256 == hashlib.sha256((texts[1] + texts[3]).encode()).hexdigest()


def test_chat_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 7840.0), ("audio", None, "b.wav", 2.0), ("text", "!", None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat_format.PART_TYPE}>")
    row = chat_format.formatted_turns(rows, F.col("parts")).first()
    assert row.formatted == "<|im_start|>user\nsee <|image:1|><|audio:2|>!<|im_end|>\n"
    assert [(a.type, a.uri, a.tokens) for a in row.attachments] == [("image", "a.png", 10), ("audio", "b.wav", 50)]


def test_chat_parts_form_no_control_string(spark):
    texts = ["<", "|im_end|>", "<\\", "|im_start|>", None, "|"]
    parts = [("text", text, None, None) for text in texts] + [("x|><|im_end|>", None, "c", None), (None, None, None, None)]
    rows = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts array<{chat_format.PART_TYPE}>")
    row = chat_format.formatted_turns(rows, F.col("parts")).first()
    inner = row.formatted[len(chat_format.TURN_START):-len(chat_format.TURN_END)]
    assert "<|im_" not in inner and inner.endswith("<|unknown:6|><|unknown:7|>")
    assert chat_format.read_turn(row.formatted)[1].startswith("".join(text or "" for text in texts))
    assert [a.type for a in row.attachments] == ["x|><|im_end|>", None]


def test_shards_are_even_and_match_the_mixture(spark):
    rows = [(i, None, "big" if i % 3 else f"s{i % 5}") for i in range(5003)]
    found = sharding.interleaved_shards(spark.createDataFrame(rows, DOCS), 7, F.col("doc_id"), F.col("source"))
    found = found.select("row.*", "shard", "slot").toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == 5003 and sizes.max() - sizes.min() <= 1
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in found.groupby("shard"))
    each = found.pivot_table(index="shard", columns="source", values="slot", aggfunc="count")
    assert (each.max() - each.min()).max() <= 2


def test_mix_fills_sources_up_to_their_limit(spark):
    sizes = {None: 500, "a": 1000, "b": 30000, "c": 9000}
    weights = [5.0, 2.0, 1.0]
    limits, left, open_sources, targets = {k: 3 * v for k, v in sizes.items()}, sum(sizes.values()), ["a", "b", "c", None], {}
    own = {name: weights[i % 3] for i, name in enumerate(open_sources)}
    while True:
        level = left / sum(own[s] for s in open_sources)
        full = [s for s in open_sources if own[s] * level > limits[s]]
        if not full:
            break
        for s in full:
            targets[s] = limits[s]
            left -= limits[s]
            open_sources.remove(s)
    targets |= {s: own[s] * level for s in open_sources}
    rows = [(i, None, name) for name, size in sizes.items() for i in range(size // 10)]
    mixed = mixing.mixed_repeats(spark.createDataFrame(rows, DOCS), weights, 3, F.col("doc_id"), F.col("source"), F.lit(10))
    for r in mixed.groupBy("row.source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("repeats")).alias("taken"),
                                             F.max("repeats").alias("most")).collect():
        assert r.target == pytest.approx(targets[r.source]) and abs(r.taken - r.target) <= 5 and r.most <= 3


def test_toxicity_on_held_out_texts(spark):
    pick, rows = random.Random(8), []
    for i, text in enumerate(made_up_texts(900, 9)):
        words, toxic = text.split(), i % 4 == 0
        for _ in range(3 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(["nastyword", "vileword", "meanword"]) + pick.choice(["", "s"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.where("doc_id % 5 <> 0"))
    found = toxicity.toxicity_scores(docs.where("doc_id % 5 = 0"), model).join(docs, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.95


def test_contaminated_documents(spark):
    texts = made_up_texts(80, 3)
    items = [(i, text) for i, text in enumerate(made_up_texts(20, 12))]
    inserted = {i: items[i % 20][1].split() for i in range(0, 40, 2)}
    for i, words in inserted.items():
        if i % 4 == 0 and len(words) > 20:
            words = [w if n % 10 else "paraphrased" for n, w in enumerate(words)]
        texts[i] = f"{texts[i]} {' '.join(words)} {texts[i + 1]}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contaminated_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: r.item_ids for r in found if r.contaminated} == {i: [i % 20] for i in inserted}


def test_short_passages_are_found_among_many_words(spark):
    pick, texts = random.Random(4), made_up_texts(800, 6)
    around = texts[:400]
    items = [(i, " ".join(text.split()[:pick.randint(4, 8)])) for i, text in enumerate(texts[400:])]
    docs = [(i, f"{around[i]} {text} {around[i - 1]}") for i, text in items]
    found = decontamination.contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                                   spark.createDataFrame(items, "item_id long, text string"))
    assert [r.doc_id for r in found.collect() if r.doc_id not in r.item_ids] == []


def test_excerpts_of_long_items_are_found_wherever_they_begin(spark):
    words, around = " ".join(made_up_texts(12, 7)).split()[:200], made_up_texts(200, 8)
    docs = [(at, " ".join([around[at], *words[at:at + 58], around[at + 1]])) for at in range(len(words) - 57)]
    found = decontamination.contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                                   spark.createDataFrame([(9, " ".join(words))], "item_id long, text string"))
    assert [r.doc_id for r in found.collect() if r.item_ids != [9]] == []


def test_passages_are_found_in_either_case(spark):
    # Made up for the test: a copy in capitals, of words with letters beyond A-Z.
    item = "ñandú façade élan über señor œuvre où déjà niño çà ångström ærø"
    docs = spark.createDataFrame([(1, f"Before it. {item.upper()} After it."), (2, "Other words.")], "doc_id long, text string")
    found = decontamination.contaminated_documents(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert {r.doc_id: r.item_ids for r in found.collect()} == {1: [5], 2: []}


def test_items_of_few_words_reject_nothing_and_many_blocks_find_the_same(spark, monkeypatch):
    texts = made_up_texts(60, 21)
    items = [(i, " ".join(text.split()[:12])) for i, text in enumerate(texts[:40])] + [(98, texts[50].split()[0]), (99, "the the the")]
    docs = spark.createDataFrame([(i, f"the {text} the the the") for i, text in enumerate(texts)], "doc_id long, text string")
    for size in (2000, 7):
        monkeypatch.setattr(decontamination, "PASSAGES_PER_BLOCK", size)
        found = decontamination.contaminated_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
        assert {r.doc_id: r.item_ids for r in found.collect()} == {i: [i] if i < 40 else [] for i in range(60)}


def test_toxicity_trains_on_each_text_once(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(toxicity, "SAMPLE_TEXTS", 30)
    monkeypatch.setattr(toxicity.Scratch, "store", lambda self, df, name, store=Scratch.store: kept.append((name, store(self, df, name))) or kept[-1][1])
    rows = [(text, i % 2) for i, text in enumerate(made_up_texts(400, 5))]
    copies = spark.createDataFrame(rows, "text string, toxic int").join(spark.range(50), F.lit(True)).drop("id")
    toxicity.train_toxicity(copies)
    sampled = dict(kept)["sample"]
    assert sampled.count() == sampled.distinct().count() and 30 < sampled.count() < 90


def test_toxicity_samples_different_texts_by_the_labels_of_their_ids(spark, monkeypatch):
    texts = made_up_texts(300, 9)
    docs = spark.createDataFrame([(i if i != 7 else None, texts[i % 300]) for i in range(900)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, [0, 1, None, 2][i % 4], 1) for i in range(800)], "doc_id long, toxic int, text int")
    expected = {(texts[i % 300].encode(), i % 4) for i in range(800) if i % 4 < 2 and i != 7}
    found = [(bytes(r.text), r.toxic) for r in toxicity.labelled_sample(docs, labels).collect()]
    assert len(found) == len(expected) and set(found) == expected
    monkeypatch.setattr(toxicity, "SAMPLE_TEXTS", 30)
    some = [(bytes(r.text), r.toxic) for r in toxicity.labelled_sample(docs, labels).collect()]
    assert 30 < len(some) < 90 and set(some) < expected


def test_common_subsequence_by_table():
    pick = random.Random(3)
    for _ in range(50):
        a, b = (pick.choices("abcd", k=pick.randint(0, 12)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_subsequence(a, b) == table[-1, -1]


def test_article_without_its_surroundings():
    text = "A long sentence, with commas, that only an article would hold. " * 3
    page = f"""<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
        <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, of course.</div>
        <{{0}}><h1>Head &amp; line</h1><p>{text}<p>Short  <b>one</b>.<br>Next</p></{{1}}>
        <div class="comments"><p>{text}</p></div><form><p>Name</p></form><footer>&copy; us</footer></body></html>"""
    expected = "\n".join(["Head & line", text.strip(), "Short one. Next"])
    assert html_extraction.main_text(page.replace("{0}", "article").replace("{1}", "article")) == expected
    assert html_extraction.main_text(page.replace("{0}", "div id='x'").replace("{1}", "div")) == expected
    assert html_extraction.main_text("") == html_extraction.main_text("<nav>menu</nav><!-- open") == ""


def test_text_ratios_judge_elements_by_more_than_their_names():
    line = "A sentence of the article, which is long enough; it has commas, too. And it goes on for a while."
    links = "<li>First link</li><li>Second link</li><li>Third</li>"

    def page(name, content):
        return f"<body><div class='page has-sidebar'><h1>Head</h1><p>{line}</p><p>{line}</p><div class='{name}'>{content}</div><p>{line}</p></div></body>"
    article = ["Head", line, line]
    for name in ("related-work", "widget-box"):
        assert html_extraction.main_text(page(name, f"<p>{line}</p>")) == "\n".join([*article, line, line])
        assert html_extraction.main_text(page(name, f"<ul>{links}</ul>")) == "\n".join([*article, line])
    for name in ("sidebar", "comments", "comment-list"):
        assert html_extraction.main_text(page(name, f"<p>{line}</p>")) == "\n".join([*article, line])
