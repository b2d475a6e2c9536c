"""Filing-language drift between a filing and its prior comparable filing.

All pairwise token measures come from one relational plan: per-section term
counts (explode + grouped count), a full outer join of the two sections'
terms per pair, and one grouped aggregate.  Cosine, Jaccard, weighted
Jaccard and the change ratio are projections of that aggregate, so every
measure of a pair sums over the same rows in the same order (identical
bodies give a cosine of exactly 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonefield.functions.text import VOWEL_RUN_PATTERN, WORD_PATTERN, sentences, strip_unicode, tokens
from tonefield.operators import filings as fl
from tonefield.operators.joins import broadcast_if_small
from tonefield.operators.lexicon import category_counts, category_terms
from tonefield.operators.ordering import equal_tiles, seeded_hash
from tonefield.session import cut_lineage

PAIR_KEY = ["filing_id", "section"]
# Section weights of the weighted filing drift.
SECTION_WEIGHTS = {"mdna": 1.0, "risk_factors": 0.8, "legal": 0.6, "business": 0.4, "exhibits": 0.0}
MINHASH_FUNCTIONS = 128
# Modulus of the min-hash family: the Mersenne prime 2^31 - 1.
MINHASH_PRIME = 2_147_483_647


def term_counts(sec_tokens: DataFrame) -> DataFrame:
    """(section_id, term, cnt)."""
    return (sec_tokens.select("section_id", F.explode("tokens").alias("term"))
            .groupBy("section_id", "term").agg(F.count(F.lit(1)).alias("cnt")))


def _pair_terms(spairs: DataFrame, weights: DataFrame, value: str) -> DataFrame:
    """Full outer join of the two sections' term values per pair: (key, term, v1, v2).

    The terms outgrow the files they come from many times, so they are never broadcast."""
    cur = spairs.select(*PAIR_KEY, "cur_section_id").join(
        weights.select(F.col("section_id").alias("cur_section_id"), "term", F.col(value).alias("v1")).hint("merge"),
        "cur_section_id").drop("cur_section_id")
    prior = spairs.select(*PAIR_KEY, "prior_section_id").join(
        weights.select(F.col("section_id").alias("prior_section_id"), "term", F.col(value).alias("v2")).hint("merge"),
        "prior_section_id").drop("prior_section_id")
    return cur.join(prior, [*PAIR_KEY, "term"], "full_outer")


def _pair_aggregate(pt: DataFrame) -> DataFrame:
    v1, v2 = F.coalesce("v1", F.lit(0)), F.coalesce("v2", F.lit(0))
    return pt.groupBy(*PAIR_KEY).agg(
        F.sum(v1 * v2).alias("dot"), F.sum(v1 * v1).alias("s1"), F.sum(v2 * v2).alias("s2"),
        F.sum(F.least(v1, v2)).alias("smin"), F.sum(F.greatest(v1, v2)).alias("smax"),
        F.count_if(F.col("v1").isNotNull() & F.col("v2").isNotNull()).alias("both"),
        F.count(F.lit(1)).alias("either"),
        F.sum(F.greatest(v1 - v2, F.lit(0))).alias("added"),
        F.sum(F.greatest(v2 - v1, F.lit(0))).alias("deleted"),
        F.sum(v1).alias("n1"), F.sum(v2).alias("n2"),
    )


def _cosine_drift(s1: Column, s2: Column, dot: Column) -> Column:
    cos = dot / F.sqrt(s1 * s2)
    return F.when((s1 > 0) & (s2 > 0), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - cos)))


class DriftInputs:
    """Kept sections, comparable pairs and section pairs of one filing table."""

    def __init__(self, sections: DataFrame, mode: str = "last_filed"):
        # Every measure reads the kept sections several times; clean and
        # materialise them once per run.
        self.kept = cut_lineage(fl.kept_sections(sections, mode))
        self.filings = fl.kept_filings(self.kept)
        self.pairs = fl.prior_comparable_pairs(self.filings)
        self.section_pairs = fl.section_pairs(self.kept, self.pairs)
        self.tokens = fl.section_tokens(self.kept)
        self.counts = term_counts(self.tokens)


def count_measures(d: DriftInputs) -> DataFrame:
    """Per section pair: count cosine drift, Jaccard, weighted Jaccard, change ratio."""
    agg = _pair_aggregate(_pair_terms(d.section_pairs, d.counts, "cnt"))
    out = d.section_pairs.select(*PAIR_KEY, "prior_filing_id").join(agg, PAIR_KEY, "left")
    n1, n2 = F.coalesce("n1", F.lit(0)), F.coalesce("n2", F.lit(0))
    return out.select(
        *PAIR_KEY, "prior_filing_id",
        _cosine_drift(F.col("s1"), F.col("s2"), F.col("dot")).alias("count_drift"),
        F.when(n1 + n2 > 0, F.col("both") / F.col("either")).alias("jaccard"),
        F.when(n1 + n2 > 0, F.col("smin") / F.col("smax")).alias("weighted_jaccard"),
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted"),
        F.when(n1 + n2 > 0, F.lit(1.0) - (F.col("added") + F.col("deleted")) / (n1 + n2)).alias("change_ratio"),
    )


def tfidf_weights(d: DriftInputs, min_df: int = 5, max_df_share: float = 0.95) -> DataFrame:
    """(section_id, term, w) with w = (1 + ln count) * (ln((1+N)/(1+df)) + 1) over
    the vocabulary of terms in at least ``min_df`` and at most ``max_df_share * N`` sections."""
    n_docs = d.kept.count()
    df = d.counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    vocab = df.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df_share * n_docs)))
    idf = vocab.select("term", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1).alias("idf"))
    return (d.counts.join(broadcast_if_small(idf), "term")
            .select("section_id", "term", ((F.lit(1.0) + F.log("cnt")) * F.col("idf")).alias("w")))


def cosine_drift(section_pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Per section pair: 1 - cosine of the term weights ``w`` (null when either has none)."""
    agg = _pair_aggregate(_pair_terms(section_pairs, weights, "w"))
    out = section_pairs.select(*PAIR_KEY, "prior_filing_id").join(agg, PAIR_KEY, "left")
    return out.select(*PAIR_KEY, "prior_filing_id",
                      _cosine_drift(F.col("s1"), F.col("s2"), F.col("dot")).alias("drift"))


def tfidf_drift(d: DriftInputs, min_df: int = 5, max_df_share: float = 0.95) -> DataFrame:
    """Per section pair: 1 - cosine of sublinear TF-IDF vectors (null when either is empty)."""
    return cosine_drift(d.section_pairs, tfidf_weights(d, min_df, max_df_share))


def _minhash_coefficients(n_hashes: int, seed: int) -> list[tuple[int, int]]:
    """(a, b) pairs of the universal hash family h -> (a * h + b) mod p."""
    import numpy as np
    rng = np.random.default_rng(seed)
    a = rng.integers(1, MINHASH_PRIME, n_hashes)
    b = rng.integers(0, MINHASH_PRIME, n_hashes)
    return [(int(x), int(y)) for x, y in zip(a, b)]


def minhash_signatures(sec_tokens: DataFrame, n_hashes: int = MINHASH_FUNCTIONS, seed: int = 1) -> DataFrame:
    """(section_id, sig): per hash function the minimum hash over distinct tokens.

    Each distinct token of a section is hashed to [0, p) once; the
    ``n_hashes`` functions are (a * h + b) mod p with p = 2^31 - 1 (every
    product stays below 2^62).  The minima are one grouped aggregate of
    ``n_hashes`` ``min`` columns: generated code, combined map-side, so a
    section reaches the shuffle as one row.  Sections without tokens get
    no row."""
    prime = F.lit(MINHASH_PRIME).cast("long")
    hashed = (sec_tokens.select("section_id", F.explode(F.array_distinct(F.col("tokens"))).alias("_t"))
              .select("section_id", F.pmod(F.xxhash64("_t"), prime).alias("_h")))
    coeffs = _minhash_coefficients(n_hashes, seed)
    mins = [F.min(F.pmod(F.lit(a).cast("long") * F.col("_h") + F.lit(b).cast("long"), prime)).alias(f"_m{i}")
            for i, (a, b) in enumerate(coeffs)]
    return hashed.groupBy("section_id").agg(*mins).select(
        "section_id", F.array(*[F.col(f"_m{i}") for i in range(n_hashes)]).alias("sig"))


def minhash_drift(d: DriftInputs, n_hashes: int = MINHASH_FUNCTIONS) -> DataFrame:
    """Per section pair: the share of hash functions whose minima agree, an
    estimate of the token-set Jaccard similarity (0 when one side has no
    tokens, null when neither has)."""
    sigs = minhash_signatures(d.tokens, n_hashes)
    sigs = sigs.hint("merge")  # a kilobyte a row: too large to broadcast
    sp = (d.section_pairs
          .join(sigs.select(F.col("section_id").alias("cur_section_id"), F.col("sig").alias("s1")),
                "cur_section_id", "left")
          .join(sigs.select(F.col("section_id").alias("prior_section_id"), F.col("sig").alias("s2")),
                "prior_section_id", "left"))
    agree = F.size(F.filter(F.zip_with("s1", "s2", lambda a, b: a == b), lambda x: x))
    empty = F.col("s1").isNull() & F.col("s2").isNull()
    one_empty = F.col("s1").isNull() | F.col("s2").isNull()
    est = F.when(empty, F.lit(None).cast("double")).when(one_empty, F.lit(0.0)).otherwise(agree / F.lit(float(n_hashes)))
    return sp.select(*PAIR_KEY, est.alias("est_jaccard"))


def section_weighted_drift(drift: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Per filing: sum(w * drift) / sum(w) over sections with drift and positive weight."""
    weights = weights or SECTION_WEIGHTS
    wmap = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    rows = (drift.where(F.col("drift").isNotNull())
            .withColumn("w", F.coalesce(F.try_element_at(wmap, F.col("section")), F.lit(0.0)))
            .where(F.col("w") > 0))
    return rows.groupBy("filing_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_sections"),
        (F.sum(F.col("w") * F.col("drift")) / F.sum("w")).alias("drift_weighted"))


def _pair_delta(per_filing: DataFrame, pairs: DataFrame, cols: list[str]) -> DataFrame:
    prior = per_filing.select(F.col("filing_id").alias("prior_filing_id"),
                              *[F.col(c).alias(f"prior_{c}") for c in cols])
    return (pairs.select("filing_id", "prior_filing_id").join(per_filing, "filing_id")
            .join(prior, "prior_filing_id"))


def category_deltas(d: DriftInputs, prepared_lexicon: DataFrame) -> DataFrame:
    """Per filing with a prior comparable and category: share, delta vs prior,
    L2 norm of the deltas and the weak-minus-strong modal shift."""
    terms = category_terms(prepared_lexicon)
    cats = sorted(row["category"] for row in terms.select("category").distinct().collect())
    hits = [F.coalesce(F.try_element_at("hits", F.lit(c)), F.lit(0)) for c in cats]
    shares = category_counts(d.tokens, terms, ["filing_id"]).select("filing_id", *[
        F.when(F.col("n") > 0, hit / F.col("n")).otherwise(F.lit(0.0)).alias(f"sh_{i}") for i, hit in enumerate(hits)])
    joined = _pair_delta(shares, d.pairs, [f"sh_{i}" for i in range(len(cats))])
    deltas = {c: F.col(f"sh_{i}") - F.col(f"prior_sh_{i}") for i, c in enumerate(cats)}
    l2 = F.sqrt(sum((dlt * dlt for dlt in deltas.values()), F.lit(0.0)))
    modal = (deltas.get("weak_modal", F.lit(0.0)) - deltas.get("strong_modal", F.lit(0.0)))
    items = [F.struct(F.lit(c).alias("category"), F.col(f"sh_{i}").alias("share"), deltas[c].alias("delta"))
             for i, c in enumerate(cats)]
    return joined.select("filing_id", l2.alias("l2_delta"), modal.alias("modal_shift"),
                         F.explode(F.array(*items)).alias("_c")).select(
        "filing_id", "_c.category", "_c.share", "_c.delta", "l2_delta", "modal_shift")


def readability(d: DriftInputs) -> DataFrame:
    """Per filing: log text size and the Fog index of the filing text."""
    texts = fl.filing_texts(d.kept)
    tok = tokens(F.col("text"))
    words = F.filter(tok, lambda t: t.rlike(WORD_PATTERN))
    complex_words = F.size(F.filter(words, lambda w: F.size(F.regexp_extract_all(w, F.lit(VOWEL_RUN_PATTERN), 0)) >= 3))
    n_words = F.size(words)
    n_sent = F.size(sentences(F.col("text")))
    fog = F.when(n_words > 0, F.lit(0.4) * (n_words / n_sent + F.lit(100.0) * complex_words / n_words))
    return texts.select("filing_id", "cik", "fiscal_year", "filed_at", fog.alias("fog"),
                        F.log(F.length("text").cast("double")).alias("log_size"))


def readability_change(d: DriftInputs) -> DataFrame:
    per = readability(d)
    joined = _pair_delta(per.select("filing_id", "fog", "log_size"), d.pairs, ["fog", "log_size"])
    return joined.select("filing_id", "fog", (F.col("fog") - F.col("prior_fog")).alias("fog_delta"),
                         "log_size", (F.col("log_size") - F.col("prior_log_size")).alias("log_size_delta"))


def forward_looking_drift(d: DriftInputs, prepared_lexicon: DataFrame, category: str = "forward_looking") -> DataFrame:
    """Share of sentences that hold a term of ``category``, and its change between filings.

    The terms are joined to the sentences' tokens, so a lexicon may have any size."""
    terms = category_terms(prepared_lexicon).where(F.col("category") == category).select("term")
    texts = fl.filing_texts(d.kept).select("filing_id", sentences(F.col("text")).alias("sents"))
    forward = (texts.select("filing_id", F.posexplode("sents").alias("pos", "s"))
               .select("filing_id", "pos", F.explode(tokens(F.col("s"))).alias("term"))
               .join(terms, "term").groupBy("filing_id").agg(F.count_distinct("pos").alias("_hits")))
    per = texts.join(forward, "filing_id", "left").select(
        "filing_id", F.size("sents").cast("long").alias("n_sentences"), F.coalesce("_hits", F.lit(0)).alias("_fwd"))
    per = per.withColumn("fwd_share", F.when(F.col("n_sentences") > 0, F.col("_fwd") / F.col("n_sentences")))
    joined = _pair_delta(per.select("filing_id", "n_sentences", "fwd_share"), d.pairs, ["fwd_share"])
    return joined.select("filing_id", "n_sentences", "fwd_share",
                         (F.col("fwd_share") - F.col("prior_fwd_share")).alias("fwd_delta"))


def boilerplate_excision(d: DriftInputs, min_companies: int = 5) -> DataFrame:
    """Per kept section: sentences, boilerplate sentences (shared by sections
    of at least ``min_companies`` companies) and the body without them."""
    sents = d.kept.select("section_id", "cik", F.posexplode(sentences(F.col("body_clean"))).alias("pos", "s"))
    sents = sents.withColumn("s", strip_unicode(F.col("s")))
    shared = (sents.groupBy("s").agg(F.count_distinct("cik").alias("n_cik"))
              .where(F.col("n_cik") >= min_companies).select("s", F.lit(True).alias("bp")))
    marked = sents.join(broadcast_if_small(shared), "s", "left")
    per = marked.groupBy("section_id").agg(
        F.count(F.lit(1)).alias("n_sentences"),
        F.count_if(F.col("bp").isNotNull()).alias("n_boilerplate"),
        F.array_sort(F.collect_list(F.when(F.col("bp").isNull(), F.struct("pos", "s")))).alias("_keep"))
    # The remaining texts are joined by a sort, as they are far too large to broadcast.
    out = d.kept.select("section_id").join(per.hint("merge"), "section_id", "left")
    return out.select(
        "section_id", F.coalesce("n_sentences", F.lit(0)).cast("long").alias("n_sentences"),
        F.coalesce("n_boilerplate", F.lit(0)).cast("long").alias("n_boilerplate"),
        F.coalesce(F.array_join(F.transform("_keep", lambda x: x["s"]), " "), F.lit("")).alias("body_excised"))


def length_decile_baseline(weighted: DataFrame, read: DataFrame) -> DataFrame:
    rows = weighted.join(read.select("filing_id", "cik", "fiscal_year", "filed_at", "log_size"), "filing_id") \
        .where(F.col("drift_weighted").isNotNull() & F.col("log_size").isNotNull())
    rows = equal_tiles(rows, ["fiscal_year"], "log_size", "filing_id", 10, "length_decile")
    means = rows.groupBy("fiscal_year", "length_decile").agg(F.avg("drift_weighted").alias("decile_mean"))
    rows = rows.join(means, ["fiscal_year", "length_decile"])
    prev = Window.partitionBy("cik").orderBy("filed_at", "filing_id").rowsBetween(-3, -1)
    rows = rows.withColumn("baseline", F.avg("drift_weighted").over(prev))
    return rows.select("filing_id", F.col("length_decile").cast("int"), "decile_mean",
                       (F.col("drift_weighted") - F.col("decile_mean")).alias("drift_vs_decile"),
                       "baseline", (F.col("drift_weighted") - F.col("baseline")).alias("drift_vs_baseline"))


def with_zscores(df: DataFrame, group_col: str, scores: dict[str, str]) -> DataFrame:
    """Add the z-score of each value column (``scores``: new column -> value column) within
    its group, by the sample deviation; null where that is null or 0."""
    stats = df.groupBy(group_col).agg(
        *[F.avg(v).alias(f"_mean_{z}") for z, v in scores.items()],
        *[F.stddev_samp(v).alias(f"_sd_{z}") for z, v in scores.items()])
    return df.join(stats, group_col).select(*df.columns, *[
        F.when(F.col(f"_sd_{z}") != 0, (F.col(v) - F.col(f"_mean_{z}")) / F.col(f"_sd_{z}")).alias(z)
        for z, v in scores.items()])


def placebo_pairs(filings: DataFrame, order: Column) -> DataFrame:
    """Re-pair each company's filings in another order: each filing gets the
    previous filing of that order as its placebo prior."""
    w = Window.partitionBy("cik").orderBy(order, "filing_id")
    return (filings.withColumn("prior_filing_id", F.lag("filing_id").over(w))
            .where(F.col("prior_filing_id").isNotNull())
            .select("filing_id", "prior_filing_id", "cik"))


def placebo_drift(d: DriftInputs, seed: int = 7) -> DataFrame:
    """TF-IDF section drift over seeded random re-pairings of each company's filings."""
    pairs = placebo_pairs(d.filings, seeded_hash(seed, F.col("filing_id")))
    drift = cosine_drift(fl.section_pairs(d.kept, pairs), tfidf_weights(d))
    return drift.select(*PAIR_KEY, F.col("prior_filing_id").alias("placebo_prior_filing_id"),
                        F.col("drift").alias("placebo_drift"))


def section_embeddings(d: DriftInputs, vector_size: int = 128, min_count: int = 5, seed: int = 42) -> DataFrame:
    """(section_id, filing_id, section, emb): a random projection of each kept section's
    TF-IDF vector, which keeps the angles between sections.  Terms of fewer than ``min_count``
    sections are left out.

    A term adds its weight to each component with a sign that a hash of the term gives, so no
    vocabulary is trained or sent around.  Weights are summed as whole numbers: the result is
    the same however the rows are spread."""
    hashes = [F.xxhash64(F.lit(seed + k), "term") for k in range(-(-vector_size // 64))]
    weighted = tfidf_weights(d, min_count).select("section_id", F.round(F.col("w") * (1 << 20)).cast("long").alias("w"),
                                       *[h.alias(f"_h{k}") for k, h in enumerate(hashes)])

    def component(i: int) -> Column:
        bit = F.shiftrightunsigned(f"_h{i // 64}", i % 64).bitwiseAND(F.lit(1))
        return F.sum(F.when(bit == 1, F.col("w")).otherwise(-F.col("w")))
    sums = weighted.groupBy("section_id").agg(*[component(i).alias(f"_c{i}") for i in range(vector_size)])
    vectors = sums.select("section_id", F.array(*[F.col(f"_c{i}").cast("double") for i in range(vector_size)]).alias("emb"))
    return d.kept.select("section_id", "filing_id", "section").join(vectors.hint("merge"), "section_id")


def filing_embeddings(sections: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """(filing_id, emb): section-weighted mean of the section embeddings.
    Sections with weight 0 or an all-zero embedding (no known word) are left out."""
    weights = weights or SECTION_WEIGHTS
    wmap = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    rows = (sections.withColumn("_w", F.coalesce(F.try_element_at(wmap, F.col("section")), F.lit(0.0)))
            .where((F.col("_w") > 0) & F.exists("emb", lambda v: v != 0)))
    dim = F.size(F.first("emb"))
    sums = rows.groupBy("filing_id").agg(
        F.sum("_w").alias("_wsum"),
        dim.alias("_dim"),
        F.collect_list(F.struct("_w", "emb")).alias("_parts"))
    # A filing holds at most one row per section name, so the list is tiny.
    zero = F.array_repeat(F.lit(0.0), F.col("_dim"))
    total = F.aggregate("_parts", zero, lambda acc, p: F.zip_with(acc, p["emb"], lambda a, b: a + p["_w"] * b))
    return sums.select("filing_id", F.transform(total, lambda x: x / F.col("_wsum")).alias("emb"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def embedding_drift(d: DriftInputs, vector_size: int = 128, min_count: int = 5, seed: int = 42) -> DataFrame:
    """Per comparable pair: 1 - cosine of the section-weighted mean embeddings
    of the filing and its prior comparable filing (null when either has none)."""
    emb = filing_embeddings(section_embeddings(d, vector_size, min_count, seed)).hint("merge")
    prior = emb.select(F.col("filing_id").alias("prior_filing_id"), F.col("emb").alias("prior_emb"))
    pairs = (d.pairs.select("filing_id", "prior_filing_id", "cik", "fiscal_year", "fiscal_quarter")
             .join(emb, "filing_id", "left").join(prior, "prior_filing_id", "left"))
    s1, s2, dot = _dot(F.col("emb"), F.col("emb")), _dot(F.col("prior_emb"), F.col("prior_emb")), \
        _dot(F.col("emb"), F.col("prior_emb"))
    cos = dot / F.sqrt(s1 * s2)
    drift = F.when(F.col("emb").isNotNull() & F.col("prior_emb").isNotNull() & (s1 > 0) & (s2 > 0),
                   F.lit(1.0) - cos)
    return pairs.select("filing_id", "prior_filing_id", "cik", "fiscal_year", "fiscal_quarter",
                        drift.alias("embedding_drift"))
