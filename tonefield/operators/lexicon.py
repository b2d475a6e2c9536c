"""Lexicon-and-rules scorer and dictionary tone scorer.

The lexicon table holds ``(term, kind, value, category)`` rows with kinds
valence, booster, negation and category.  Terms are trimmed and lower-cased
(not NFKD-normalised, so an accented term matches no decomposed token) and
repeated values of a term and kind are averaged.

Two physical strategies give identical scores:

* lexicons up to ``MAX_MAP_TERMS`` terms become map literals and each
  document is scored by array higher-order functions in one projection: no
  shuffle, no join, whole-stage code generation;
* larger lexicons are joined to the exploded tokens (only token positions
  that hit the lexicon are kept), the booster and negation look-back become
  range windows on token position, and the sums are grouped per document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonefield.functions.scalar import score_label
from tonefield.functions.text import normalize_term

# Lexicons with at most this many distinct terms are compiled into map literals.
MAX_MAP_TERMS = 50_000
# Rule constants of the lexicon scorer.
NEGATION_SCALAR = -0.74
NEGATION_WINDOW = 3
NORMALIZATION_ALPHA = 15.0
SCORE_DECIMALS = 4


def prepare_lexicon(lexicon: DataFrame) -> DataFrame:
    """Normalised terms with values averaged per (term, kind, category)."""
    return (
        lexicon.where(F.col("term").isNotNull() & F.col("kind").isNotNull())
        .withColumn("term", normalize_term(F.col("term")))
        .where(F.col("term") != "")
        .groupBy("term", "kind", "category").agg(F.avg("value").alias("value"))
    )


@dataclass
class CompiledLexicon:
    """Small lexicon held as Python dicts, ready to become map literals."""
    valence: dict[str, float] = field(default_factory=dict)
    booster: dict[str, float] = field(default_factory=dict)
    negation: set[str] = field(default_factory=set)
    categories: dict[str, set[str]] = field(default_factory=dict)

    @staticmethod
    def from_rows(rows) -> "CompiledLexicon":
        lex = CompiledLexicon()
        for r in rows:
            if r.kind == "valence" and r.value is not None:
                lex.valence[r.term] = float(r.value)
            elif r.kind == "booster" and r.value is not None:
                lex.booster[r.term] = float(r.value)
            elif r.kind == "negation":
                lex.negation.add(r.term)
            elif r.kind == "category" and r.category is not None:
                lex.categories.setdefault(r.category, set()).add(r.term)
        return lex


def compile_lexicon(prepared: DataFrame, max_terms: int = MAX_MAP_TERMS) -> CompiledLexicon | None:
    """Collect the prepared lexicon when its size is within ``max_terms``; None otherwise."""
    n = prepared.count()
    if n > max_terms:
        return None
    return CompiledLexicon.from_rows(prepared.collect())


def _double_map(d: dict[str, float]) -> Column:
    if not d:
        return F.lit(None).cast("map<string,double>")
    return F.create_map(*[x for k in sorted(d) for x in (F.lit(k), F.lit(d[k]).cast("double"))])


def _flag_map(terms: set[str]) -> Column:
    if not terms:
        return F.lit(None).cast("map<string,boolean>")
    return F.create_map(*[x for k in sorted(terms) for x in (F.lit(k), F.lit(True))])


def _finish(x: Column, has_valence: Column) -> Column:
    return F.when(has_valence, F.round(x / F.sqrt(x * x + F.lit(NORMALIZATION_ALPHA)), SCORE_DECIMALS)) \
        .otherwise(F.lit(0.0))


def lexicon_score_column(tok: Column, lex: CompiledLexicon) -> Column:
    """Score of a token array under a compiled lexicon."""
    val, boost, neg = _double_map(lex.valence), _double_map(lex.booster), _flag_map(lex.negation)

    def contribution(t: Column, i: Column) -> Column:
        v = F.try_element_at(val, t)
        b = F.coalesce(F.try_element_at(boost, F.get(tok, i - 1)), F.lit(0.0))
        negated = F.lit(False)
        for j in range(1, NEGATION_WINDOW + 1):
            negated = negated | F.coalesce(F.try_element_at(neg, F.get(tok, i - j)), F.lit(False))
        c = v + b * F.signum(v)
        return F.when(negated, c * F.lit(NEGATION_SCALAR)).otherwise(c)

    contribs = F.filter(F.transform(tok, contribution), lambda c: c.isNotNull())
    x = F.aggregate(contribs, F.lit(0.0), lambda acc, c: acc + c)
    return _finish(x, F.size(contribs) > 0)


def category_count_column(tok: Column, terms: set[str]) -> Column:
    """Tokens (with repeats) that belong to a category."""
    if not terms:
        return F.lit(0)
    flags = _flag_map(terms)
    return F.size(F.filter(tok, lambda t: F.try_element_at(flags, t).isNotNull()))


def dictionary_score_column(p: Column, q: Column) -> Column:
    return F.when(p + q > 0, (p - q).cast("double") / (p + q))


def score_with_lexicon(docs: DataFrame, prepared: DataFrame, tokens_col: str = "tokens",
                       max_terms: int = MAX_MAP_TERMS) -> DataFrame:
    """Add ``lexicon_score`` and ``lexicon_label`` to documents with a token array."""
    lex = compile_lexicon(prepared, max_terms)
    if lex is not None:
        # The score looks at the tokens at every place.  As an argument of its own they are taken
        # from the text once, also where a filter on the score repeats the whole expression.
        score = F.transform(F.array(tokens_col), lambda tok: lexicon_score_column(tok, lex))
        scored = docs.withColumn("lexicon_score", F.get(score, F.lit(0)))
    else:
        scored = _score_by_join(docs, prepared, tokens_col)
    return scored.withColumn("lexicon_label", score_label(F.col("lexicon_score")))


def _score_by_join(docs: DataFrame, prepared: DataFrame, tokens_col: str) -> DataFrame:
    roles = prepared.groupBy("term").agg(
        F.max(F.when(F.col("kind") == "valence", F.col("value"))).alias("v"),
        F.max(F.when(F.col("kind") == "booster", F.col("value"))).alias("b"),
        F.max(F.when(F.col("kind") == "negation", F.lit(1))).alias("neg"),
    ).where(F.col("v").isNotNull() | F.col("b").isNotNull() | F.col("neg").isNotNull())
    exploded = docs.select("doc_id", F.posexplode(tokens_col).alias("pos", "term"))
    hits = exploded.join(roles, "term")
    w = Window.partitionBy("doc_id").orderBy("pos")
    hits = hits.select(
        "doc_id", "v",
        F.coalesce(F.max("b").over(w.rangeBetween(-1, -1)), F.lit(0.0)).alias("b_prev"),
        F.coalesce(F.max("neg").over(w.rangeBetween(-NEGATION_WINDOW, -1)), F.lit(0)).alias("neg_prev"),
    ).where(F.col("v").isNotNull())
    c = F.col("v") + F.col("b_prev") * F.signum("v")
    per_doc = hits.groupBy("doc_id").agg(
        F.sum(F.when(F.col("neg_prev") == 1, c * F.lit(NEGATION_SCALAR)).otherwise(c)).alias("_x"))
    return (docs.join(per_doc, "doc_id", "left")
            .withColumn("lexicon_score", _finish(F.col("_x"), F.col("_x").isNotNull()))
            .drop("_x"))


def score_with_dictionary(docs: DataFrame, prepared: DataFrame, tokens_col: str = "tokens",
                          positive: str = "positive", negative: str = "negative",
                          max_terms: int = MAX_MAP_TERMS) -> DataFrame:
    """Add ``dict_score`` = (p - q) / (p + q) and ``dict_label``."""
    lex = compile_lexicon(prepared.where(F.col("kind") == "category"), max_terms)
    if lex is not None:
        p = category_count_column(F.col(tokens_col), lex.categories.get(positive, set()))
        q = category_count_column(F.col(tokens_col), lex.categories.get(negative, set()))
        scored = docs.withColumn("dict_score", dictionary_score_column(p, q))
    else:
        cats = (prepared.where((F.col("kind") == "category") & F.col("category").isin(positive, negative))
                .select("term", "category").distinct())
        exploded = docs.select("doc_id", F.explode(tokens_col).alias("term"))
        counts = exploded.join(cats, "term").groupBy("doc_id").agg(
            F.count_if(F.col("category") == positive).alias("_p"),
            F.count_if(F.col("category") == negative).alias("_q"))
        scored = (docs.join(counts, "doc_id", "left")
                  .withColumn("dict_score", dictionary_score_column(
                      F.coalesce("_p", F.lit(0)), F.coalesce("_q", F.lit(0))))
                  .drop("_p", "_q"))
    return scored.withColumn("dict_label", score_label(F.col("dict_score"), null_label="neutral"))


def category_terms(prepared: DataFrame) -> DataFrame:
    """Distinct ``(term, category)`` rows of the category dictionary."""
    return (prepared.where((F.col("kind") == "category") & F.col("category").isNotNull())
            .select("term", "category").distinct())


def category_counts(docs: DataFrame, terms: DataFrame, key_cols: list[str], tokens_col: str = "tokens") -> DataFrame:
    """Per key: number of tokens ``n`` and, by category, of tokens ``hits`` in it.

    The terms are joined to the tokens, so a dictionary may have any size."""
    sizes = docs.groupBy(*key_cols).agg(F.sum(F.greatest(F.size(tokens_col), F.lit(0))).alias("n"))
    hits = (docs.select(*key_cols, F.explode(tokens_col).alias("term")).join(terms, "term")
            .groupBy(*key_cols, "category").agg(F.count("*").alias("hits"))
            .groupBy(*key_cols).agg(F.map_from_entries(F.collect_list(F.struct("category", "hits"))).alias("hits")))
    return sizes.join(hits, key_cols, "left")


def category_shares(docs: DataFrame, prepared: DataFrame, key_cols: list[str],
                    tokens_col: str = "tokens") -> DataFrame:
    """Per document and category: share of tokens in the category (0 when no tokens).
    One row per (key, category) for every category of the lexicon."""
    terms = category_terms(prepared)
    names = sorted(row["category"] for row in terms.select("category").distinct().collect())
    listed = F.array(*map(F.lit, names)).cast("array<string>")
    share = F.coalesce(F.try_element_at("hits", F.col("category")) / F.nullif("n", F.lit(0)), F.lit(0.0))
    return (category_counts(docs, terms, key_cols, tokens_col)
            .select(*key_cols, "n", "hits", F.explode(listed).alias("category"))
            .select(*key_cols, "category", share.alias("share")))
