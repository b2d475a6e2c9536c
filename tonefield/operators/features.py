"""Text features: vocabulary by corpus count, smoothed TF-IDF, keyword spectrogram.

Term statistics are relational: documents are exploded to (doc_id, term)
counts once, and corpus counts, document frequencies, weights and per-month
presence are grouped aggregates of that table.  Vocabularies are top-k
reports, so their size is bounded by k and they may be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonefield.functions.scalar import month_label, utc_date
from tonefield.functions.text import tokens, unigrams_and_bigrams
from tonefield.session import cut_lineage


def doc_terms(docs: DataFrame, terms: Callable[[Column], Column] | None = None) -> DataFrame:
    """(doc_id, term, cnt): ``terms`` maps the token array of ``text_clean``
    to the array of terms (default: unigrams and bigrams).  Tokens are
    extracted once per document into their own column, so the term
    expression reuses them instead of re-running the token pattern."""
    terms = terms or unigrams_and_bigrams
    tok = docs.select("doc_id", tokens(F.col("text_clean")).alias("_tok"))
    return (tok.select("doc_id", F.explode(terms(F.col("_tok"))).alias("term"))
            .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("cnt")))


def term_stats(dt: DataFrame) -> DataFrame:
    """(term, corpus_count, doc_count)."""
    return dt.groupBy("term").agg(F.sum("cnt").alias("corpus_count"), F.count(F.lit(1)).alias("doc_count"))


def corpus_terms(docs: DataFrame) -> DataFrame:
    """(term, corpus_count, doc_count) of documents with one row each.

    Sorting the terms within their document shows which occurrence is its first, so no table of
    documents and terms has to be grouped."""
    tok = docs.select(tokens(F.col("text_clean")).alias("_tok"))
    listed = tok.select(F.sort_array(unigrams_and_bigrams(F.col("_tok"))).alias("_terms"))
    marked = F.transform("_terms", lambda term, i: F.struct(
        term.alias("term"), F.get("_terms", i - 1).eqNullSafe(term).alias("again")))
    return (listed.select(F.inline(marked)).groupBy("term")
            .agg(F.count(F.lit(1)).alias("corpus_count"), F.count_if(~F.col("again")).alias("doc_count")))


def top_terms(stats: DataFrame, k: int) -> DataFrame:
    """The k terms with the highest corpus count, ties by term (byte order), ranked from 1."""
    top = stats.orderBy(F.desc("corpus_count"), F.asc("term")).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("corpus_count"), F.asc("term"))).cast("int"))


def vocabulary_topk(docs: DataFrame, k: int = 10_000) -> DataFrame:
    return top_terms(corpus_terms(docs), k).select("term", "rank", "corpus_count", "doc_count")


def smoothed_idf(n_docs: Column | int, df: Column) -> Column:
    """ln((1 + N) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + df)) + F.lit(1.0)


def tfidf_weights(dt: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """(doc_id, term, weight): raw count times smoothed idf, unit length per document."""
    # The vocabulary is capped at k terms, so its broadcast size is bounded by k.
    v = F.broadcast(vocab.select("term", "doc_count"))
    raw = dt.join(v, "term").withColumn("raw", F.col("cnt") * smoothed_idf(F.lit(float(n_docs)), F.col("doc_count")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("doc_id")))
    return raw.select("doc_id", "term", (F.col("raw") / norm).alias("weight")).where(F.col("weight") > 0)


def tfidf_features(docs: DataFrame, k: int = 10_000) -> DataFrame:
    """(doc_id, term, weight) over the top ``k`` terms, for documents with one row each.

    The texts are dealt by document, so their many terms need not move between tasks.  Terms
    outside the vocabulary are left out before the grouping; the others go by their rank."""
    # The vocabulary is capped at k terms, so its broadcast size is bounded by k.
    vocab = cut_lineage(top_terms(corpus_terms(docs), k))
    dealt = docs.select("doc_id", "text_clean").repartition("doc_id")
    tok = dealt.select("doc_id", tokens(F.col("text_clean")).alias("_tok"))
    ranks = (tok.select("doc_id", F.explode(unigrams_and_bigrams(F.col("_tok"))).alias("word"))
             .join(F.broadcast(vocab.select(F.col("term").alias("word"), F.col("rank").alias("term"))), "word"))
    counts = ranks.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("cnt"))
    weights = tfidf_weights(counts, vocab.select(F.col("rank").alias("term"), "doc_count"), docs.count())
    names = F.broadcast(vocab.select(F.col("rank").alias("term"), F.col("term").alias("name")))
    return weights.join(names, "term").select("doc_id", F.col("name").alias("term"), "weight")


def default_stop_words() -> list[str]:
    """Spark ML's English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover
    return StopWordsRemover.loadDefaultStopWords("english")


def keyword_spectrogram(docs: DataFrame, stop_words: list[str] | None = None, vocab_size: int = 5000,
                        top_k: int = 15) -> DataFrame:
    """Top terms by mean TF-IDF, with the documents of each month containing
    each term, normalised by the term's busiest month."""
    stop = sorted(set(stop_words if stop_words is not None else default_stop_words()))
    dated = docs.where(F.col("published_at").isNotNull()).select(
        "doc_id", "text_clean", month_label(utc_date(F.col("published_at"))).alias("month"))
    dt = doc_terms(dated, lambda tok: tok)
    if stop:
        # The stop list is a fixed word list, so broadcasting it is bounded.
        stop_df = docs.sparkSession.createDataFrame([(w,) for w in stop], "term string")
        dt = dt.join(F.broadcast(stop_df), "term", "left_anti")
    n_docs = dated.count()
    vocab = top_terms(term_stats(dt), vocab_size)
    weights = tfidf_weights(dt, vocab, n_docs)
    mean_w = weights.groupBy("term").agg((F.sum("weight") / F.lit(float(max(n_docs, 1)))).alias("mean_weight"))
    top = [r.term for r in mean_w.orderBy(F.desc("mean_weight"), F.asc("term")).limit(top_k).collect()]
    if not top:
        return dated.select(F.lit(None).cast("string").alias("term"), "month",
                            F.lit(0).cast("long").alias("doc_count"),
                            F.lit(0.0).alias("norm")).where(F.lit(False))
    present = (dt.where(F.col("term").isin(top)).join(dated.select("doc_id", "month"), "doc_id")
               .groupBy("term", "month").agg(F.count(F.lit(1)).alias("doc_count")))
    grid = dated.select("month").distinct().select("month", F.explode(F.array(*[F.lit(t) for t in top])).alias("term"))
    out = grid.join(present, ["term", "month"], "left").withColumn("doc_count", F.coalesce("doc_count", F.lit(0)))
    peak = F.max("doc_count").over(Window.partitionBy("term"))
    return out.select("term", "month", F.col("doc_count").cast("long"),
                      (F.col("doc_count") / F.when(peak == 0, F.lit(1)).otherwise(peak)).alias("norm"))
