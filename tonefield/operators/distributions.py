"""Score distributions: exact quartiles, fixed-width histograms, sketches.

Exact quantiles first collapse scores to (value, count) pairs, so the
percentile buffer holds distinct values, not documents.  The sketch
variants (``percentile_approx``, HyperLogLog++ ``approx_count_distinct``)
merge map-side partial states and never gather a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def method_scores(scored: DataFrame, methods: dict[str, str]) -> DataFrame:
    """Long (doc_id, method, score) with null scores removed."""
    items = [F.struct(F.lit(m).alias("method"), F.col(c).alias("score")) for m, c in methods.items()]
    return (scored.select("doc_id", F.explode(F.array(*items)).alias("_m")).select("doc_id", "_m.*")
            .where(F.col("score").isNotNull()))


def score_quartiles(long: DataFrame) -> DataFrame:
    """Per method: n, min, quartiles (linear interpolation at p * (n - 1)), max."""
    vc = long.groupBy("method", "score").agg(F.count(F.lit(1)).alias("k"))
    q = vc.groupBy("method").agg(F.sum("k").alias("n"),
                                 F.percentile("score", QUARTILES, F.col("k")).alias("q"))
    return q.select("method", F.col("n").cast("long"), *[F.col("q")[i].alias(name) for i, name in
                                                          enumerate(["min", "q25", "median", "q75", "max"])])


def score_histogram(long: DataFrame, n_bins: int = 20) -> DataFrame:
    """Bins of width 2 / n_bins over [-1, 1]: bin = floor(n_bins/2 * (score + 1)) in
    decimal arithmetic, the top edge folded into the last bin."""
    half = n_bins // 2
    exact = F.col("score").cast("decimal(20,10)")
    b = F.least(F.floor((exact + F.lit(1)) * F.lit(half)).cast("int"), F.lit(n_bins - 1))
    counts = long.withColumn("bin", b).groupBy("method", "bin").agg(F.count(F.lit(1)).alias("n"))
    totals = long.groupBy("method").agg(F.count(F.lit(1)).alias("total"))
    grid = totals.select("method", "total", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    out = grid.join(counts, ["method", "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return out.select("method", "bin", (F.lit(-1.0) + F.col("bin") * F.lit(2.0 / n_bins)).alias("bin_low"),
                      "n", (F.col("n") / F.col("total")).alias("share"))


def approx_deciles(scored: DataFrame, key: str = "ticker", value: str = "lexicon_score",
                   accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles 1..9 per key (rank error about 1 / accuracy) with exact n."""
    probs = [d / 10 for d in range(1, 10)]
    # Both aggregates skip null values.  A filter on them would work out every score twice.
    g = scored.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(value).alias("n"), F.percentile_approx(value, probs, accuracy).alias("q")).where("n > 0")
    return g.select(key, F.posexplode("q").alias("i", "value"), "n").select(
        key, (F.col("i") + 1).cast("int").alias("decile"), "n", "value")


def approx_weekly_distinct(dated: DataFrame, tokens_col: str = "tokens", rsd: float = 0.01) -> DataFrame:
    """Per week: exact documents, approximate distinct tickers and terms (HyperLogLog++)."""
    docs = dated.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_docs"), F.approx_count_distinct("ticker", rsd).alias("est_tickers"))
    terms = (dated.select("week_start", F.explode(tokens_col).alias("term"))
             .groupBy("week_start").agg(F.approx_count_distinct("term", rsd).alias("est_terms")))
    return docs.join(terms, "week_start", "left").select(
        "week_start", "n_docs", "est_tickers", F.coalesce("est_terms", F.lit(0)).cast("long").alias("est_terms"))
