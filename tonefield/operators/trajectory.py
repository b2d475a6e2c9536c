"""Quarterly paths of company talk and insider trading: do they run together, and which leads?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonefield.functions.scalar import index_quarter, quarter_index
from tonefield.functions.stats import t_two_sided_p_value
from tonefield.operators.ordering import benjamini_hochberg
from tonefield.operators.saydo import say_means, zscore_within


def quarterly_paths(documents: DataFrame, trades: DataFrame, quarters: int = 4) -> DataFrame:
    """Per company and quarter: talk, net insider buying, their z-scores and the cosine of the
    last ``quarters`` z-scores of each.

    ``documents`` are weighted company documents and ``trades`` weighted trades, as the
    weekly say and do scores take them.  Every quarter from a company's first to its last with
    either has a row.  The cosine needs both values in all its quarters."""
    say = say_means(documents.withColumn("q", quarter_index(F.col("date"))), "q")
    do = trades.groupBy("cik", quarter_index(F.col("trade_date")).alias("q")).agg(F.sum("amount").alias("do"))
    span = (say.select("cik", "q").unionByName(do.select("cik", "q")).groupBy("cik")
            .agg(F.sequence(F.min("q"), F.max("q")).alias("qs")))
    rows = (span.select("cik", F.explode("qs").alias("q")).join(say, ["cik", "q"], "left").join(do, ["cik", "q"], "left")
            .select("cik", "q", F.col("say_raw").alias("say"), F.coalesce("do", F.lit(0.0)).alias("do")))
    rows = rows.withColumn("say_z", zscore_within("say", ["cik"])).withColumn("do_z", zscore_within("do", ["cik"]))
    recent = Window.partitionBy("cik").orderBy("q").rowsBetween(1 - quarters, 0)
    says, does = (F.sum(F.col(z) * F.col(z)).over(recent) for z in ("say_z", "do_z"))
    product = F.col("say_z") * F.col("do_z")
    cosine = F.sum(product).over(recent) / F.sqrt(says * does)
    whole = (F.count(product).over(recent) == quarters) & (says > 0) & (does > 0)
    return rows.select("cik", index_quarter(F.col("q")).alias("quarter"), "say", "do", "say_z", "do_z",
                       F.when(whole, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))).alias("cosine"))


def lead_lag(paths: DataFrame, firms: DataFrame, q: float = 0.05) -> DataFrame:
    """Granger tests of talk and trading, for the market and each sector.

    Least squares of one z-score on the company's values of both a quarter earlier, pooled
    over companies.  All groups and directions come from one aggregate of their moments.
    ``firms`` without a sector form the sector ``unknown``."""
    sectors = firms.select("cik", F.coalesce("sector", F.lit("unknown")).alias("sector"))
    earlier = Window.partitionBy("cik").orderBy("quarter")
    rows = (paths.withColumn("say_1", F.lag("say_z").over(earlier)).withColumn("do_1", F.lag("do_z").over(earlier))
            .join(sectors, "cik", "left"))
    directions = F.array(
        F.struct(F.lit("say_leads_do").alias("direction"), F.col("do_z").alias("y"), F.col("do_1").alias("own"), F.col("say_1").alias("x")),
        F.struct(F.lit("do_leads_say").alias("direction"), F.col("say_z").alias("y"), F.col("say_1").alias("own"), F.col("do_1").alias("x")))
    rows = rows.select("sector", F.explode(directions).alias("d")).select("sector", "d.*").dropna(subset=["y", "own", "x"])
    moments = rows.rollup("direction", "sector").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n"), F.var_pop("own").alias("oo"), F.var_pop("x").alias("xx"),
        F.var_pop("y").alias("yy"), F.covar_pop("own", "x").alias("ox"), F.covar_pop("own", "y").alias("oy"), F.covar_pop("x", "y").alias("xy"))
    moments = moments.where("level < 2").withColumn("level", F.when(F.col("level") == 1, "market").otherwise("sector"))

    determinant = F.col("oo") * F.col("xx") - F.col("ox") ** 2
    solvable = (F.col("n") >= 4) & (determinant > 1e-12 * F.col("oo") * F.col("xx"))
    slope = (F.col("oo") * F.col("xy") - F.col("ox") * F.col("oy")) / determinant
    own_slope = (F.col("xx") * F.col("oy") - F.col("ox") * F.col("xy")) / determinant
    unexplained = F.greatest(F.col("yy") - own_slope * F.col("oy") - slope * F.col("xy"), F.lit(0.0)) / (F.col("n") - 3)
    error = F.sqrt(unexplained * F.col("oo") / determinant)
    fitted = moments.select("level", "sector", "direction", "n", F.when(solvable, slope).alias("slope"),
                            F.when(solvable & (error > 0), slope / error).alias("t_stat"))

    groups = (sectors.select("sector").distinct().select(F.lit("sector").alias("level"), "sector")
              .unionByName(firms.sparkSession.createDataFrame([("market", None)], "level string, sector string"))
              .select("*", F.explode(F.array(F.lit("say_leads_do"), F.lit("do_leads_say"))).alias("direction")))
    keyed = [df.withColumn("key", F.to_json(F.struct("level", "sector", "direction"))) for df in (groups, fitted)]
    tests = keyed[0].join(keyed[1].drop("level", "sector", "direction"), "key", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    tests = tests.withColumn("p", t_two_sided_p_value(F.col("t_stat"), F.col("n") - 3))
    return benjamini_hochberg(tests, "p").select(
        "level", "sector", "direction", F.col("n").cast("long").alias("n"), "slope", "t_stat", "p", "p_adj",
        F.coalesce(F.col("p_adj") <= q, F.lit(False)).alias("leads"))
