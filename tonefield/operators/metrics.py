"""Evaluation of scoring methods against labels and against each other.

Every metric starts from the long table ``(doc_id, method, true_label,
pred_label)``: one grouped aggregate produces all confusion cells for all
methods, and the report, summary and agreement tables are small
projections of those cells.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonefield.functions.scalar import LABELS
from tonefield.session import cut_lineage


def label_grid(spark: SparkSession, methods: list[str], labels=LABELS) -> DataFrame:
    rows = [(m, t, p) for m in methods for t in labels for p in labels]
    return spark.createDataFrame(rows, "method string, true_label string, pred_label string")


def confusion_matrix(long_labels: DataFrame, methods: list[str]) -> DataFrame:
    """One row per (method, true_label, pred_label) with n documents (0 when none)."""
    counts = long_labels.groupBy("method", "true_label", "pred_label").agg(F.count(F.lit(1)).alias("n"))
    grid = label_grid(long_labels.sparkSession, methods)
    return (grid.join(counts, ["method", "true_label", "pred_label"], "left")
            .select("method", "true_label", "pred_label", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per method and class: precision, recall, F1 and support, with accuracy,
    macro and support-weighted rows.  Any 0/0 gives 0.

    The report reads the confusion cells five times; they are materialised
    once (a few rows per method) so the scoring plan behind them runs once."""
    c = cut_lineage(confusion)
    diag = c.where(F.col("true_label") == F.col("pred_label")).select(
        "method", F.col("true_label").alias("class"), F.col("n").alias("tp"))
    support = c.groupBy("method", F.col("true_label").alias("class")).agg(F.sum("n").alias("support"))
    predicted = c.groupBy("method", F.col("pred_label").alias("class")).agg(F.sum("n").alias("predicted"))
    per = (diag.join(support, ["method", "class"]).join(predicted, ["method", "class"])
           .withColumn("precision", _safe_div(F.col("tp"), F.col("predicted")))
           .withColumn("recall", _safe_div(F.col("tp"), F.col("support")))
           .withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall"))))
    totals = per.groupBy("method").agg(
        F.sum("support").alias("total"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = _safe_div(F.col("correct"), F.col("total"))
    extra = totals.select(
        "method",
        F.explode(F.array(
            F.struct(F.lit("macro_avg").alias("class"), F.col("mp").alias("precision"),
                     F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("total").alias("support")),
            F.struct(F.lit("weighted_avg").alias("class"), _safe_div(F.col("wp"), F.col("total")).alias("precision"),
                     _safe_div(F.col("wr"), F.col("total")).alias("recall"),
                     _safe_div(F.col("wf"), F.col("total")).alias("f1"), F.col("total").alias("support")),
            F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                     acc.alias("f1"), F.col("total").alias("support")),
        )).alias("r")).select("method", "r.*")
    return (per.select("method", "class", "precision", "recall", "f1", F.col("support").cast("long"))
            .unionByName(extra.withColumn("support", F.col("support").cast("long"))))


def metrics_summary(report: DataFrame) -> DataFrame:
    """One row per method: accuracy, macro F1 and F1 per class."""
    return report.groupBy("method").agg(
        F.max(F.when(F.col("class") == "accuracy", F.col("f1"))).alias("accuracy"),
        F.max(F.when(F.col("class") == "macro_avg", F.col("f1"))).alias("f1_macro"),
        F.max(F.when(F.col("class") == "positive", F.col("f1"))).alias("f1_positive"),
        F.max(F.when(F.col("class") == "neutral", F.col("f1"))).alias("f1_neutral"),
        F.max(F.when(F.col("class") == "negative", F.col("f1"))).alias("f1_negative"),
    )


def method_agreement(wide: DataFrame, label_cols: dict[str, str]) -> DataFrame:
    """Agreement percentage and Cohen's kappa for every ordered pair of methods
    (diagonal included).  ``label_cols`` maps method name to label column."""
    names = list(label_cols)
    pairs = [F.struct(F.lit(a).alias("method_a"), F.lit(b).alias("method_b"),
                      F.col(label_cols[a]).alias("la"), F.col(label_cols[b]).alias("lb"))
             for a, b in itertools.product(names, names)]
    cells = (wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
             .groupBy("method_a", "method_b", "la", "lb").agg(F.count(F.lit(1)).alias("n")))
    pair = Window.partitionBy("method_a", "method_b")
    cells = (cells.withColumn("total", F.sum("n").over(pair))
             .withColumn("ma", F.sum("n").over(Window.partitionBy("method_a", "method_b", "la")))
             .withColumn("mb", F.sum("n").over(Window.partitionBy("method_a", "method_b", "lb"))))
    per_pair = cells.groupBy("method_a", "method_b").agg(
        F.first("total").alias("n"),
        F.sum(F.when(F.col("la") == F.col("lb"), F.col("n")).otherwise(0)).alias("equal"),
    )
    # Expected agreement: sum over labels of the product of the two marginal shares.
    marg_a = cells.select("method_a", "method_b", F.col("la").alias("label"),
                          (F.col("ma") / F.col("total")).alias("pa")).distinct()
    marg_b = cells.select("method_a", "method_b", F.col("lb").alias("label"),
                          (F.col("mb") / F.col("total")).alias("pb")).distinct()
    pe = (marg_a.join(marg_b, ["method_a", "method_b", "label"])
          .groupBy("method_a", "method_b").agg(F.sum(F.col("pa") * F.col("pb")).alias("pe")))
    po = F.col("equal") / F.col("n")
    out = per_pair.join(pe, ["method_a", "method_b"], "left").select(
        "method_a", "method_b", F.col("n").cast("long"),
        (F.lit(100.0) * po).alias("agreement_pct"),
        F.when(F.abs(F.lit(1.0) - F.coalesce("pe", F.lit(0.0))) < 1e-15, F.lit(None).cast("double"))
        .otherwise((po - F.coalesce("pe", F.lit(0.0))) / (F.lit(1.0) - F.coalesce("pe", F.lit(0.0))))
        .alias("kappa"))
    return out.withColumn(
        "kappa", F.when(F.col("method_a") == F.col("method_b"), F.lit(1.0)).otherwise(F.col("kappa")))


def disagreement_breakdown(wide: DataFrame, lexicon_col: str = "lexicon_label",
                           dictionary_col: str = "dict_label") -> DataFrame:
    """Per true label: pair disagreement, three-way disagreement and each
    method's most frequent wrong label (ties alphabetically first)."""
    t, a, b = F.col("true_label"), F.col(lexicon_col), F.col(dictionary_col)
    rates = wide.groupBy("true_label").agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.avg((a != b).cast("double"))).alias("pair_disagree_pct"),
        (F.lit(100.0) * F.avg(((a != b) & (a != t) & (b != t)).cast("double"))).alias("all_differ_pct"),
    )

    def top_error(col: str, out: str) -> DataFrame:
        errs = (wide.where(F.col(col) != t).groupBy("true_label", F.col(col).alias("pred"))
                .agg(F.count(F.lit(1)).alias("k")))
        return errs.groupBy("true_label").agg(
            F.min_by("pred", F.struct(-F.col("k"), F.col("pred"))).alias(out))

    return (rates.join(top_error(lexicon_col, "top_lexicon_error"), "true_label", "left")
            .join(top_error(dictionary_col, "top_dictionary_error"), "true_label", "left"))
