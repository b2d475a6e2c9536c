"""Entity-panel state-model jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonefield.operators import hmm
from tonefield.operators import hmm_fit as fit
from tonefield.operators import hmm_recovery as recovery
from tonefield.operators.quality import entity_panel_quality_report as panel_rules
from tonefield.session import new_output_dir
from tonefield.sources.tables import read_raw


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "entity_panel")


def entity_panel_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return panel_rules(_panel(spark, root))


def hmm_forward_loglik(spark: SparkSession, root: str) -> DataFrame:
    return hmm.forward_loglik(_panel(spark, root))


def _post(spark: SparkSession, root: str) -> DataFrame:
    return hmm.posteriors(_panel(spark, root))


def hmm_smoothed_posterior(spark: SparkSession, root: str) -> DataFrame:
    return hmm.smoothed_posterior(_post(spark, root))


def hmm_state_recovery_metrics(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root)
    return hmm.state_recovery_metrics(hmm.smoothed_posterior(hmm.posteriors(panel)), panel)


def divergence_residual_hmm_comparison(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root)
    return recovery.residual_comparison(panel, hmm.smoothed_posterior(hmm.posteriors(panel)))


def hmm_cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root)
    metrics = hmm.state_recovery_metrics(hmm.smoothed_posterior(hmm.posteriors(panel)), panel)
    return hmm.cohort_summary(metrics, panel)


def reliability_table(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root)
    return hmm.reliability_table(hmm.smoothed_posterior(hmm.posteriors(panel)), panel)


def concept_drift_trigger(spark: SparkSession, root: str) -> DataFrame:
    return hmm.concept_drift_trigger(_post(spark, root))


def absorption_check(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root)
    return hmm.absorption_check(panel, hmm.posteriors(panel))


def entity_sell_slope(spark: SparkSession, root: str) -> DataFrame:
    return hmm.entity_sell_slope(_panel(spark, root))


def hmm_em_fit(spark: SparkSession, root: str) -> DataFrame:
    return fit.em_fit(_panel(spark, root)).drop("gamma1")


def hmm_diagnostic_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One record per entity and prior strength, written as JSON lines, to look into
    entities whose states a fit doesn't recover."""
    records = recovery.recovery_records(_panel(spark, root), recovery.PRIOR_GRID).select(*recovery.RECORD_COLUMNS)
    return _as_json(records, out_dir or new_output_dir(spark, "state-records"))


def hmm_parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    """State recovery under each prior strength against the release limits."""
    records = recovery.recovery_records(_panel(spark, root), recovery.PRIOR_GRID)
    return recovery.recovery_verdicts(records, "v_prior")


def hmm_structure_comparison(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """State recovery without a covariate slope, with one, and with frozen transitions.
    Writes the entities' records (``records``) and the verdicts as JSON (``verdicts``)."""
    out_dir = out_dir or new_output_dir(spark, "state-structures")
    recovery.recovery_records(_panel(spark, root), recovery.STRUCTURES).write.parquet(f"{out_dir}/records")
    return _as_json(recovery.recovery_verdicts(spark.read.parquet(f"{out_dir}/records"), "structure"),
                    f"{out_dir}/verdicts")


def _as_json(df: DataFrame, path: str) -> DataFrame:
    df.write.json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def identifiability_flags(spark: SparkSession, root: str) -> DataFrame:
    return fit.identifiability_flags(fit.em_fit(_panel(spark, root)))


def conditional_sell_ratio(spark: SparkSession, root: str) -> DataFrame:
    return hmm.conditional_sell_ratio(_panel(spark, root))
