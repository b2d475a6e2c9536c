"""Every entity's state probability, kept current while its weeks arrive in any order.

The stream keeps each entity's weeks as its state.  A week that arrives late is put in its
place, and the estimates from there on are made again.  A nightly run smooths all stored
weeks; until the next one, weeks that have changed since show their new filtered estimate.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tonefield.operators import hmm
from tonefield.sources import schemas
from tonefield.streaming.changelog import ChangeLog
from tonefield.streaming.jobs import StreamPaths, await_end, file_stream

REFIT_ENTROPY = 0.31
_WEEKS = "entity_id long, t int, le0 double, le1 double, p_filtered double, increment double"
# One row a week: its number, log-emissions, filtered probability and likelihood increment.
_COLUMNS = ["t", "le0", "le1", "p_filtered", "increment"]


def _with_weeks(model: hmm.TwoStateModel):
    start, log_a = np.array(model.start), model.log_transition()

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = np.frombuffer(state.get[0]).reshape(-1, len(_COLUMNS)) if state.exists else np.empty((0, len(_COLUMNS)))
        arrived = pd.concat(list(parts)).drop_duplicates("t").sort_values("t")[["t", "le0", "le1"]].to_numpy(float)
        arrived = arrived[~np.isin(arrived[:, 0], known[:, 0])]
        if not len(arrived):
            return
        fresh = np.column_stack([arrived, np.zeros((len(arrived), 2))])
        weeks = np.concatenate([known, fresh])
        weeks = weeks[np.argsort(weeks[:, 0])]
        first = int(np.searchsorted(weeks[:, 0], arrived[0, 0]))
        before = start if first == 0 else np.array([1 - weeks[first - 1, 3], weeks[first - 1, 3]]) @ np.exp(log_a)
        filtered, _, increments, _ = hmm.forward_backward(weeks[first:, 1:3], np.log(before), log_a)
        weeks[first:, 3], weeks[first:, 4] = filtered[:, 1], increments
        state.update((weeks.tobytes(),))
        changed = pd.DataFrame(weeks[first:], columns=_COLUMNS).astype({"t": "int32"})
        changed.insert(0, "entity_id", key[0])
        yield changed

    return update


def update_states(spark: SparkSession, source_dir: str, paths: StreamPaths, model: hmm.TwoStateModel = hmm.FIXED_MODEL,
                  files_per_batch: int | None = 1) -> None:
    """Take all panel rows that have arrived in ``source_dir`` since the last call.

    Rows may come in any order and repeatedly.  The estimates they change are appended to
    the stored weeks, once, also when a stopped call is resumed."""
    rows = hmm.with_emissions(file_stream(spark, source_dir, schemas.ENTITY_PANEL, files_per_batch), model)
    changed = rows.select("entity_id", "t", "le0", "le1").groupBy("entity_id").applyInPandasWithState(
        _with_weeks(model), _WEEKS, "weeks binary", "update", GroupStateTimeout.NoTimeout)
    log = ChangeLog(paths.table("weeks"))
    await_end(changed.writeStream.outputMode("update").foreachBatch(log.write_batch)
              .option("checkpointLocation", os.path.join(paths.checkpoint, "weeks"))
              .trigger(availableNow=True).start())


def smooth_states(spark: SparkSession, paths: StreamPaths, night: int, model: hmm.TwoStateModel = hmm.FIXED_MODEL) -> None:
    """Smooth all stored weeks; ``night`` numbers the run, and a repeated run replaces itself."""
    weeks = _stored_weeks(spark, paths)
    smoothed = hmm.posteriors_of_emissions(weeks.select("entity_id", "t", "le0", "le1"), model)
    rows = weeks.select("entity_id", "t", "version").join(smoothed.select("entity_id", "t", "p_smoothed"), ["entity_id", "t"])
    ChangeLog(paths.table("smoothed")).write_batch(rows, night)


def current_states(spark: SparkSession, paths: StreamPaths, refit_above: float = REFIT_ENTROPY) -> DataFrame:
    """``entity_id, t, p_filtered, p_smoothed, entropy, drift_flag, refit`` of every week.

    A week that changed after the last nightly run has its filtered probability in place of
    the smoothed one.  ``refit`` tells whether the mean entropy is above ``refit_above``."""
    weeks = _stored_weeks(spark, paths)
    flags = hmm.concept_drift_trigger(weeks).select("entity_id", "t", "drift_flag")
    nightly = ChangeLog(paths.table("smoothed"))
    if nightly.exists(spark):
        weeks = weeks.join(nightly.latest(spark, ["entity_id", "t"]), ["entity_id", "t", "version"], "left")
    else:
        weeks = weeks.withColumn("p_smoothed", F.lit(None).cast("double"))
    rows = weeks.withColumn("p_smoothed", F.coalesce("p_smoothed", "p_filtered")).withColumn("entropy", hmm.entropy_of(F.col("p_smoothed")))
    alarm = rows.agg((F.avg("entropy") > refit_above).alias("refit"))
    return (rows.join(flags, ["entity_id", "t"]).join(F.broadcast(alarm), F.lit(True))
            .select("entity_id", "t", "p_filtered", "p_smoothed", "entropy", "drift_flag", "refit"))


def _stored_weeks(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The latest estimate of every week, with the number of the batch that made it."""
    log = ChangeLog(paths.table("weeks"))
    rows = log.read_all(spark) if log.exists(spark) else spark.createDataFrame([], _WEEKS + ", batch long")
    values = F.struct("le0", "le1", "p_filtered", "increment", F.col("batch").alias("version"))
    return rows.groupBy("entity_id", "t").agg(F.max_by(values, "batch").alias("v")).select("entity_id", "t", "v.*")
