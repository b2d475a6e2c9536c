"""An exactly-once change log for ``foreachBatch`` sinks.

Each micro-batch writes its rows into its own ``batch=<id>`` partition with
overwrite semantics, so a batch replayed after a failure replaces its own
earlier attempt and never duplicates rows.  Readers take, per key, the row
of the latest batch (merge-on-read).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ChangeLog:
    def __init__(self, path: str):
        self.path = path

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path, f"batch={batch_id}"))

    def exists(self, spark: SparkSession) -> bool:
        """True when at least one batch has been written."""
        jvm = spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jpath):
            return False
        return any(st.getPath().getName().startswith("batch=") for st in fs.listStatus(jpath))

    def read_all(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def latest(self, spark: SparkSession, keys: list[str], order: list[str] | None = None) -> DataFrame:
        """Per key, the row of the latest batch (then the largest ``order`` columns)."""
        rows = self.read_all(spark)
        value_cols = [c for c in rows.columns if c not in keys and c != "batch"]
        rank = F.struct("batch", *[F.col(c) for c in (order or [])])
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), rank).alias("_v"))
                .select(*keys, "_v.*"))
