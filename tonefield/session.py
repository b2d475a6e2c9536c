"""Session helpers: a tuned local session for tests and scripts, and the
shared work folder used for checkpoints and written tables.

On a cluster the work folder is the one the cluster names in
``spark.checkpoint.dir`` (a shared file system).  Only a local-mode session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK: dict[str, str] = {}


def build_session(master: str = "local[8]", app: str = "tonefield",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, Arrow)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a private folder is created once per
    application and registered as the checkpoint folder; a cluster session
    without the setting is an error, since a machine-local folder would not be
    visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    configured = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_WORK:
        _LOCAL_WORK[app_id] = tempfile.mkdtemp(prefix="tonefield-")
    spark.sparkContext.setCheckpointDir(_LOCAL_WORK[app_id])
    return _LOCAL_WORK[app_id]


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work folder for one run of a job."""
    path = os.path.join(work_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the checkpoint folder (survives executor loss)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
