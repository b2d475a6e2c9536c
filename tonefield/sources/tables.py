"""Readers and writers for the engine's tables.

``read_raw(spark, root, name)`` reads ``<root>/<name>.parquet`` (a file or a
folder of part files) with the explicit schema of that table.  CSV input is
supported with the same schemas; quoted fields may hold newlines, and the
literal text ``NA`` stays text.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonefield.sources import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input table with its fixed schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw table stored as CSV with a header line, using its fixed schema."""
    return (
        spark.read.schema(schemas.RAW_TABLES[name])
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV table; fails when ``path`` already exists (nothing is replaced)."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table; fails when ``path`` already exists, so a job
    never deletes a table it did not make in the same run."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed table (a ``_SUCCESS`` marker or files)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return False
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when Parquet files lie below ``path``, with or without a marker of completion."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def materialize(spark: SparkSession, path: str, builder: Callable[[], DataFrame],
                partition_by: list[str] | None = None) -> DataFrame:
    """Read-through cache: reuse the table at ``path`` when complete, else build,
    write and re-read it.  The re-read also cuts the lineage of ``builder``."""
    if not path_exists(spark, path):
        write_table(builder(), path, partition_by)
    return spark.read.parquet(path)
