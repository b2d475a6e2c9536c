"""Intermediate tables in the cluster's shared work folder.

A stored table cuts the lineage of what follows: when an executor is lost, later
steps reread the table's files and do not repeat the steps before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonefield.session import new_output_dir


class Scratch:
    """A new folder for the tables of one run of one operator."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_output_dir(spark, name)
        self._stored = 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` below the folder and return the table read back."""
        self._stored += 1
        path = f"{self.folder}/{self._stored:03d}-{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``store`` returned and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
                if f"/{self.folder.rsplit('/', 1)[1]}/" in folder:
                    path = jvm.org.apache.hadoop.fs.Path(folder)
                    path.getFileSystem(conf).delete(path, True)
