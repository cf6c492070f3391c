"""Intermediate tables in the cluster's shared folder.

An iterative or multi-pass operator writes what it reuses as Parquet, so a lost
executor costs a re-read and not a recomputation of everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.workspace import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the input tables: ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back from there."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Rewritten:
    """A table that an iteration writes anew each time. Each version goes once the next one is complete."""

    def __init__(self, name: str):
        self.name = name
        self._path: str | None = None  # a folder that this object made

    def write(self, df: DataFrame) -> DataFrame:
        """``df``, which may read the version before it, written and read back."""
        spark = df.sparkSession
        path = run_folder(spark, self.name)
        df.write.parquet(path)
        self.remove(spark)
        self._path = path
        return spark.read.schema(df.schema).parquet(path)

    def remove(self, spark: SparkSession) -> None:
        """Delete the last version."""
        if self._path:
            folder = spark._jvm.org.apache.hadoop.fs.Path(self._path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._path = None
