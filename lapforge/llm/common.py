"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapforge.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, label: str, together: int | None = None) -> DataFrame:
    """Write a result once to the shared folder and read it back.

    This cuts the lineage, so a lost executor never makes Spark repeat the
    work before it. Rows of several megabytes need ``together``, the number of
    rows in a row group: writing and reading hold a whole one in memory.
    """
    path = run_dir(df.sparkSession, label)
    df.write.options(**{"parquet.block.row.count.limit": together} if together else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Versions:
    """A table that a loop writes again and again; a new version removes the one before it."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label, self._path = spark, label, None

    def save(self, df: DataFrame) -> DataFrame:
        """Write the next version and read it back. Nothing may still need the last one."""
        old, self._path = self._path, run_dir(self._spark, self._label)
        df.write.parquet(self._path)
        if old:
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return self._spark.read.schema(df.schema).parquet(self._path)
