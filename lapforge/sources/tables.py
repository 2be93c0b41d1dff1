"""Versioned table store for bronze, silver and gold tables.

Every write of a table goes to a new directory ``<root>/<layer>/<name>/version=<n>``;
readers take the newest version that finished (Spark writes ``_SUCCESS`` when a
job commits). So a job may read a table's current state and write its next
state in the same run without ever overwriting what it reads, and a failed
write leaves the previous version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class TableStore:
    """Tables by layer and name, each write a new committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def version_dir(self, layer: str, name: str, version: int) -> str:
        return f"{self.table_dir(layer, name)}/version={version}"

    def versions(self, layer: str, name: str) -> list[int]:
        out = []
        for d in list_dirs(self.spark, self.table_dir(layer, name)):
            if d.startswith("version="):
                v = int(d.split("=", 1)[1])
                if path_exists(self.spark, f"{self.version_dir(layer, name, v)}/_SUCCESS"):
                    out.append(v)
        return sorted(out)

    def latest(self, layer: str, name: str) -> int | None:
        vs = self.versions(layer, name)
        return vs[-1] if vs else None

    def exists(self, layer: str, name: str) -> bool:
        return self.latest(layer, name) is not None

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> int:
        """Store ``df`` as the next version of the table and return its number."""
        dirs = [d for d in list_dirs(self.spark, self.table_dir(layer, name)) if d.startswith("version=")]
        v = max([int(d.split("=", 1)[1]) for d in dirs], default=0) + 1
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.version_dir(layer, name, v))
        return v

    def read(self, layer: str, name: str, version: int | None = None) -> DataFrame:
        v = self.latest(layer, name) if version is None else version
        if v is None:
            raise FileNotFoundError(f"no stored version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(self.version_dir(layer, name, v))

    def replace(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write ``df`` as the new current version and return it as stored."""
        v = self.write(df, layer, name)
        return self.read(layer, name, v)

    def publish(self, layer: str, name: str, lasting: str | None = None) -> str:
        """Let SQL read the current version under a lasting name, ``<layer>.<lasting>``.

        The name is a view in Spark's catalog. It moves to a new version in one
        step, and statements that still read the old one are not disturbed.
        """
        full = f"`{layer}`.`{lasting or name}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        path = self.version_dir(layer, name, self.latest(layer, name))
        self.spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM parquet.`{path}`")
        return full


def create_table_if_absent(store: TableStore, layer: str, name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and copy it into table
    ``name`` only when no version of that table exists; an existing table is
    never overwritten. Returns the table's contents after the call."""
    df.createOrReplaceTempView(name)
    if not store.exists(layer, name):
        store.write(df, layer, name)
    return store.read(layer, name)
