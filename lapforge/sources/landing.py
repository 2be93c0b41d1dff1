"""Landing tables: append-only, one directory per ingest load.

A load is written under ``<root>/<table>/load_id=<n>/``. Nothing is
deduplicated or cast on the way in. Each stored row names the response it came
from. One task writes all rows of a response into one file, which appears whole or
not at all, so the responses found in a table are those that landed. Reading the table back with an explicit
schema keeps it readable even when no load has rows yet, and reading a subset
of load directories gives the table as it stood at an earlier load.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapforge.sources.tables import list_dirs, path_exists

LOAD_DIR = re.compile(r"^load_id=(-?[0-9]+)$")


def table_path(base: str, table: str) -> str:
    """Where a table lives under ``base``: a folder, or the single Parquet file
    ``<table>.parquet`` when that is what exists."""
    return f"{base.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read landing table ``table`` (with its ``load_id`` column) from ``base``."""
    return spark.read.parquet(table_path(base, table))


def append_load(df: DataFrame, path: str) -> None:
    """Append rows under their ``load_id`` directory, keeping repeats. An empty
    batch writes no data files, but the table folder exists afterwards."""
    df.write.mode("append").partitionBy("load_id").parquet(path)


def read_landing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a load-partitioned landing table with its declared schema."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def load_ids(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(m.group(1)) for d in list_dirs(spark, path) if (m := LOAD_DIR.match(d)))


def not_landed(responses: DataFrame, path: str) -> DataFrame:
    """The responses of which a landing table has no row yet.

    A response that gives no rows never counts as landed; taking it again adds nothing.
    """
    spark = responses.sparkSession
    if not load_ids(spark, path):
        return responses
    landed = spark.read.schema("response_id bigint").parquet(path).select("response_id").distinct()
    return responses.join(landed, "response_id", "left_anti").select(*responses.columns)


def read_as_of(spark: SparkSession, path: str, version: int) -> DataFrame:
    """A landing table as it stood after load ``version``: rows of loads up to
    and including it, with only the columns those loads had. ``load_id`` is
    dropped.

    For a load-partitioned folder only the qualifying load directories are
    read (with schema merging), so columns first added by later loads do not
    appear. A single Parquet file holding all loads is filtered on
    ``load_id`` instead (the filter reaches the scan).
    """
    loads = [v for v in load_ids(spark, path) if v <= version]
    if loads:
        paths = [f"{path.rstrip('/')}/load_id={v}" for v in loads]
        df = spark.read.option("basePath", path).option("mergeSchema", "true").parquet(*paths)
        return df.drop("load_id")
    if list_dirs(spark, path) and not path.endswith(".parquet"):
        return spark.read.parquet(path).where(F.lit(False)).drop("load_id")
    return spark.read.parquet(path).where(F.col("load_id") <= F.lit(version)).drop("load_id")
