"""Session helpers: where shared state (checkpoints, stored tables) lives, and
concurrent submission of independent jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Session setting naming the root of the table store. When unset, the store
# lives under the session's shared checkpoint folder.
STORE_CONF = "lapforge.store.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none (a local test session), the checkpoint folder
    is set under the session's warehouse folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        d = f"{base}/_lapforge_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def store_dir(spark: SparkSession) -> str:
    """Root of the versioned table store (bronze, silver, gold, landing)."""
    d = spark.conf.get(STORE_CONF, None)
    return (d or f"{shared_dir(spark)}/lapforge-store").rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared store."""
    return f"{store_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(actions: Sequence[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Run independent Spark actions (writes of different tables, say) from
    several driver threads at once and return their results in order.

    Spark schedules the jobs of all threads on the cluster together, so many
    small jobs share the executors instead of queueing one after another. The
    first failure is raised once every action has finished.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        wait(futures)
    return [f.result() for f in futures]


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for what runs within the block."""
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def small_batches(spark: SparkSession, rows: int = 2000) -> AbstractContextManager[None]:
    """Hand Python functions this many rows at once, at most.

    Spark's own number suits short rows. Of whole texts it makes batches of tens
    of megabytes, which the executor and each Python worker hold several times.
    It holds for what runs within the block; a smaller number of the session stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    own = int(spark.conf.get(name))
    return _settings(spark, {name: str(min(own, rows) if own > 0 else rows)})


def bloom_joins(spark: SparkSession, broadcasts: bool = True) -> AbstractContextManager[None]:
    """Let Spark drop rows of a join's larger side by a Bloom filter before it shuffles them.

    Spark does so by itself for very large scans only. It holds for what runs
    within the block; the smaller side needs a comparison in its filter.
    Without ``broadcasts`` no table is sent whole to every task. Spark judges a
    stored table by its packed files, which may be a hundredth of its rows in memory.
    """
    settings = {"applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1g"}
    settings = {f"spark.sql.optimizer.runtime.bloomFilter.{k}": v for k, v in settings.items()}
    return _settings(spark, settings if broadcasts else settings | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
