"""Helpers for multi-step jobs: scratch space, materialization, caching and parallel actions."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_ACTIONS = 8

T = TypeVar("T")


@cache
def _local_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tertulia-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def size_setting_bytes(spark: SparkSession, config_key: str) -> int:
    """Return a size setting such as ``64m`` in bytes, or 0 if disabled by a negative value."""
    value = spark.conf.get(config_key)
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    return 0 if value.startswith("-") else java_utils.byteStringAsBytes(value)


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    return _local_temp_folder()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for the output of one run."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def written(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new path (shared scratch space by default) and read it back.

    A checkpoint inherits Spark's size estimate for its plan, which then drives join planning.
    Files report their actual size, so use this when the estimate is far off.
    """
    path = path or scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
