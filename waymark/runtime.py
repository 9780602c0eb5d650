"""Spark session utilities: row limits, shared scratch storage and size-checked broadcasts."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowLimit:
    """A row count threshold that can be overridden in the session config. Limits never affect results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum average number of rows per slice when a large group is split.
MIN_SLICE_ROWS = RowLimit("spark.waymark.minSliceRows", 10_000)
# Maximum number of rows passed to an in-memory step (graph search, line simplification) at once.
MAX_TASK_ROWS = RowLimit("spark.waymark.maxTaskRows", 500_000)
# Maximum number of rows to broadcast.
MAX_BROADCAST_ROWS = RowLimit("spark.waymark.maxBroadcastRows", 500_000)
# Join keys with more rows than this on either side are salted into tiles.
TILE_ROWS = RowLimit("spark.waymark.tileRows", 256)


@contextmanager
def override_conf(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def is_running(spark: SparkSession) -> bool:
    """Return whether the session is still running."""
    return spark.sparkContext._jsc is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that is cleaned up when the application exits."""
    return f"{_create_application_dir(spark.sparkContext, _get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives downstream steps
    column pruning, filter pushdown and accurate size statistics for join planning.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a join side if it is within the row limit; otherwise prepare it for a skew-aware shuffle join."""
    row_count = df.count() if row_count is None else row_count
    return (
        F.broadcast(df)
        if row_count <= MAX_BROADCAST_ROWS.get(df.sparkSession)
        else prepare_for_skew_join(df)
    )


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance a join side that was aggregated on the join key, so AQE can split hot keys on the other side.

    AQE splits a skewed partition only if both sides are read directly from the join's own shuffles. An aggregate on
    the join key would be joined without another shuffle, so its partitioning is discarded first.
    """
    return df.hint("rebalance")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by input bytes, so a small but expensive input would otherwise run in a single task.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so small Spark jobs do not leave the cluster idle. Block until all finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern on any file system the session can access."""
    filesystem, path = resolve_hadoop_path(spark.sparkContext, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def resolve_hadoop_path(context: SparkContext, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="waymark-"))
    return context.getCheckpointDir()


@cache
def _create_application_dir(context: SparkContext, shared_folder: str) -> str:
    """Create a scratch directory for this application. Only this directory is deleted on exit."""
    filesystem, path = resolve_hadoop_path(
        context, f"{shared_folder}/waymark-{uuid4().hex}"
    )
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return filesystem.makeQualified(path).toString()
