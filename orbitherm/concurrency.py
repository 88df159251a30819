"""Partitioning and concurrency helpers for workloads where Spark would underuse the cluster."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from orbitherm.session import unless_set

_FILES_PER_SPLIT = 128


def num_partitions_for_table(table_df: DataFrame) -> int:
    """Return a partition count that scales with a stored table, with at least one per core.

    Use it for steps that are expensive relative to their input size, such as parsing or writing
    many small files. Without an explicit count, AQE coalesces partitions by size.
    """
    return max(
        table_df.sparkSession.sparkContext.defaultParallelism,
        table_df.rdd.getNumPartitions(),
    )


def num_partitions_for_rows(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Return the smallest multiple of the core count that keeps tasks within `rows_per_task`."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_rows / (n_cores * rows_per_task)))


def dealt_out(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a fan-out, however small the input."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def limit_split_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Limit input splits to `max_bytes` within the context, for compute-heavy scans."""
    settings = {
        "maxPartitionBytes": max_bytes,
        "openCostInBytes": max_bytes // _FILES_PER_SPLIT,
    }
    return unless_set(
        spark, {f"spark.sql.files.{name}": size for name, size in settings.items()}
    )


@contextmanager
def meanwhile(spark: SparkSession, function: Callable[[], None]) -> Iterator[None]:
    """Run a short job in a background thread and wait for it when the context exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(function))
        yield
        future.result()


def map_concurrently(spark: SparkSession, function: Callable, items: Iterable) -> list:
    """Map `function` over `items` in threads, so chains of short jobs keep the executors busy."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        return [future.result() for future in futures]
