"""I/O helpers for outputs partitioned as `craft_id=<id>`, which consist of many small files."""

import math
import os
from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from orbitherm.session import unless_set
from orbitherm.sources.storage import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SPLITS_PER_TASK = 16


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core instead of one per directory."""
    return unless_set(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    )


def coalesce_scan(scan: DataFrame) -> DataFrame:
    """Coalesce a scan into fewer tasks, as Spark's file open cost packs few small files per split."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(scan.rdd.getNumPartitions() / (n_cores * _SPLITS_PER_TASK))
    return scan.coalesce(n_cores * max(1, n_waves))


def write_by_craft(df: DataFrame, path: str, file_format: str) -> None:
    """Write `df` to a new directory, partitioned by craft, as `text` or as `csv` with a header.

    Rows must be sorted by craft within each partition. On a local or mounted file system, Hadoop
    spawns processes to set each file's permissions and commits all directories from one thread.
    To avoid that overhead on `file:` paths, each task writes and commits its own files.
    """
    folder = Folder(df.sparkSession, path)
    if not folder.uri().startswith("file:"):
        df.write.partitionBy("craft_id").save(path, file_format, header=True)
        return
    root = folder.absolute_path()
    columns = ",".join(df.drop("craft_id").columns)
    suffix, header, line_expr = {
        "csv": ("csv", f"{columns}\n", f"to_csv(struct({columns}))"),
        "text": ("txt", "", f"coalesce({columns}, '')"),
    }[file_format]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        file_name = f"part-{task.partitionId():05d}.{suffix}"
        batch_arrays = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        rows = (row for arrays in batch_arrays for row in zip(*arrays))
        for craft_id, craft_rows in groupby(rows, key=lambda row: row[0]):
            partition_dir = f"{root}/craft_id={craft_id}"
            temp_path = f"{partition_dir}/.{file_name}.{task.taskAttemptId()}"
            os.makedirs(partition_dir, exist_ok=True)
            with open(temp_path, "x", encoding="utf-8", newline="") as stream:
                stream.write(header)
                stream.writelines(f"{text}\n" for _, text in craft_rows)
            os.replace(temp_path, f"{partition_dir}/{file_name}")
            yield pa.record_batch({"craft": [craft_id]})

    os.makedirs(root)
    lines = df.selectExpr(
        f"coalesce(string(craft_id), '{_NULL_PARTITION}') AS id", f"{line_expr} AS line"
    )
    lines.mapInArrow(write_partition, "craft string").write.format("noop").mode(
        "append"
    ).save()
    folder.write_text("_SUCCESS", "")
