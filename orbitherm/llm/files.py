"""Read and write binary files in shared storage from Spark tasks."""

import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from orbitherm.llm.tasks import ship_package
from orbitherm.sources.storage import Folder

# Spark loads files up to this size whole, from any file system it supports. Larger files are
# streamed.
MAX_WHOLE_FILE_BYTES = 32 << 20

_BUFFER_BYTES = 1 << 20
_URI_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder. Fail if it is not empty, so that nothing is overwritten."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a stream to a temporary file and rename it to `uri` once the write completes.

    A failed attempt leaves a hidden file that readers skip. A retry commits to the same path, so
    output is never duplicated.
    """
    filesystem, path = _locate(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def map_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    read: Callable[[str, BinaryIO], Iterable[pa.RecordBatch]],
    ddl: str,
) -> DataFrame:
    """Build a DataFrame by calling `read` with each matching file's path and a seekable stream."""
    ship_package(spark)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_stream(uri, content) as stream:
                    yield from read(uri, stream)

    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    small_files = files.filter(f"length <= {MAX_WHOLE_FILE_BYTES}").select(
        "path", "content"
    )
    large_files = files.filter(f"length > {MAX_WHOLE_FILE_BYTES}").select("path")
    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        read_partition, ddl
    )


def _open_stream(uri: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BufferedReader(pa.BufferReader(content.as_buffer()), _BUFFER_BYTES)
    filesystem, path = _locate(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to an Arrow file system and path."""
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups("")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return filesystem, root.rstrip("/") + path
