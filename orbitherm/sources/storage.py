"""Scratch space and versioned folders on the cluster's shared file system.

The library never deletes or overwrites data. Replacing a dataset creates a new version folder,
which becomes visible only once its completion marker is written. A job that fails at any point
leaves the previous version readable; expiring old versions is left to storage lifecycle rules.
"""

import os
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orbitherm.session import is_local

_COMPLETION_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"version=(\d+)-(.*)")

_scratch_owner = ContextVar("scratch_owner", default="batch")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new path in the shared folder that the cluster names in `spark.checkpoint.dir`.

    It lies under `orbitherm/<application id>/<owner>`, which can be expired once its owner is done.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    owner = f"{sc.applicationId}/{_scratch_owner.get()}"
    return f"{root.rstrip('/')}/orbitherm/{owner}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_of(owner: str) -> Iterator[None]:
    """Scope scratch paths created in this block to `owner`, such as a streaming micro-batch."""
    token = _scratch_owner.set(owner)
    try:
        yield
    finally:
        _scratch_owner.reset(token)


def save(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once for reuse, storing it in a scratch table that survives executor loss."""
    return save(df, scratch_dir(df.sparkSession, "rows"))


@dataclass(frozen=True)
class Folder:
    """A folder on any Hadoop-compatible file system, for markers and other small files."""

    spark: SparkSession
    path: str

    def create(self) -> None:
        fs, hadoop_path = self._locate(self.path)
        fs.mkdirs(hadoop_path)

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        fs, hadoop_path = self._locate(self.path)
        return fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        fs, hadoop_path = self._locate(self.path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/")

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(self.path)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def has(self, name: str) -> bool:
        fs, hadoop_path = self._locate(f"{self.path}/{name}")
        return fs.exists(hadoop_path)

    def file_sizes(self, names: Sequence[str]) -> list[int | None]:
        """Return the size in bytes of each named file, or None for a name that is not a file."""
        if self.uri().startswith("file:"):
            root = self.absolute_path()
            paths = (f"{root}/{name}" for name in names)
            return [
                os.path.getsize(path) if os.path.isfile(path) else None
                for path in paths
            ]
        fs, _ = self._locate(self.path)
        path_class = self.spark._jvm.org.apache.hadoop.fs.Path

        def get_file_size(name: str) -> int | None:
            hadoop_path = path_class(f"{self.path}/{name}")
            return fs.getLength(hadoop_path) if fs.isFile(hadoop_path) else None

        with ThreadPoolExecutor() as pool:
            return list(pool.map(get_file_size, names))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        fs, hadoop_path = self._locate(f"{self.path}/{name}")
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes:
        fs, hadoop_path = self._locate(f"{self.path}/{name}")
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def _locate(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


@dataclass(frozen=True)
class Version(Folder):
    """The folder for a single write attempt. `label` identifies the source of its data."""

    number: int
    label: str

    def is_complete(self) -> bool:
        return self.has(_COMPLETION_MARKER)

    def mark_complete(self) -> None:
        self.write_text(_COMPLETION_MARKER, "")


class VersionedFolder(Folder):
    """A folder of numbered versions. Supports one writer at a time and any number of readers."""

    def attempts(self) -> list[Version]:
        """Return all versions, including incomplete ones, newest first."""
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, self.names()))
        versions = [
            Version(self.spark, f"{self.path}/{m[0]}", int(m[1]), m[2]) for m in matches
        ]
        return sorted(versions, key=lambda version: -version.number)

    def completed(self) -> Iterator[Version]:
        """Iterate over the complete versions, newest first."""
        return (version for version in self.attempts() if version.is_complete())

    def find(self, label: str) -> Version | None:
        """Return the latest complete version with this label, or None if there is none."""
        candidates = (version for version in self.attempts() if version.label == label)
        return next((version for version in candidates if version.is_complete()), None)

    def begin(self, label: str) -> Version:
        """Create the folder for the next version."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-': {label!r}"
            )
        number = max((version.number for version in self.attempts()), default=0) + 1
        version = Version(
            self.spark, f"{self.path}/version={number:06d}-{label}", number, label
        )
        version.create()
        return version

    @contextmanager
    def new_version(self, label: str) -> Iterator[Version]:
        """Begin a version, and mark it complete if the block exits without an exception."""
        version = self.begin(label)
        yield version
        version.mark_complete()
