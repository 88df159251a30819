"""Read a delivery's CSV files from storage, using the paths listed in a catalogue."""

import posixpath
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from orbitherm.functions.sql import aliased_columns, quoted
from orbitherm.sources.delivery import (
    FILE_KEYS,
    HAS_KNOWN_FEED_AND_SPLIT,
    LINE_COLUMNS,
    Delivery,
    extra_columns_layout_sql,
    parse_header_sql,
    build_file_listing,
)
from orbitherm.sources.feeds import FEEDS, SPLITS
from orbitherm.sources.literal import create_literal_df
from orbitherm.sources.storage import Folder, materialize
from orbitherm.sources.text_files import TextFiles, relative_path_sql, steady_splits

# Spark plans a scan from a file listing, and the file headers are broadcast. To bound the size of
# both, a catalogue is loaded in batches of about this many files and at most this many bytes.
PART_FILES = 20_000
PART_BYTES = 4 << 40

_LISTING_DDL = (
    "file_id bigint, craft_id bigint, feed string, split string, file_path string,"
    " name string, absent boolean"
)
_CRAFT_IN_PATH = r"(?:^|/)craft_(\d+)/"
_SPLIT_IN_PATH = rf"(?:^|/)({'|'.join(SPLITS)})[^/]*/"
_FEED_IN_PATH = rf"({'|'.join(FEEDS)})[^/]*\.csv$"


class MisplacedFileError(ValueError):
    """Raised when a file looks like telemetry but its path prevents it from being loaded."""


@dataclass(frozen=True)
class DeliveryFolder:
    """The files listed in a catalogue, each with a `file_path` relative to a root folder.

    Only listed files with a known feed and split are read, and large files are split across tasks.
    Headers may use the senders' common column aliases, plus any others mapped in `renames`.
    """

    path: str
    catalogue: DataFrame
    renames: Mapping[str, str] = field(default_factory=dict)

    def parts(self) -> Iterator[Delivery]:
        """Yield the delivery in batches. Consume each batch before requesting the next."""
        folder = Folder(self.catalogue.sparkSession, self.path.rstrip("/"))
        listing_df = self.catalogue.selectExpr(
            *FILE_KEYS, "file_path", f"{HAS_KNOWN_FEED_AND_SPLIT} AS is_placed"
        )
        num_buckets = listing_df.count() // PART_FILES + 1
        with steady_splits(folder.spark):
            for bucket in range(num_buckets):
                rows = listing_df.filter(
                    f"pmod(xxhash64(file_path), {num_buckets}) = {bucket}"
                ).collect()
                for files in _batch_by_size(folder, rows):
                    yield _read(folder, files, self.renames)


def build_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """A catalogue of a folder's non-empty files, from paths like `craft_7/training/saaf.csv`.

    A folder's name must begin with the split, and the file's name must hold the feed. Without a
    craft's folder, the files are those of craft 1. Other files are listed without feed, but one
    that names a feed and no split is an error.
    """

    def extract_from_path(pattern: str) -> str:
        return f"nullif(regexp_extract(lower(file_path), {quoted(pattern)}, 1), '')"

    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    paths_df = files.select(
        *aliased_columns(
            file_path=relative_path_sql(Folder(spark, path), "_metadata.file_path")
        )
    )
    catalogue = materialize(
        paths_df.select(
            "file_path",
            *aliased_columns(
                file_id="xxhash64(file_path)",
                craft_id=f"coalesce(bigint({extract_from_path(_CRAFT_IN_PATH)}), 1)",
                feed=extract_from_path(_FEED_IN_PATH),
                split=extract_from_path(_SPLIT_IN_PATH),
            ),
        )
    )
    missing_split_df = catalogue.filter("feed IS NOT NULL AND split IS NULL")
    count, example_path = missing_split_df.selectExpr(
        "count(*)", "min(file_path)"
    ).first()
    if count:
        raise MisplacedFileError(
            f"Files that name a feed but no split: {count}, such as {example_path}."
            " Move them, or give a catalogue."
        )
    return catalogue


def _batch_by_size(folder: Folder, rows: list[Row]) -> Iterator[list[tuple]]:
    """Yield size-limited batches of `_LISTING_DDL` tuples. Only files to be read have a `name`."""
    feed_paths = [row.file_path for row in rows if row.is_placed]
    normalized_paths = {path: posixpath.normpath(f"./{path}") for path in feed_paths}
    sizes = dict(
        zip(normalized_paths, folder.file_sizes(list(normalized_paths.values())))
    )
    batch, batch_bytes = [], 0
    for *file_info, has_feed_and_split in rows:
        path = file_info[-1]
        size = sizes[path] if has_feed_and_split else 0
        if size and posixpath.basename(path).startswith(("_", ".")):
            raise MisplacedFileError(
                f"Spark skips names that start with '_' or '.': {path}"
            )
        if size and batch and batch_bytes + size > PART_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(
            (*file_info, normalized_paths[path] if size else None, size is None)
        )
        batch_bytes += size or 0
    yield batch


def _read(folder: Folder, files: list[tuple], renames: Mapping[str, str]) -> Delivery:
    text_files = TextFiles(folder, sorted({name for *_, name, _ in files if name}))
    splits_df = materialize(
        create_literal_df(folder.spark, files, _LISTING_DDL)
        .join(text_files.splits(), "name", "left")
        .selectExpr("*", f"{parse_header_sql('head', renames)} AS header")
        .selectExpr("*", extra_columns_layout_sql())
    )
    lines_df = text_files.lines_of(splits_df).filter("raw_line != ''")
    return Delivery(
        build_file_listing(
            splits_df.filter("coalesce(n_before, 0) = 0"), "absent", "n_nonempty"
        ),
        lines_df.select(*LINE_COLUMNS),
    )
