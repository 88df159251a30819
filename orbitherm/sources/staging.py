"""Write and read the staging tables for CSV deliveries.

A single pass over a delivery writes three datasets, each partitioned by feed and split:

    dataset=loaded/feed=saaf/split=train       the typed rows
    dataset=rejected/feed=saaf/split=train     the quarantined lines
    dataset=listed/feed=saaf/split=train       the file listing, with headers
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orbitherm.functions.csv import NULL_VALUES
from orbitherm.functions.sql import aliased_columns
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.delivery import (
    FEED_COLUMNS,
    FILE_KEYS,
    HAS_KNOWN_FEED_AND_SPLIT,
    Delivery,
)
from orbitherm.sources.feeds import FEEDS, SERIES, Feeds
from orbitherm.sources.further_texts import STORED_COLUMNS
from orbitherm.sources.storage import Version, VersionedFolder, save

_QUARANTINE_COLUMNS = ("file_id", "line_no", "reason", "bad_column", "raw_line")

_SCHEMA = ", ".join(
    [
        "file_id bigint, craft_id bigint",
        *(f"{name} {dtype}" for name, dtype in FEED_COLUMNS.items()),
        "extras map<string, string>, further_names string, further_texts string",
        "line_no bigint, raw_line string, reason string, bad_column string",
        "file_path string, absent boolean, header array<string>",
        "version string, dataset string, feed string, split string",
    ]
)

# A version stores either the `extras` map or the two packed strings it is built from.
_EXTRA_VALUES_SQL = r"split(further_texts, '\n')"
_EXTRAS_MAP_SQL = rf"""coalesce(extras, map_filter(
    map_from_arrays(split(further_names, '\n'), {_EXTRA_VALUES_SQL}), (name, text) -> text NOT IN {NULL_VALUES}
), map()) AS extras"""


def stage_delivery(delivery: Delivery, version: Version) -> None:
    """Write a delivery to a version folder. Files from unknown feeds are listed but not loaded."""
    lines_df = delivery.staged_lines().selectExpr(
        "* EXCEPT (raw_line)",
        "nvl2(reason, raw_line, NULL) AS raw_line",
        "nvl2(reason, 'rejected', 'loaded') AS dataset",
    )
    files_df = delivery.files.selectExpr(
        "* EXCEPT (n_data_lines)", "'listed' AS dataset"
    )
    writer = union_by_name([lines_df, files_df]).write.mode("append")
    writer.partitionBy("dataset", "feed", "split").parquet(version.path)


def replace_quarantine(delivery: Delivery, path: str) -> DataFrame:
    """Write only the rejected lines, so they can be fixed before anything is loaded."""
    rejected_df = (
        delivery.parsed_lines(*FEEDS)
        .filter("reason IS NOT NULL")
        .select(*_QUARANTINE_COLUMNS)
    )
    with VersionedFolder(rejected_df.sparkSession, path).new_version(
        "delivery"
    ) as version:
        return save(rejected_df, f"{version.path}/lines")


class StagedTables:
    """Reader for data staged in one or more version folders with the same parent."""

    def __init__(self, versions: Sequence[Version]):
        if not versions:
            raise FileNotFoundError("No delivery has been staged")
        self._versions = versions

    def feeds(self) -> Feeds:
        """Return each feed's loaded rows with its declared columns, `extras` and source `file_id`."""
        return {
            name: self._read(f"dataset = 'loaded' AND feed = '{name}'").selectExpr(
                *SERIES, *feed.columns, _EXTRAS_MAP_SQL, "file_id"
            )
            for name, feed in FEEDS.items()
        }

    def loaded(self) -> DataFrame:
        """Return the loaded rows of all feeds as one DataFrame."""
        return self._read("dataset = 'loaded'").selectExpr(
            *FILE_KEYS, *FEED_COLUMNS, _EXTRAS_MAP_SQL
        )

    def loaded_with_texts(self) -> DataFrame:
        """Like `loaded`, but with the extra columns as stored packed strings instead of `extras`."""
        return self._read("dataset = 'loaded'").select(
            *FILE_KEYS, *FEED_COLUMNS, *STORED_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source location and rejection reason."""
        return self._read("dataset = 'rejected'").select(*_QUARANTINE_COLUMNS)

    def files(self) -> DataFrame:
        """Return the listed files with their path, header and `absent` flag."""
        return self._read("dataset = 'listed'").select(
            *FILE_KEYS, "file_path", "absent", "header"
        )

    def summary(self, *group_keys: str) -> DataFrame:
        """Return file, row and null counts and the time range, grouped by any of `FILE_KEYS`."""
        file_counts = aliased_columns(
            files_listed="count_if(dataset = 'listed')", files_absent="count_if(absent)"
        )
        known_feeds_df = self._read(f"feed IN {tuple(FEEDS)}")
        return (
            known_feeds_df.groupBy(*group_keys)
            .agg(*file_counts, *aliased_columns(**_load_stats_aggregates()))
            .drop("further_cells")
        )

    def file_accounts(self) -> DataFrame:
        """Return each file's load stats and `status`: 'unplaced', 'absent', 'empty' or 'loaded'."""
        status_expr = f"""CASE
            WHEN NOT every({HAS_KNOWN_FEED_AND_SPLIT}) THEN 'unplaced'
            WHEN bool_or(absent) THEN 'absent'
            WHEN count(header) = 0 THEN 'empty'
            ELSE 'loaded'
        END"""
        return (
            self._read("true")
            .groupBy("file_id")
            .agg(*aliased_columns(status=status_expr, **_load_stats_aggregates()))
        )

    def _read(self, partition_filter: str) -> DataFrame:
        first_version = self._versions[0]
        reader = first_version.spark.read.schema(_SCHEMA).option(
            "basePath", first_version.path.rpartition("/")[0]
        )
        return reader.parquet(*[version.path for version in self._versions]).filter(
            partition_filter
        )


def _load_stats_aggregates() -> dict[str, str]:
    null_count_cases = " ".join(
        f"WHEN '{name}' THEN {' + '.join(f'int({column} IS NULL)' for column in feed.columns)}"
        for name, feed in FEEDS.items()
    )
    event_time_expr = "if(dataset = 'loaded', coalesce(ut_ms, utb_ms), NULL)"
    non_null_extras_expr = f"coalesce(map_values(extras), filter({_EXTRA_VALUES_SQL}, text -> text NOT IN {NULL_VALUES}))"
    num_extras_expr = f"coalesce(array_size({non_null_extras_expr}), 0)"
    return {
        "rows_loaded": "count_if(dataset = 'loaded')",
        "rows_rejected": "count_if(dataset = 'rejected')",
        "null_cells": f"sum(if(dataset = 'loaded', CASE feed {null_count_cases} END, 0))",
        "further_cells": f"sum(if(dataset = 'loaded', {num_extras_expr}, 0))",
        "first_ms": f"min({event_time_expr})",
        "last_ms": f"max({event_time_expr})",
    }
