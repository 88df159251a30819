"""Merge-on-read tables whose upsert cost scales with the size of the change, not of the table.

Each upsert writes a new version folder of Parquet files with only the changed rows (a delta); reads
return the latest row for each key. Upserts are idempotent per label, such as a batch number, so a
job that retries its last step after a restart neither loses nor duplicates data.

Deltas are compacted as they accumulate, so readers only ever need to scan a bounded number of
versions.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructField, StructType

from orbitherm.functions.sql import over
from orbitherm.sources.storage import Version, VersionedFolder, materialize

# Upserting a row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "removed"

MAX_LIVE_VERSIONS = 8

# Version labels for a full snapshot, and for the merged deltas since the last snapshot.
_COMPACTED, _FOLDED = "compacted", "folded"
_SCHEMA = "_SCHEMA"


def build_range_filter(probe_df: DataFrame, column: str) -> Column:
    """Build a filter on the min/max range of `column` in `probe_df`, which should be cheap to read.

    The bounds are literals, so a scan can skip files outside the time range.
    """
    lower_bound, upper_bound = probe_df.selectExpr(
        f"min({column})", f"max({column})"
    ).first()
    return col(column).between(lower_bound, upper_bound)


class KeyedTable:
    """A table with one row per primary key. The `keys` columns must be non-null."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return any(self._folder.completed())

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current(lambda df: df)

    def lookup(self, probe_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the current rows that match a row of `probe_df` on the join keys `on`.

        The last join key should be a numeric time column; see `build_range_filter`.
        """
        range_filter = build_range_filter(probe_df, on[-1])
        return self._current(
            lambda df: df.filter(range_filter).join(probe_df, list(on), "left_semi")
        )

    def joined(self, probe_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Like `lookup`, but an inner join: one row per match, with `probe_df`'s other columns."""
        range_filter = build_range_filter(probe_df, on[-1])
        probe_columns = probe_df.drop(*on).columns
        *delta_versions, base_version = self._live_versions()
        base_df = self._scan([base_version])
        result_df = base_df.filter(range_filter).join(probe_df, list(on))
        if delta_versions:
            changes_df = self._scan(delta_versions).filter(range_filter)
            latest_df = (
                self._newest(changes_df) if len(delta_versions) > 1 else changes_df
            ).join(probe_df, list(on))
            result_df = result_df.join(changes_df, self.keys, "left_anti").unionByName(
                latest_df
            )
        return _drop_tombstones(result_df.select(*base_df.columns, *probe_columns))

    def upsert(self, label: str, get_changes: Callable[[], DataFrame]) -> DataFrame:
        """Upsert `get_changes()`, one row per key, unless this label was already committed.

        Returns the rows stored under the label.
        """
        version = self._folder.find(label) or self._write(label, get_changes())
        if version.number > MAX_LIVE_VERSIONS:
            self._fold_if_due()
        return _drop_tombstones(self._scan([version]))

    def differing(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that are new or differ from the stored row."""
        if not self.exists():
            return df
        df = materialize(df)
        row_struct_expr = f"struct({', '.join(df.columns)}) AS whole_row"
        stored_df = self.lookup(df, self.keys).selectExpr(row_struct_expr)
        changed_df = df.selectExpr("*", row_struct_expr).join(
            stored_df, "whole_row", "left_anti"
        )
        return changed_df.drop("whole_row")

    def compact(self) -> None:
        """Write the current rows as a full snapshot, so readers can skip all earlier versions."""
        self._write(_COMPACTED, self.read().repartitionByRange(*reversed(self.keys)))

    def _fold_if_due(self) -> None:
        """At the version limit, merge the deltas; fully compact once they reach half the base size."""
        *delta_versions, base_version = self._live_versions()
        if len(delta_versions) < MAX_LIVE_VERSIONS:
            return
        changes_df = self._scan(delta_versions)
        if 2 * changes_df.count() >= self._scan([base_version]).count():
            self.compact()
        else:
            latest_df = self._newest(changes_df).drop("version_no")
            self._write(_FOLDED, latest_df.repartitionByRange(*reversed(self.keys)))

    def _current(self, apply_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Filter the base and the deltas, then merge them into the current rows.

        The base is usually by far the largest version, so it is filtered but never sorted.
        """
        *delta_versions, base_version = self._live_versions()
        base_df = self._scan([base_version])
        result_df = apply_filter(base_df)
        if delta_versions:
            changes_df = apply_filter(self._scan(delta_versions))
            latest_df = (
                self._newest(changes_df) if len(delta_versions) > 1 else changes_df
            )
            result_df = result_df.join(changes_df, self.keys, "left_anti").unionByName(
                latest_df
            )
        return _drop_tombstones(result_df.select(*base_df.columns))

    def _write(self, label: str, df: DataFrame) -> Version:
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.selectExpr("*", f"false AS {TOMBSTONE_COLUMN}")
        with self._folder.new_version(label) as version:
            df = df.selectExpr("*", f"{version.number} AS version_no")
            df.write.mode("append").parquet(version.path)
            version.write_text(_SCHEMA, df.schema.json())
        return version

    def _live_versions(self) -> list[Version]:
        """Return the versions a reader must scan, newest first. The last one is the base."""
        attempts = self._folder.attempts()
        snapshots = [version for version in attempts if version.label == _COMPACTED]
        base_version = next(
            filter(Version.is_complete, snapshots + attempts[::-1]), None
        )
        if base_version is None:
            raise FileNotFoundError(f"Nothing has been stored in {self._folder.path}")
        delta_versions = []
        for version in filter(
            Version.is_complete, attempts[: attempts.index(base_version)]
        ):
            delta_versions.append(version)
            if version.label == _FOLDED:
                break
        return [*delta_versions, base_version]

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        schema = StructType.fromJson(json.loads(versions[0].read_text(_SCHEMA)))
        paths = [version.path for version in versions]
        return self._folder.spark.read.schema(schema).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() {over(self.keys, 'version_no DESC')} AS age"
        return df.selectExpr("*", row_number_expr).filter("age = 1").drop("age")


class TotalsTable(KeyedTable):
    """Running totals per key. Sums numbers and arrays (element-wise); keeps the greatest struct."""

    def add(self, label: str, totals_df: DataFrame) -> DataFrame:
        """Add one delivery's totals, once per label, and return the updated totals for its keys."""
        return self.upsert(
            label, lambda: self._combined(totals_df) if self.exists() else totals_df
        )

    def _combined(self, totals_df: DataFrame) -> DataFrame:
        totals_df = materialize(totals_df)
        value_fields = [
            field for field in totals_df.schema if field.name not in self.keys
        ]
        stored_df = self.lookup(totals_df, self.keys).withColumnsRenamed(
            {field.name: f"stored_{field.name}" for field in value_fields}
        )
        joined_df = totals_df.join(stored_df, self.keys, "left")
        return joined_df.selectExpr(
            *self.keys, *map(_merge_field_sql, value_fields)
        ).select(*totals_df.columns)


def _merge_field_sql(field: StructField) -> str:
    new_col = field.name
    stored_col = f"stored_{field.name}"
    if isinstance(field.dataType, ArrayType):
        merge_expr = f"zip_with({stored_col}, {new_col}, (a, b) -> a + b)"
    elif isinstance(field.dataType, StructType):
        merge_expr = f"greatest({stored_col}, {new_col})"
    else:
        merge_expr = f"{stored_col} + {new_col}"
    return f"coalesce({merge_expr}, {stored_col}, {new_col}) AS {new_col}"


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN, "version_no")
