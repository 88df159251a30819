"""Staged tables that store every source column as a separate, typed column.

Columns in a feed's schema keep their declared types. The types of *extra* columns are inferred from
all loaded values of a feed and split: `bigint` or `boolean` if every value is present and parses as
that type, else `double` if all non-null values are numeric, else `string` (also for empty tables).
"""

from collections import defaultdict
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructField

from orbitherm.concurrency import map_concurrently, limit_split_size
from orbitherm.functions.csv import matches_type_format, try_cast_strict
from orbitherm.functions.numeric import finite_or_null
from orbitherm.functions.sql import aliased_columns, over, quoted
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.delivery import (
    FILE_KEYS,
    HAS_KNOWN_FEED_AND_SPLIT,
    declared_columns_sql,
)
from orbitherm.sources.feeds import FEEDS, TRAIN
from orbitherm.sources.further_texts import (
    STORED_COLUMNS,
    expand_to_columns,
    count_value_patterns,
)
from orbitherm.sources.literal import create_literal_df
from orbitherm.sources.staging import StagedTables
from orbitherm.sources.storage import Folder, Version

MAX_COLUMNS = 20_000

# Feeds whose numeric extra columns are used as features, listed in feature order.
FEATURE_FEEDS = ("saaf", "ftl", "ltdata")

_TYPED_DIR = "_typed"
_TABLE_KEYS = ["feed", "split"]
_SOURCE_NAME_KEY = "delivered_as"
_NUMERIC_TYPES = ("bigint", "double")

# Use small splits: staged text is highly compressed and every value has to be parsed.
_SPLIT_BYTES = 16 << 20

# Spark's codegen for aggregations is limited to 100 fields. Each scan reads only its own columns.
_COLUMNS_PER_SCAN = 16
_COLUMN_STATS_DDL = (
    "feed string, split string, column_name string, column_type string, n_rows bigint,"
    " n_missing bigint, min_value double, mean_value double, max_value double"
)


class ExtraFeature(NamedTuple):
    feed: str
    name: str


def write_typed_tables(version: Version) -> None:
    """Write a typed table to a staged delivery for each feed and split that has a header."""
    staged = StagedTables([version])
    loaded = staged.loaded_with_texts()

    def write_table(table_key: tuple[str, str]) -> None:
        feed, split = table_key
        declared = FEEDS[feed].columns
        column_types = dict(sorted(extra_types[table_key].items()))
        used_names = {*FILE_KEYS, *declared, ""}
        columns = [
            col(name).alias(name, metadata={_SOURCE_NAME_KEY: name})
            for name in declared
        ]
        for index, name in enumerate(column_types):
            value = col(f"value_{index}")
            columns.append(
                value.alias(
                    _make_unique_name(name, used_names),
                    metadata={_SOURCE_NAME_KEY: name},
                )
            )
        table_df = loaded.filter(f"feed = '{feed}' AND split = '{split}'")
        expanded_df = expand_to_columns(
            table_df.select("file_id", "craft_id", *declared, *STORED_COLUMNS),
            column_types,
        )
        typed_df = expanded_df.select("file_id", "craft_id", *columns)
        typed_df.write.parquet(f"{version.path}/{_TYPED_DIR}/{feed}-{split}")

    with limit_split_size(version.spark, _SPLIT_BYTES):
        extra_types = _infer_extra_column_types(staged)
        Folder(version.spark, f"{version.path}/{_TYPED_DIR}").create()
        map_concurrently(version.spark, write_table, extra_types)


class TypedTables:
    """Reads the output of `write_typed_tables` into `tables`, keyed by feed and split.

    Spark column names are case-insensitive, so colliding names get underscores appended.
    The original header name is kept in every column's metadata.
    """

    def __init__(self, version: Version):
        if not version.has(_TYPED_DIR):
            raise FileNotFoundError(
                f"The delivery in {version.path} was not staged with types"
            )
        self._spark = version.spark
        folder = Folder(version.spark, f"{version.path}/{_TYPED_DIR}")
        names = sorted(folder.names())
        paths = [f"{folder.path}/{name}" for name in names]
        dfs = map_concurrently(
            self._spark, lambda path: self._spark.read.parquet(path), paths
        )
        self.tables = {tuple(name.split("-")): df for name, df in zip(names, dfs)}

    def further_features(self) -> list[ExtraFeature]:
        """Return the numeric extra columns of the training tables, ordered by feed and then name."""
        return [
            ExtraFeature(feed, name)
            for feed in FEATURE_FEEDS
            if (feed, TRAIN) in self.tables
            for name, field in sorted(
                _fields_by_source_name(self.tables[feed, TRAIN]).items()
            )
            if name not in FEEDS[feed].columns
            and field.dataType.simpleString() in _NUMERIC_TYPES
        ]

    def feed(self, feed: str, numeric_columns: dict[str, str]) -> DataFrame:
        """Return a feed's rows from both splits, with the requested extra columns as finite doubles.

        `numeric_columns` maps output names to header names. A value is null if its table lacks
        the column or if it is not a finite number.
        """
        extra_ddl = "".join(f", {column} double" for column in numeric_columns)
        ddl = f"craft_id bigint, split string, {FEEDS[feed].ddl}{extra_ddl}"
        dfs = [create_literal_df(self._spark, [], ddl)]
        for (table_feed, split), df in self.tables.items():
            if table_feed == feed:
                fields = _fields_by_source_name(df)
                values = {
                    alias: _to_finite_double_sql(fields[name])
                    for alias, name in numeric_columns.items()
                    if name in fields
                }
                columns = aliased_columns(split=quoted(split), **values)
                dfs.append(df.select("craft_id", *FEEDS[feed].columns, *columns))
        return union_by_name(dfs)

    def description(self) -> DataFrame:
        """Return the type, row count, null count, min, mean and max of every source column.

        Booleans are treated as 0 and 1, and strings are measured by their length.
        """
        dfs = [create_literal_df(self._spark, [], _COLUMN_STATS_DDL)]
        for (feed, split), df in self.tables.items():
            key_columns = aliased_columns(feed=quoted(feed), split=quoted(split))
            for columns in batched(
                _fields_by_source_name(df).items(), _COLUMNS_PER_SCAN
            ):
                summaries = array(*(_summarise_column(*column) for column in columns))
                dfs.append(
                    df.agg(summaries.alias("own")).select(*key_columns, inline("own"))
                )
        return union_by_name(dfs)


def _infer_extra_column_types(
    staged: StagedTables,
) -> dict[tuple[str, str], dict[str, str]]:
    """Infer the type of each extra column, per feed and split."""
    extra_names_sql = f"array_except(header, {declared_columns_sql()})"
    headers = staged.files().filter(
        f"{HAS_KNOWN_FEED_AND_SPLIT} AND header IS NOT NULL"
    )
    names = headers.selectExpr(
        *_TABLE_KEYS, f"explode_outer({extra_names_sql}) AS name"
    )
    pattern_counts = count_value_patterns(
        staged.loaded_with_texts().filter(HAS_KNOWN_FEED_AND_SPLIT)
    )
    narrowest_type = f"""CASE
        WHEN {try_cast_strict("text", "bigint")} IS NOT NULL THEN 'bigint'
        WHEN {matches_type_format("text", "double")} THEN 'double'
        WHEN {matches_type_format("text", "boolean")} THEN 'boolean'
    END AS fits"""
    count_conditions = {
        "n_unnamed": "name IS NULL",
        "n_present": "text IS NOT NULL",
        "n_bigint": "fits = 'bigint'",
        "n_double": f"fits IN {_NUMERIC_TYPES}",
        "n_boolean": "fits = 'boolean'",
    }
    column_type = """CASE
        WHEN n_rows = 0 THEN 'string'
        WHEN n_bigint = n_rows THEN 'bigint'
        WHEN n_boolean = n_rows THEN 'boolean'
        WHEN n_double = n_present THEN 'double'
        ELSE 'string'
    END"""
    counts = {
        name: f"sum(if({condition}, n, 0))"
        for name, condition in count_conditions.items()
    }
    columns = (
        union_by_name([pattern_counts.selectExpr("*", narrowest_type), names])
        .groupBy(*_TABLE_KEYS, "name")
        .agg(*aliased_columns(**counts))
        .selectExpr("*", f"coalesce(sum(n_unnamed) {over(_TABLE_KEYS)}, 0) AS n_rows")
        .selectExpr(*_TABLE_KEYS, "name", column_type)
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"The headers name more than {MAX_COLUMNS} further columns")
    types_by_table = defaultdict(dict)
    for feed, split, name, column_type in columns:
        types_by_table[feed, split] |= {} if name is None else {name: column_type}
    return types_by_table


def _make_unique_name(name: str, used_names: set[str]) -> str:
    while name.lower() in used_names:
        name += "_"
    used_names.add(name.lower())
    return name


def _fields_by_source_name(df: DataFrame) -> dict[str, StructField]:
    return {
        f.metadata[_SOURCE_NAME_KEY]: f
        for f in df.schema
        if _SOURCE_NAME_KEY in f.metadata
    }


def _quote_identifier(field: StructField) -> str:
    return "`" + field.name.replace("`", "``") + "`"


def _to_finite_double_sql(field: StructField) -> str:
    is_numeric = field.dataType.simpleString() in _NUMERIC_TYPES
    value = _quote_identifier(field)
    return finite_or_null(
        f"double({value})"
        if is_numeric
        else try_cast_strict(f"string({value})", "double")
    )


def _summarise_column(name: str, field: StructField) -> Column:
    """Return an aggregate expression that computes a column's summary statistics as a struct."""
    value = _quote_identifier(field)
    column_type = field.dataType.simpleString()
    numeric_value = finite_or_null(
        f"double(length({value}))" if column_type == "string" else f"double({value})"
    )
    stats = aliased_columns(
        column_type=quoted(column_type),
        n_rows="count(*)",
        n_missing=f"count(*) - count({value})",
        min_value=f"min({numeric_value})",
        mean_value=f"avg({numeric_value})",
        max_value=f"max({numeric_value})",
    )
    return struct(lit(name).alias("column_name"), *stats)
