"""Parsing of a CSV delivery into a table of files and a table of their data lines."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orbitherm.concurrency import num_partitions_for_table
from orbitherm.functions.csv import (
    NULL_VALUES,
    null_if_missing,
    split_fields,
    try_cast_strict,
)
from orbitherm.functions.sql import aliased_columns, quoted, string_array
from orbitherm.sources.feeds import FEEDS, SPLITS, TARGET, require_columns
from orbitherm.sources.line_fields import cut_fields

FILE_KEYS = ("file_id", "craft_id", "feed", "split")
LINE_COLUMNS = (*FILE_KEYS, "header", "further", "line_no", "raw_line")

# Column name to data type, across all feeds.
FEED_COLUMNS = {
    name: dtype for feed in FEEDS.values() for name, dtype in feed.columns.items()
}
_MAX_DECLARED_COLUMNS = max(len(feed.columns) for feed in FEEDS.values())

# Files are parsed in blocks of this many lines, so a large file is distributed across tasks.
_BLOCK_LINES = 4096
_FIRST_LINE_PATTERN = quoted(r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)")

# SQL predicate: the file's feed and split map to one of the twelve feed tables.
HAS_KNOWN_FEED_AND_SPLIT = (
    f"coalesce(feed IN {tuple(FEEDS)} AND split IN {SPLITS}, false)"
)

# Header names commonly used in source files, mapped to the declared column names of each feed.
DEFAULT_COLUMN_ALIASES = {"ftl": {"type": "point_type"}, "power": {"NPWD2372": TARGET}}


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a file catalogue with the `FILE_KEYS` and `file_path` from a `.csv` file or Parquet."""
    df = (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    require_columns(df, (*FILE_KEYS, "file_path"), path)
    return df.withColumns(
        {name: col(name).cast("bigint") for name in ("file_id", "craft_id")}
    )


def parse_header_sql(line: str, renames: Mapping[str, str] | None = None) -> str:
    """Build SQL to parse a header. If `renames` is given, apply it and `DEFAULT_COLUMN_ALIASES`."""
    if renames is None:
        return split_fields(line)
    cases = [
        f"WHEN given = {quoted(old)} THEN {quoted(new)}" for old, new in renames.items()
    ] + [
        f"WHEN given = '{old}' AND feed = '{feed}' THEN '{new}'"
        for feed, aliases in DEFAULT_COLUMN_ALIASES.items()
        for old, new in aliases.items()
    ]
    return f"transform({split_fields(line)}, given -> CASE {' '.join(cases)} ELSE given END)"


def declared_columns_sql() -> str:
    """Build SQL for the declared column names of a row's `feed`, in schema order."""
    cases = " ".join(
        f"WHEN '{name}' THEN {string_array(feed.columns)}"
        for name, feed in FEEDS.items()
    )
    return f"(CASE feed {cases} END)"


def extra_columns_layout_sql() -> str:
    """Build the select expression for `further`, a struct describing a `header`'s extra columns.

    It holds the `names` and positions (`places`) of the undeclared columns, the newline-delimited
    names (`joined`), and the `layout` of the full header for `cut_fields`.
    """
    names = f"array_except(header, {declared_columns_sql()})"
    positions = f"transform({names}, own -> int(array_position(header, own)) - 1)"
    joined_names = rf"if(size({names}) > 0, concat_ws('\n', {names}), NULL)"
    declared_positions = ", ".join(
        map(_header_position_sql, range(_MAX_DECLARED_COLUMNS))
    )
    layout = f"CAST(concat(array(size(header), {declared_positions}), {positions}) AS array<string>)"
    return (
        f"struct({names} AS names, {positions} AS places, {joined_names} AS joined,"
        f" concat_ws(' ', {layout}) AS layout) AS further"
    )


@dataclass(frozen=True)
class Delivery:
    """A batch of catalogued CSV files. A file's first non-empty line is its header; the rest are data.

    `files` has the `FILE_KEYS`, `file_path`, `absent`, `header` (nullable) and `n_data_lines`.
    `lines` has the `FILE_KEYS`, `header`, `further` (see `extra_columns_layout_sql`), `line_no`
    (1-based, including header and blank lines) and `raw_line`.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_bodies(
        cls, catalogue: DataFrame, renames: Mapping[str, str] | None = None
    ) -> "Delivery":
        """Build a delivery from a catalogue with file contents in `body` (null for a missing file).

        Header names must match exactly unless `renames` is given; see `parse_header_sql`.
        """
        with_header = catalogue.selectExpr(
            "*",
            f"nullif(regexp_extract(body, {_FIRST_LINE_PATTERN}, 1), '') AS header_line",
            r"split(replace(body, '\r\n', '\n'), '\n') AS lines",
        ).selectExpr("*", f"{parse_header_sql('header_line', renames)} AS header")
        block_offsets = f"sequence(header_no, size(lines), {_BLOCK_LINES})"
        block = f"slice(lines, n_before + 1, {_BLOCK_LINES}) AS block"
        lines = (
            with_header.selectExpr(
                "*", "int(array_position(lines, header_line)) AS header_no"
            )
            .selectExpr("*", f"explode({block_offsets}) AS n_before")
            .selectExpr(
                *FILE_KEYS, "header", extra_columns_layout_sql(), "n_before", block
            )
            .repartition(num_partitions_for_table(catalogue), "file_id", "n_before")
            .selectExpr("*", "posexplode_outer(block) AS (index, raw_line)")
            .filter("raw_line != ''")
            .selectExpr("*", "n_before + index + 1L AS line_no")
            .select(*LINE_COLUMNS)
        )
        n_nonempty = "array_size(array_remove(lines, ''))"
        return cls(build_file_listing(with_header, "body IS NULL", n_nonempty), lines)

    def parts(self) -> Iterator["Delivery"]:
        """Yield this delivery as the only batch to load."""
        yield self

    def of_feeds(self, *feeds: str) -> "Delivery":
        """Filter the delivery to the given feeds."""
        feed_filter = f"feed IN ({', '.join(map(quoted, feeds))})"
        return Delivery(self.files.filter(feed_filter), self.lines.filter(feed_filter))

    def split_lines(self) -> DataFrame:
        """Return the data lines with each `raw_line` split into a `fields` array."""
        return self.lines.selectExpr("*", f"{split_fields('raw_line')} AS fields")

    def parsed_lines(self, *feeds: str) -> DataFrame:
        """Parse the data lines of the given feeds into typed columns, matched by header name.

        `extras` maps undeclared columns to their non-null raw values; `further_names` and
        `further_texts` hold the same data in staging format. `reason` is null for a valid line,
        otherwise `field_count`, or `bad_value` with the leftmost invalid column in `bad_column`.
        """
        return _parse_lines(
            _extract_fields(self.of_feeds(*feeds).split_lines()), feeds, "extras"
        )

    def staged_lines(self) -> DataFrame:
        """Return `parsed_lines` for all feeds without `extras`, at much lower cost per extra column."""
        lines = self.of_feeds(*FEEDS).lines.selectExpr(
            *FILE_KEYS,
            "line_no",
            "raw_line",
            "further.joined AS further_names",
            "further.layout",
        )
        return _parse_lines(cut_fields(lines, _MAX_DECLARED_COLUMNS), tuple(FEEDS))


def build_file_listing(
    df: DataFrame, is_absent: str, n_nonempty_lines: str
) -> DataFrame:
    """Build `Delivery.files` from a DataFrame with one row per file."""
    n_data_lines = f"greatest({n_nonempty_lines} - 1L, 0) AS n_data_lines"
    return df.selectExpr(
        *FILE_KEYS, "file_path", f"{is_absent} AS absent", "header", n_data_lines
    )


def _header_position_sql(index: int) -> str:
    """Build SQL for the 0-based `header` position of declared column `index`, or -1 if missing."""
    return f"coalesce(int(array_position(header, get({declared_columns_sql()}, {index}))), 0) - 1"


def _extract_fields(lines: DataFrame) -> DataFrame:
    """Derive the `cut_fields` output columns, `further_names` and `extras` from a line's `fields`."""
    positions = {
        f"place_{index}": _header_position_sql(index)
        for index in range(_MAX_DECLARED_COLUMNS)
    }
    fields = {
        f"field_{index}": f"get(fields, place_{index})"
        for index in range(_MAX_DECLARED_COLUMNS)
    }
    extra_fields = (
        "transform(further.places, place -> coalesce(get(fields, place), ''))"
    )
    return lines.select(
        "*", *aliased_columns(further_fields=extra_fields, **positions)
    ).select(
        "*",
        *aliased_columns(
            whole="size(fields) = size(header)",
            extras=_extras_map_sql(),
            further_names="further.joined",
            further_texts=r"concat_ws('\n', further_fields)",
            **fields,
        ),
    )


def _parse_lines(
    lines: DataFrame, feeds: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Cast and validate fields. Feeds share one cast per index and type to limit generated code."""
    text_exprs = {}
    cast_exprs = {}
    error_positions = []
    column_cases = defaultdict(list)
    for (index, dtype), names in _columns_by_slot(feeds).items():
        position = f"place_{index}"
        text = f"text_{index}"
        value = f"{dtype}_{index}"
        feed_filter = f"feed IN ({', '.join(map(quoted, names))})"
        text_exprs[text] = null_if_missing(f"field_{index}")
        cast_exprs[value] = f"if({feed_filter}, {try_cast_strict(text, dtype)}, NULL)"
        error_positions.append(
            f"if({value} IS NULL AND {text} IS NOT NULL AND {feed_filter}, {position}, NULL)"
        )
        for feed, name in names.items():
            column_cases[name].append(f"WHEN '{feed}' THEN {value}")
    index_cases = " ".join(
        f"WHEN place_{index} THEN {index}" for index in range(_MAX_DECLARED_COLUMNS)
    )
    invalid_column = (
        f"get({declared_columns_sql()}, CASE first_fault {index_cases} END)"
    )
    return (
        lines.select("*", *aliased_columns(**text_exprs))
        .select("*", *aliased_columns(**cast_exprs))
        .select(
            "*", *aliased_columns(first_fault=f"least({', '.join(error_positions)})")
        )
        .select(
            "*",
            *aliased_columns(
                bad_column=f"if(whole AND first_fault IS NOT NULL, {invalid_column}, NULL)"
            ),
        )
        .selectExpr(
            *FILE_KEYS,
            *[
                f"CASE feed {' '.join(cases)} END AS {name}"
                for name, cases in column_cases.items()
            ],
            *passthrough_columns,
            "further_names",
            "nvl2(further_names, further_texts, NULL) AS further_texts",
            "line_no",
            "raw_line",
            # Use a generator to block predicate pushdown on `reason`, which would repeat the parsing.
            "stack(1, if(whole, nvl2(bad_column, 'bad_value', NULL), 'field_count')) AS reason",
            "bad_column",
        )
    )


def _columns_by_slot(feeds: Sequence[str]) -> dict[tuple[int, str], dict[str, str]]:
    """Map each declared (index, data type) pair to its column name in every feed that has one."""
    slots = defaultdict(dict)
    for feed in feeds:
        for index, (name, dtype) in enumerate(FEEDS[feed].columns.items()):
            slots[index, dtype][feed] = name
    return slots


def _extras_map_sql() -> str:
    extras_map = "map_from_arrays(further.names, further_fields)"
    has_nulls = " OR ".join(
        f"array_contains(further_fields, {quoted(text)})" for text in NULL_VALUES
    )
    return f"if({has_nulls}, map_filter({extras_map}, (name, text) -> text NOT IN {NULL_VALUES}), {extras_map})"
