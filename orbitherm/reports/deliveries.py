"""CSV delivery reports: pre-load validation, schema inference and raw data exploration."""

from pyspark.sql import DataFrame

from orbitherm.features.totals import with_bin
from orbitherm.functions.csv import null_if_missing, try_cast_strict
from orbitherm.functions.numeric import finite_or_null
from orbitherm.functions.sql import aliased_columns, over, string_array
from orbitherm.functions.time import BIN_START, millis_to_timestamp
from orbitherm.operators.resample import build_bin_grid, spans
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.delivery import Delivery, declared_columns_sql
from orbitherm.sources.feeds import CONTEXT_FEEDS, FEEDS, SERIES, TRAIN

_TABLE_KEYS = ["craft_id", "feed", "split"]


def audit_files(delivery: Delivery) -> DataFrame:
    """Report each file's `status`, data line count and header differences from the feed schema."""
    declared = declared_columns_sql()
    status = """CASE
        WHEN absent THEN 'absent'
        WHEN header IS NULL THEN 'empty'
        WHEN n_data_lines = 0 THEN 'header_only'
        ELSE 'has_data'
    END AS status"""
    return delivery.of_feeds(*FEEDS).files.selectExpr(
        "file_id",
        status,
        "n_data_lines",
        f"{_join_sorted_sql(f'array_except({declared}, header)')} AS lacking_columns",
        f"{_join_sorted_sql(f'array_except(header, {declared})')} AS extra_columns",
        f"array_intersect(header, {declared}) != array_intersect({declared}, header) AS reordered",
    )


def audit_required_columns(delivery: Delivery) -> DataFrame:
    """Report required columns missing from all files of a series. Only training requires power."""

    def required_sql(feeds) -> str:
        return string_array(
            f"{feed}.{name}" for feed in feeds for name in FEEDS[feed].required
        )

    qualified_names = "transform(header, name -> concat(feed, '.', name))"
    required_for_split = (
        f"if(split = '{TRAIN}', {required_sql(FEEDS)}, {required_sql(CONTEXT_FEEDS)})"
    )
    return (
        delivery.files.selectExpr(
            *SERIES,
            f"explode_outer(array_intersect({required_sql(FEEDS)}, {qualified_names})) AS name",
        )
        .groupBy(*SERIES)
        .agg(
            *aliased_columns(
                names=f"array_except({required_for_split}, collect_set(name))"
            )
        )
        .selectExpr(
            *SERIES,
            f"{_join_sorted_sql('names')} AS lacking",
            "size(names) AS n_lacking",
            "size(names) = 0 AS ready",
        )
    )


def infer_column_types(delivery: Delivery) -> DataFrame:
    """Infer the SQL type of each column in each craft's tables from all of its values.

    A missing value widens an integer column to double, and a boolean column to text.
    """
    well_formed_fields = "if(size(fields) = size(header), fields, NULL)"
    cells = (
        delivery.split_lines()
        .selectExpr("*", f"posexplode({well_formed_fields}) AS (place, field)")
        .selectExpr(
            "*", "header[place] AS column_name", f"{null_if_missing('field')} AS text"
        )
        .filter("array_position(header, column_name) = place + 1")
        .select(*_TABLE_KEYS, "column_name", "place", "text")
    )
    headers = delivery.files.selectExpr(*_TABLE_KEYS, "explode(header) AS column_name")
    cast_counts = {
        f"n_{dtype}": f"count({try_cast_strict('text', dtype)})"
        for dtype in ("bigint", "boolean", "double")
    }
    sql_type = """CASE
        WHEN n_rows = 0 THEN 'TEXT'
        WHEN n_bigint = n_rows THEN 'BIGINT'
        WHEN n_boolean = n_rows THEN 'BOOLEAN'
        WHEN n_double = n_present THEN 'DOUBLE PRECISION'
        ELSE 'TEXT'
    END AS sql_type"""
    return (
        union_by_name([cells, headers])
        .groupBy(*_TABLE_KEYS, "column_name")
        .agg(
            *aliased_columns(
                n_leading="count_if(place = 0)", n_present="count(text)", **cast_counts
            )
        )
        .selectExpr("*", f"sum(n_leading) {over(_TABLE_KEYS)} AS n_rows")
        .selectExpr(
            *_TABLE_KEYS,
            "column_name",
            sql_type,
            "n_rows",
            "n_rows - n_present AS n_missing",
        )
    )


def union_power_files(delivery: Delivery) -> DataFrame:
    """Union the power files by column name, serialising undeclared columns as `name=text;...`."""
    pairs = "transform(sort_array(map_keys(extras)), name -> concat(name, '=', extras[name]))"
    return _get_valid_lines(delivery, "power").selectExpr(
        "file_id",
        *SERIES,
        *FEEDS["power"].columns,
        f"if(size(extras) > 0, array_join({pairs}, ';'), NULL) AS extras",
    )


def union_text_feeds(delivery: Delivery) -> DataFrame:
    """Union commands, events and pointing intervals, converting epoch times to timestamps."""
    return _get_valid_lines(delivery, "dmop", "evtf", "ftl").selectExpr(
        "file_id",
        "feed",
        *SERIES,
        f"{millis_to_timestamp('coalesce(ut_ms, utb_ms)')} AS begin_time",
        f"{millis_to_timestamp('ute_ms')} AS end_time",
        "coalesce(subsystem, description, point_type) AS text_value",
        "flagcomms",
    )


def sum_extra_pointing_columns(delivery: Delivery) -> DataFrame:
    """Sum each undeclared numeric column of the pointing files per bin, filling gaps with zero."""
    declared = string_array(FEEDS["ftl"].columns)
    numeric_columns = (
        infer_column_types(delivery.of_feeds("ftl"))
        .filter("sql_type IN ('BIGINT', 'DOUBLE PRECISION')")
        .filter(f"NOT array_contains({declared}, column_name)")
    )
    keys = [*SERIES, "column_name"]
    binned = with_bin(_get_valid_lines(delivery, "ftl"), "utb_ms")
    sums = (
        binned.selectExpr(*SERIES, "bin", "explode(extras) AS (column_name, text)")
        .selectExpr("*", f"{try_cast_strict('text', 'double')} AS value")
        .groupBy(*keys, "bin")
        .agg(*aliased_columns(total=f"sum({finite_or_null('value')})"))
    )
    return (
        build_bin_grid(
            numeric_columns.select(*keys).join(spans(binned, SERIES), list(SERIES)),
            keys,
        )
        .join(sums, [*keys, "bin"], "left")
        .selectExpr(*keys, BIN_START, "coalesce(total, 0D) AS total")
    )


def _get_valid_lines(delivery: Delivery, *feeds: str) -> DataFrame:
    return delivery.parsed_lines(*feeds).filter("reason IS NULL")


def _join_sorted_sql(array_expr: str) -> str:
    return f"array_join(sort_array({array_expr}), ',')"
