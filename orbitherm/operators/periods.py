"""Splitting, overlap removal and point lookups for half-open periods [`begin_ms`, `end_ms`)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orbitherm.functions.sql import (
    PRECEDING_ROWS,
    CUMULATIVE_ROWS,
    aliased_columns,
    over,
)
from orbitherm.operators.chunks import chunk_id_sql, explode_chunks_sql
from orbitherm.operators.stack import union_by_name


def cut(periods: DataFrame, width_ms: int) -> DataFrame:
    """Split each non-empty period into one row per overlapping `chunk` of width `width_ms`."""
    return (
        periods.drop("chunk")
        .filter("begin_ms < end_ms")
        .selectExpr("*", explode_chunks_sql("begin_ms", "end_ms - 1", width_ms))
        .withColumns(
            {
                "begin_ms": expr(f"greatest(begin_ms, chunk * {width_ms})"),
                "end_ms": expr(f"least(end_ms, (chunk + 1) * {width_ms})"),
            }
        )
    )


def remove_overlaps(
    periods: DataFrame, keys: Sequence[str], width_ms: int
) -> DataFrame:
    """Return disjoint periods that cover exactly the same time as the input for each key."""
    partition_cols = [*keys, "chunk"]
    prev_max_end = f"max(end_ms) {over(partition_cols, 'begin_ms', PRECEDING_ROWS)}"
    return (
        cut(periods, width_ms)
        .groupBy(*partition_cols, "begin_ms")
        .agg(*aliased_columns(end_ms="max(end_ms)"))
        .selectExpr(*keys, f"greatest(begin_ms, {prev_max_end}) AS begin_ms", "end_ms")
        .filter("begin_ms < end_ms")
    )


def with_period(
    points: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_ms_col: str,
    width_ms: int,
) -> DataFrame:
    """Add the payload columns of the period containing each point, or nulls if there is none.

    Periods must be disjoint per key. They are split into chunks and sorted together with the
    points, so the cost scales with points + periods instead of a range join's points * periods.
    """
    payload_cols = [
        name for name in periods.columns if name not in (*keys, "begin_ms", "end_ms")
    ]
    period_starts = cut(periods, width_ms).selectExpr(
        *keys,
        "chunk",
        f"begin_ms AS {time_ms_col}",
        f"struct(end_ms, {', '.join(payload_cols)}) AS period",
    )
    chunked_points = points.selectExpr(
        "*", f"{chunk_id_sql(time_ms_col, width_ms)} AS chunk"
    )
    window_spec = over(
        [*keys, "chunk"], f"{time_ms_col}, period IS NULL", CUMULATIVE_ROWS
    )
    return (
        union_by_name([chunked_points, period_starts])
        .selectExpr("*", f"last(period, true) {window_spec} AS opened")
        .filter("period IS NULL")
        .selectExpr(
            *points.columns,
            *[
                f"if({time_ms_col} < opened.end_ms, opened.{name}, NULL) AS {name}"
                for name in payload_cols
            ],
        )
    )
