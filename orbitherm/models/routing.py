"""Routing of timestamps to the run whose model is used for prediction.

Heater use is seasonal, so a timestamp is matched to the run that was active on the same day and
hour of the year, regardless of the year.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from orbitherm.functions.sql import over
from orbitherm.functions.time import (
    CALENDAR_YEAR,
    DAY_MS,
    calendar_time,
    timestamp_to_millis,
)
from orbitherm.operators.periods import with_period
from orbitherm.sources.feeds import CRAFT

_YEAR_BEGIN_MS = int(datetime(CALENDAR_YEAR, 1, 1, tzinfo=UTC).timestamp()) * 1000
_YEAR_END_MS = int(datetime(CALENDAR_YEAR + 1, 1, 1, tzinfo=UTC).timestamp()) * 1000
_CHUNK_MS = 32 * DAY_MS


def route_to_runs(
    df: DataFrame, timestamp_col: str, runs: DataFrame, tie_breaker: str
) -> DataFrame:
    """As-of join each row to its craft's latest run starting at or before its calendar time.

    Rows before the year's first start wrap around to its last run, with `wrapped` set to true. If
    runs share a calendar start, the last in `tie_breaker` order is used. Craft without runs get
    nulls. Only the runs, which fit in one metadata document, are sorted per craft.
    """
    run_starts = runs.selectExpr(
        "*", f"{timestamp_to_millis(calendar_time('start_time'))} AS own_ms"
    )
    window_spec = over(CRAFT, f"own_ms, {tie_breaker}")
    periods = run_starts.selectExpr(
        "*",
        f"lead(own_ms) {window_spec} AS next_ms",
        f"first(own_ms) {window_spec} AS first_ms",
    ).selectExpr(
        *runs.columns,
        f"""stack(2,
            own_ms, coalesce(next_ms, {_YEAR_END_MS}), false,
            {_YEAR_BEGIN_MS}, nvl2(next_ms, NULL, first_ms), true
        ) AS (begin_ms, end_ms, wrapped)""",
    )
    calendar_rows = df.selectExpr(
        "*", f"{timestamp_to_millis(calendar_time(timestamp_col))} AS calendar_ms"
    )
    return with_period(calendar_rows, periods, CRAFT, "calendar_ms", _CHUNK_MS).drop(
        "calendar_ms"
    )
