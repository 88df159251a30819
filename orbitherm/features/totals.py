"""Aggregate each feed to one row per series and non-empty bin.

This is the only step that processes raw rows, and it aggregates them before the shuffle. Totals
from separate deliveries can be merged, which allows stored features to be refreshed incrementally.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from orbitherm.features.layout import (
    COMMAND_GROUPS,
    COMMANDS,
    EVENT_KEYWORDS,
    EVENTS,
    POINTING_TYPES,
    POINTINGS,
    extra_columns,
)
from orbitherm.functions.commands import command_group
from orbitherm.functions.numeric import finite_or_null
from orbitherm.functions.sql import aliased_columns, quoted
from orbitherm.functions.time import BIN_MS, millis_to_bin, is_valid_epoch_ms
from orbitherm.sources.feeds import ANGLES, ORBIT_COLUMNS, SERIES, TARGET, Feeds


def with_bin(df: DataFrame, time_col: str = "ut_ms") -> DataFrame:
    """Filter to rows with a valid timestamp and add the corresponding `bin` column."""
    return df.filter(is_valid_epoch_ms(time_col)).selectExpr(
        "*", f"{millis_to_bin(time_col)} AS bin"
    )


def sum_and_count(*columns: str) -> dict[str, str]:
    """Build `<name>_sum` and `<name>_n` aggregates over the finite values of each column."""
    return {
        f"{name}_{suffix}": f"{agg_func}({finite_or_null(name)})"
        for name in columns
        for suffix, agg_func in (("sum", "sum"), ("n", "count"))
    }


def mean_of(name: str) -> str:
    """Build the mean expression from the `sum_and_count` columns; null if there are no values."""
    return f"try_divide({name}_sum, {name}_n)"


def angle_totals(saaf: DataFrame) -> DataFrame:
    """Compute the row count and the sum and count of each angle and extra feature per bin."""
    agg_exprs = sum_and_count(*ANGLES, *extra_columns(saaf))
    return _aggregate_by_bin(with_bin(saaf), n_rows="count(*)", **agg_exprs)


def power_totals(power: DataFrame) -> DataFrame:
    """Compute the sum and count of the target power line per bin."""
    return _aggregate_by_bin(with_bin(power), **sum_and_count(TARGET))


def command_totals(dmop: DataFrame) -> DataFrame:
    """Count commands per bin for each group in `COMMAND_GROUPS`.

    Commands in other groups still produce a row for their bin; null commands are dropped.
    """
    commands_df = with_bin(dmop.filter("subsystem IS NOT NULL")).selectExpr(
        "*", f"{command_group('subsystem')} AS command_group"
    )
    conditions = (f"command_group = {quoted(group)}" for group in COMMAND_GROUPS)
    return _aggregate_by_bin(commands_df, **{COMMANDS: _count_if_array(conditions)})


def event_totals(evtf: DataFrame) -> DataFrame:
    """For each keyword, count the events per bin whose description contains it."""
    conditions = (
        f"contains(description, {quoted(keyword)})" for keyword in EVENT_KEYWORDS
    )
    return _aggregate_by_bin(with_bin(evtf), **{EVENTS: _count_if_array(conditions)})


def pointing_totals(ftl: DataFrame) -> DataFrame:
    """Count intervals of each type in `POINTING_TYPES` by start bin, and sum any extra columns."""
    conditions = (
        f"point_type = {quoted(pointing_type)}" for pointing_type in POINTING_TYPES
    )
    sum_exprs = {
        name: f"coalesce(sum({finite_or_null(name)}), 0D)"
        for name in extra_columns(ftl)
    }
    return _aggregate_by_bin(
        with_bin(ftl, "utb_ms"), **{POINTINGS: _count_if_array(conditions)}, **sum_exprs
    )


def orbit_totals(ltdata: DataFrame) -> DataFrame:
    """Select the `orbit` record taking effect at each bin start: the latest since the previous one.

    Timestamp ties are broken by the greatest values. `n_early` counts the rows strictly before
    the bin start.
    """
    orbit_fields = ", ".join([*ORBIT_COLUMNS, *extra_columns(ltdata)])
    return _aggregate_by_bin(
        ltdata.filter(is_valid_epoch_ms("ut_ms")).selectExpr(
            "*", f"ceil(ut_ms / {BIN_MS}) AS bin"
        ),
        orbit=f"max(struct(ut_ms AS source_ms, {orbit_fields}))",
        n_early=_count_if(f"ut_ms % {BIN_MS} != 0"),
    )


_AGGREGATORS_BY_FEED = {
    "saaf": angle_totals,
    "dmop": command_totals,
    "ftl": pointing_totals,
    "evtf": event_totals,
    "ltdata": orbit_totals,
    "power": power_totals,
}


def bin_totals(feeds: Feeds) -> Feeds:
    """Return the per-bin totals of each input feed, keyed by feed name."""
    return {name: _AGGREGATORS_BY_FEED[name](df) for name, df in feeds.items()}


def _aggregate_by_bin(df: DataFrame, **agg_exprs: str) -> DataFrame:
    return df.groupBy(*SERIES, "bin").agg(*aliased_columns(**agg_exprs))


def _count_if(test: str) -> str:
    return f"count(if({test}, 1, NULL))"


def _count_if_array(conditions: Iterable[str]) -> str:
    return f"array({', '.join(map(_count_if, conditions))})"
