"""Build the feature table by merging all blocks onto one grid and forward filling.

Each feed is scanned once and aggregated to totals. The blocks are unioned rather than joined, so
the merge and the fill share one shuffle by series and chunk. The data stays sparse until the final
step, which generates the rows for empty bins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitherm.features import blocks
from orbitherm.features.layout import (
    COMMANDS,
    EVENTS,
    FEATURE_COLUMNS,
    EXTRA_FEATURES,
    POINTINGS,
    VALUE_COLUMNS,
    extra_columns,
)
from orbitherm.features.totals import bin_totals, with_bin
from orbitherm.functions.sql import aliased_columns
from orbitherm.functions.time import BIN_MS, BIN_START, bin_to_timestamp
from orbitherm.operators.chunks import CHUNK_BINS, repartition_by_chunk
from orbitherm.operators.neighbours import with_neighbours
from orbitherm.operators.periods import cut, remove_overlaps
from orbitherm.operators.resample import (
    known_bin,
    latest,
    interpolate_sql,
    explode_over_bins,
    spans,
)
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.feeds import FEEDS, SERIES, TARGET, TEST, TRAIN, Feeds

_KEYS = [*SERIES, "bin"]

# Suffix for the pointing feed's extra features, which are filled the same way as its counts.
_SUMMED = "_summed"

# Feeds whose blocks also cover the empty bins between their first and last row.
_RANGE_FEEDS = ("saaf", "power", "evtf", "ftl")


def feature_totals(feeds: Feeds) -> Feeds:
    """Aggregate the feeds into the per-bin totals that features are computed from."""
    return bin_totals(_drop_test_power(feeds))


def build_features(feeds: Feeds, carry_commands: bool = True) -> DataFrame:
    """Build the feature table for every series in the six feeds.

    Command counts are forward-filled into bins without commands, unless
    `carry_commands` is false.
    """
    return forward_fill(merge(feature_totals(feeds)), carry_commands)


def feature_bins(feeds: Feeds) -> DataFrame:
    """Derive the feature table's keys from the feeds' ranges, far cheaper than a full build."""
    binned_df = union_by_name(
        with_bin(df, FEEDS[name].time).selectExpr(*SERIES, "bin", f"'{name}' AS feed")
        for name, df in _drop_test_power(feeds).items()
        if name != "dmop"
    )
    commands_df = with_bin(feeds["dmop"].filter("subsystem IS NOT NULL")).selectExpr(
        *SERIES, "bin AS first_bin", "bin AS last_bin"
    )
    intervals_df = union_by_name(
        [spans(binned_df, [*SERIES, "feed"]), commands_df]
    ).selectExpr(
        *SERIES,
        f"first_bin * {BIN_MS} AS begin_ms",
        f"(last_bin + 1) * {BIN_MS} AS end_ms",
    )
    disjoint_df = remove_overlaps(intervals_df, SERIES, CHUNK_BINS * BIN_MS)
    return cut(disjoint_df, BIN_MS).selectExpr(
        *SERIES, f"{bin_to_timestamp('chunk')} AS bin_start"
    )


def select_split(features_df: DataFrame, split: str) -> DataFrame:
    """Return one split's rows, keyed by craft and bin. The test split omits the target."""
    split_df = features_df.filter(f"split = '{split}'").drop("split")
    return split_df.drop(TARGET) if split == TEST else split_df


def merge(totals: Feeds, *seeds: DataFrame) -> DataFrame:
    """Merge blocks into one row per series, `chunk` and non-empty `bin`, with `has_<feed>` flags.

    `seeds` are additional rows, in separate bins, that provide initial values for the forward fill.
    """
    feed_blocks = {
        "saaf": blocks.angle_means(totals["saaf"]).drop("n_rows"),
        "power": blocks.power_means(totals["power"]).drop("n_samples"),
        "dmop": blocks.command_counts(totals["dmop"]),
        "ltdata": blocks.orbit_grid(totals["ltdata"]).drop("source_ms"),
        "evtf": totals["evtf"].select(*_KEYS, EVENTS),
        "ftl": totals["ftl"].selectExpr(
            *_KEYS,
            POINTINGS,
            *[f"{name} AS {name}{_SUMMED}" for name in extra_columns(totals["ftl"])],
        ),
    }
    for feed in _RANGE_FEEDS:
        feed_blocks[feed] = feed_blocks[feed].selectExpr("*", f"true AS has_{feed}")
    unioned_df = union_by_name([*feed_blocks.values(), *seeds])
    # A bin has at most one row from each block, and each column comes from one block.
    agg_exprs = {
        name: f"max({name})" for name in unioned_df.columns if name not in _KEYS
    }
    merged_df = (
        repartition_by_chunk(unioned_df, SERIES)
        .groupBy(*SERIES, "chunk", "bin")
        .agg(*aliased_columns(**agg_exprs))
    )
    energy_exprs = {
        name: f"coalesce({name}, {expr})" if seeds else expr
        for name, expr in blocks.ENERGY_FORMULAS.items()
    }
    return merged_df.withColumns(
        {name: F.expr(expr) for name, expr in energy_exprs.items()}
    )


def forward_fill(merged_df: DataFrame, carry_commands: bool = True) -> DataFrame:
    """Expand to all bins and forward-fill missing values, using 0 if there is no earlier value."""

    def fill_expr(name: str) -> str:
        return f"coalesce({_known(name, carry_commands)}, {blocks.default_value(name)})"

    value_exprs = {name: fill_expr(name) for name in FEATURE_COLUMNS}
    if extra_names := _merged_extra_columns(merged_df):
        value_exprs[EXTRA_FEATURES] = f"array({', '.join(map(fill_expr, extra_names))})"
    value_exprs[TARGET] = fill_expr(TARGET)
    return _expand_to_all_bins(merged_df).select(
        *SERIES, F.expr(BIN_START), *aliased_columns(**value_exprs)
    )


def provenance(merged_df: DataFrame) -> DataFrame:
    """Flag the origin of each value in the `forward_fill` output, keyed by series and `bin`.

    A flag is true for the bin's own value, false if forward-filled, and null if defaulted to zero.
    """
    flags = [
        f"nvl2({_known(name)}, {_value_before_fill(name)} IS NOT NULL, NULL) AS {name}"
        for name in VALUE_COLUMNS
    ]
    return _expand_to_all_bins(merged_df).selectExpr(*_KEYS, *flags)


def _drop_test_power(feeds: Feeds) -> Feeds:
    """Drop test power: it is the ground truth for scoring, so it must not add bins or values."""
    return {**feeds, "power": feeds["power"].filter(f"split = '{TRAIN}'")}


def _merged_extra_columns(merged_df: DataFrame) -> list[str]:
    """Return the extra features' column names in `merged_df`, in index order."""
    return [
        name if name in merged_df.columns else name + _SUMMED
        for name in extra_columns(merged_df)
    ]


def _zero_fill_feed(name: str) -> str | None:
    """Return the feed whose empty bins are zero-filled for this column, if any."""
    return (
        "ftl"
        if name.endswith(_SUMMED)
        else {EVENTS: "evtf", POINTINGS: "ftl"}.get(name)
    )


def _expand_to_all_bins(merged_df: DataFrame) -> DataFrame:
    """Generate every bin by copying the latest merged bin (`source_bin`) with neighbour values."""
    feed_flags = [f"has_{feed}" for feed in _RANGE_FEEDS]
    fill_columns = [*VALUE_COLUMNS, *_merged_extra_columns(merged_df), "command_bin"]
    neighbours_df = with_neighbours(
        merged_df.selectExpr(
            "*", known_bin(TARGET), f"nvl2({COMMANDS}, bin, NULL) AS command_bin"
        ),
        SERIES,
        before=[*fill_columns, "known_bin", *feed_flags],
        after=["bin", TARGET, "known_bin", *feed_flags],
    ).selectExpr("*", *[f"{latest(name)} AS {name}_latest" for name in fill_columns])
    gap_is_covered = " OR ".join(map(_spans_gap, _RANGE_FEEDS))
    return explode_over_bins(
        neighbours_df, SERIES, "bin", f"if({gap_is_covered}, bin_after - 1, bin)"
    )


def _spans_gap(feed: str) -> str:
    """Return SQL for whether a feed has rows on both sides of the gap following a merged bin."""
    return f"({latest(f'has_{feed}')} AND has_{feed}_after)"


def _value_before_fill(name: str) -> str:
    """Return SQL for the value that a column's block provides for the bin, or null if none."""
    if name == TARGET:
        return interpolate_sql(TARGET)
    if feed := _zero_fill_feed(name):
        gap_value = f"if({_spans_gap(feed)}, {blocks.default_value(name)}, NULL)"
        return f"if(bin = source_bin AND has_{feed}, {name}_latest, {gap_value})"
    return f"if(bin = source_bin, {name}, NULL)"


def _known(name: str, carry_commands: bool = True) -> str:
    """Return SQL for the bin's own value, falling back to the forward-filled value, then null."""
    if name == COMMANDS and not carry_commands:
        return f"if(command_bin_latest = bin, {name}_latest, NULL)"
    if name == TARGET or _zero_fill_feed(name):
        return f"coalesce({_value_before_fill(name)}, {name}_latest)"
    return f"{name}_latest"
