"""Data quality checks for the raw feeds."""

from pyspark.sql import DataFrame

from orbitherm.concurrency import num_partitions_for_rows
from orbitherm.features.blocks import angle_means
from orbitherm.features.layout import COMMAND_GROUPS, POINTING_TYPES
from orbitherm.features.totals import angle_totals
from orbitherm.functions.commands import command_group
from orbitherm.functions.sql import aliased_columns, quoted
from orbitherm.functions.time import (
    BIN_START,
    millis_to_bin,
    is_late,
    millis_to_timestamp,
)
from orbitherm.operators.resample import spans
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.feeds import ANGLES, FEEDS, SERIES, Feeds


def profile(feeds: Feeds, rows_per_task: int = 500_000) -> DataFrame:
    """Profile each feed and series: row count, time range, coverage, distinct times and late rows.

    Distinct timestamps and bins are counted in three aggregation stages (timestamp, bin, series),
    so a skewed series is never processed by a single task. Timestamps are nearly unique, so rows
    are first repartitioned by bin into enough partitions to limit memory use per task.
    """
    keys = ["feed", *SERIES]
    records = union_by_name(
        table.selectExpr(
            f"'{name}' AS feed",
            *SERIES,
            f"{FEEDS[name].time} AS ms",
            f"{is_late(FEEDS[name].time)} AS late",
            f"coalesce({millis_to_bin(FEEDS[name].time)}, xxhash64(received_at)) AS part",
        )
        for name, table in feeds.items()
    )
    n_partitions = num_partitions_for_rows(
        records.sparkSession, records.count(), rows_per_task
    )
    partitioned = records.repartition(n_partitions, *keys, "part")
    by_time = partitioned.groupBy(*keys, "part", "ms").agg(
        *aliased_columns(n="count(*)", late="count_if(late)")
    )
    by_bin = by_time.groupBy(
        *keys, "part", *aliased_columns(bin=millis_to_bin("ms"))
    ).agg(
        *aliased_columns(
            n="sum(n)",
            late="sum(late)",
            times="count(ms)",
            low="min(ms)",
            high="max(ms)",
        )
    )
    return by_bin.groupBy(*keys).agg(
        *aliased_columns(
            n_rows="sum(n)",
            n_timeless="sum(nvl2(bin, 0, n))",
            n_distinct_times="sum(times)",
            n_late="sum(late)",
            first_time=millis_to_timestamp("min(low)"),
            last_time=millis_to_timestamp("max(high)"),
            bins_occupied="count(bin)",
            bins_spanned="coalesce(max(bin) - min(bin) + 1, 0)",
        )
    )


def preview_angles(saaf: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the mean angles for the first `n_rows` bins of each series, and its total bin count."""
    means = angle_means(angle_totals(saaf))
    first_bins = f"sequence(first_bin, least(first_bin + {n_rows - 1}, last_bin))"
    return (
        spans(means, SERIES)
        .selectExpr("*", f"posexplode({first_bins}) AS (index, bin)")
        .join(means.hint("merge"), [*SERIES, "bin"], "left")
        .selectExpr(
            *SERIES,
            "index + 1 AS row_no",
            BIN_START,
            *ANGLES,
            "last_bin - first_bin + 1 AS n_bins",
        )
    )


def find_unlisted_categories(dmop: DataFrame, ftl: DataFrame) -> DataFrame:
    """Count occurrences of command groups and pointing types that have no corresponding feature."""
    sources = {
        "dmop": (dmop, command_group("subsystem"), COMMAND_GROUPS),
        "ftl": (ftl, "point_type", POINTING_TYPES),
    }
    unlisted = union_by_name(
        df.selectExpr(f"'{feed}' AS feed", *SERIES, f"{category} AS category").filter(
            f"category NOT IN ({', '.join(map(quoted, known_categories))})"
        )
        for feed, (df, category, known_categories) in sources.items()
    )
    return unlisted.groupBy("feed", "split", "category").agg(
        *aliased_columns(n_rows="count(*)", n_craft="count(DISTINCT craft_id)")
    )
