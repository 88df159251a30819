"""Reports on fleet command usage, at a finer grain than the per-group counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orbitherm.concurrency import dealt_out
from orbitherm.features.totals import with_bin
from orbitherm.functions.commands import GROUP_LENGTH, command_group, command_name
from orbitherm.functions.sql import aliased_columns, over
from orbitherm.functions.time import is_valid_epoch_ms, millis_to_timestamp
from orbitherm.notices import report_warning_rows
from orbitherm.operators.chunks import chunk_id_sql, aggregate_series
from orbitherm.sources.feeds import CRAFT, find_out_of_range_times
from orbitherm.sources.storage import materialize

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14

# A frequent-items sketch of this size has a count error below 0.04% of the total row count.
_MAX_TRACKED_COMMANDS = 10_000
_SKETCH_ERROR = 0.0004

_BLOCK_GROUPS = 256


def catalogue(dmop: DataFrame) -> DataFrame:
    """List each command's group, name, row count, distinct craft count and time range."""
    return (
        dmop.filter("subsystem IS NOT NULL")
        .groupBy("subsystem")
        .agg(
            *aliased_columns(
                command_group=command_group("subsystem"),
                command=command_name("subsystem"),
                n_rows="count(*)",
                n_craft="count(DISTINCT craft_id)",
                first_time=millis_to_timestamp("min(ut_ms)"),
                last_time=millis_to_timestamp("max(ut_ms)"),
            )
        )
        .drop("subsystem")
    )


def estimate_distinct_per_group(dmop: DataFrame) -> DataFrame:
    """Estimate the distinct command count per group and month, with an 'all' rollup across months."""
    report_warning_rows(
        find_out_of_range_times({"dmop": dmop}), "Commands outside the years 1 to 9999"
    )
    monthly_df = (
        dmop.filter(f"subsystem IS NOT NULL AND {is_valid_epoch_ms('ut_ms')}").groupBy(
            *aliased_columns(
                command_group=command_group("subsystem"),
                month=f"trunc(date({millis_to_timestamp('ut_ms')}), 'month')",
            )
        )
        # Hash the value first because the sketch ignores empty strings.
        .agg(
            *aliased_columns(
                n="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(subsystem), {_SKETCH_BITS})",
            )
        )
    )
    return (
        monthly_df.selectExpr(
            "*", "stack(2, left(string(month), 7), 'all') AS month_text"
        )
        .groupBy("command_group", "month_text")
        .agg(
            *aliased_columns(
                n_rows="sum(n)", n_commands="hll_sketch_estimate(hll_union_agg(sketch))"
            )
        )
    )


def find_frequent_commands(dmop: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all commands with at least `min_share` of a split's rows; may include some just below it."""
    if min_share <= 2 * _SKETCH_ERROR:
        raise ValueError(f"The sketch cannot resolve shares up to {2 * _SKETCH_ERROR}")
    report_threshold = min_share - _SKETCH_ERROR
    max_items = int(1 / (report_threshold - _SKETCH_ERROR)) + 1
    top_k_expr = (
        f"approx_top_k(subsystem, {max_items}, {max(max_items, _MAX_TRACKED_COMMANDS)})"
    )
    return (
        dmop.filter("subsystem IS NOT NULL")
        .groupBy("split")
        .agg(*aliased_columns(n_total="count(*)", top=top_k_expr))
        .selectExpr("split", "n_total", "inline(top) AS (subsystem, n_estimated)")
        .filter(f"n_estimated >= {report_threshold}D * n_total")
        .select("split", "subsystem", "n_total", "n_estimated")
    )


def find_top_pairs(dmop: DataFrame, k: int = 5) -> DataFrame:
    """Return each craft's exact top `k` command group pairs by number of shared bins.

    Groups that cannot reach the top `k` are pruned before pairing:

    1. Groups with identical bin sets tie in every pair, so only the first k + 1 by name are kept.
    2. A pair's support (bin count) cannot exceed that of either group. Counting only the pairs
       among each bin's k + 1 most frequent groups gives a lower bound (`floor`) on the support of
       the k-th best pair, and therefore on the support of its groups.
    """
    occurrences_df = materialize(
        with_bin(dmop.filter(f"length(subsystem) >= {GROUP_LENGTH}"))
        .selectExpr("craft_id", "bin", f"{command_group('subsystem')} AS name")
        .distinct()
        .selectExpr("*", f"{chunk_id_sql('bin')} AS chunk")
    )
    chunk_keys = ["craft_id", "chunk"]
    support_df = aggregate_series(
        occurrences_df,
        ["craft_id", "name"],
        support="count(*)",
        bins_hash="bit_xor(xxhash64(bin))",
    )
    support_df = _top_n_per_partition(
        support_df, k + 1, [*chunk_keys, "support", "bins_hash"], "name"
    )
    groups_df = materialize(
        occurrences_df.join(support_df, [*chunk_keys, "name"]).drop(
            "bins_hash", "place"
        )
    )

    most_frequent_df = _top_n_per_partition(
        groups_df, k + 1, [*chunk_keys, "bin"], "support DESC, name"
    )
    lower_bounds_df = (
        _rank_pairs(most_frequent_df, k)
        .filter(f"place = {k}")
        .selectExpr("craft_id", "n_bins AS floor")
        .join(groups_df.select(*chunk_keys).distinct(), "craft_id")
    )
    candidates_df = groups_df.join(lower_bounds_df, chunk_keys, "left").filter(
        "support >= coalesce(floor, 1)"
    )
    return _rank_pairs(candidates_df, k)


def _top_n_per_partition(
    df: DataFrame, n: int, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Return the top `n` rows per partition, ranked in `place`. Spark prunes the rest before the shuffle."""
    ranked_df = df.selectExpr(
        "*", f"row_number() {over(partition_by, order_by)} AS place"
    )
    return ranked_df.filter(f"place <= {n}")


def _rank_pairs(groups_df: DataFrame, k: int) -> DataFrame:
    """Count co-occurring group pairs and return the top `k` per craft.

    Each bin's groups are split into blocks, and the block pairs are distributed across all tasks.
    """
    bin_keys = ["craft_id", "chunk", "bin"]
    blocks_df = (
        groups_df.selectExpr(
            "*", f"row_number() {over(bin_keys, 'name')} div {_BLOCK_GROUPS} AS block"
        )
        .groupBy(*bin_keys, "block")
        .agg(*aliased_columns(names="collect_list(name)"))
    )
    right_blocks_df = blocks_df.selectExpr(
        *bin_keys,
        "block AS later",
        "names AS later_names",
        "explode(sequence(0, block)) AS block",
    )
    pair_counts_df = (
        dealt_out(
            blocks_df.join(right_blocks_df, [*bin_keys, "block"]),
            *bin_keys,
            "block",
            "later",
        )
        .selectExpr("*", "explode(names) AS group_a")
        .selectExpr("*", "explode(later_names) AS group_b")
        .filter("group_a < group_b")
        .groupBy("craft_id", "group_a", "group_b")
        .agg(*aliased_columns(n_bins="count(*)"))
    )
    top_pairs_df = _top_n_per_partition(
        pair_counts_df, k, CRAFT, "n_bins DESC, group_a, group_b"
    )
    return top_pairs_df.select("craft_id", "place", "group_a", "group_b", "n_bins")
