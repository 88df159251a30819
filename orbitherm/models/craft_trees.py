"""Per-craft regression trees, trained level by level with one pass over all craft per level."""

from pyspark.sql import DataFrame

from orbitherm.features.layout import feature_name
from orbitherm.functions.numeric import TOLERANCE
from orbitherm.functions.sql import CUMULATIVE_ROWS, aliased_columns, over
from orbitherm.models.thresholds import N_BUCKETS, RANGES, TOTAL_SLOT, slots, threshold
from orbitherm.operators.chunks import aggregate_series, with_time_chunk
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.feeds import CRAFT, TARGET
from orbitherm.sources.storage import materialize

_NODE_KEYS = ["craft_id", "node_no"]


def grow_craft_trees(
    features: DataFrame, depth: int = 3, min_leaf_rows: int = 10
) -> DataFrame:
    """Train a tree per craft and return one row per node with its mean target and split.

    The split is null for leaves. Node 1 is the root; node i has children 2i (left) and 2i + 1.
    """
    chunked = with_time_chunk(features)
    ranges = materialize(
        aggregate_series(chunked, CRAFT, first_chunk="min(chunk)", **RANGES)
    )
    node_rows = materialize(
        chunked.join(ranges, ["craft_id", "chunk"]).selectExpr(
            "craft_id", "chunk", "1 AS node_no", TARGET, f"{slots()} AS slots"
        )
    )
    levels = []
    for _ in range(depth):
        levels.append(materialize(_best_splits(node_rows, min_leaf_rows)))
        node_rows = _assign_to_child_nodes(
            node_rows, levels[-1].join(ranges.select("craft_id", "chunk"), "craft_id")
        )
    return (
        union_by_name([*levels, _derive_child_totals(levels[-1])])
        .join(ranges.filter("chunk = first_chunk"), "craft_id")
        .selectExpr(
            *_NODE_KEYS,
            "n AS n_rows",
            "total / n AS mean_target",
            f"{feature_name()} AS feature",
            f"{threshold('feature_no', 'j')} AS threshold",
        )
    )


def _best_splits(node_rows: DataFrame, min_leaf_rows: int) -> DataFrame:
    """Return each node's totals and the split (`feature_no`, `j`) that minimises squared error."""
    histogram = (
        node_rows.selectExpr(*_NODE_KEYS, TARGET, "explode(slots) AS slot")
        .groupBy(*_NODE_KEYS, "slot")
        .agg(*aliased_columns(cell_n="count(*)", cell_total=f"sum({TARGET})"))
        .select(
            "*",
            *aliased_columns(
                feature_no=f"int(slot div {N_BUCKETS})", bucket=f"slot % {N_BUCKETS}"
            ),
        )
        .repartition(*_NODE_KEYS)
    )
    feature_keys = [*_NODE_KEYS, "feature_no"]
    cumulative_window = over(feature_keys, "bucket DESC", CUMULATIVE_ROWS)
    # Each bucket represents the split just below it, identified by the lowest equivalent threshold.
    splits = histogram.select(
        "*",
        *aliased_columns(
            n=f"max(if(slot = {TOTAL_SLOT}, cell_n, NULL)) {over(_NODE_KEYS)}",
            total=f"max(if(slot = {TOTAL_SLOT}, cell_total, NULL)) {over(_NODE_KEYS)}",
            n_right=f"sum(cell_n) {cumulative_window}",
            total_right=f"sum(cell_total) {cumulative_window}",
            j=f"lead(bucket, 1, 0) {over(feature_keys, 'bucket DESC')} + 1",
        ),
    )
    is_valid_split = f"bucket > 0 AND least(n_right, n - n_right) >= {min_leaf_rows}"
    gain = "pow(total_right - total * n_right / n, 2) * n / n_right / (n - n_right)"
    is_best = f"gain > {TOLERANCE} AND gain >= max(gain) {over(_NODE_KEYS)} * (1 - {TOLERANCE})"
    split_struct = (
        f"struct({feature_name()} AS feature, j, feature_no, n_right, total_right)"
    )
    return (
        splits.selectExpr("*", f"if({is_valid_split}, {gain}, NULL) AS gain")
        .selectExpr("*", f"{is_best} AS is_best")
        .groupBy(*_NODE_KEYS)
        .agg(
            *aliased_columns(
                n="max(n)",
                total="max(total)",
                best=f"min(if(is_best, {split_struct}, NULL))",
            )
        )
        .select(*_NODE_KEYS, "n", "total", "best.*")
    )


def _assign_to_child_nodes(
    node_rows: DataFrame, nodes_by_chunk: DataFrame
) -> DataFrame:
    """Assign rows in split nodes to their child nodes and drop rows that have reached a leaf."""
    splits = nodes_by_chunk.filter("j IS NOT NULL").selectExpr(
        *_NODE_KEYS,
        "chunk",
        f"feature_no * {N_BUCKETS} + j AS first_right",
        f"(feature_no + 1) * {N_BUCKETS} AS end_right",
    )
    goes_right = "exists(slots, slot -> slot >= first_right AND slot < end_right)"
    return node_rows.join(splits, [*_NODE_KEYS, "chunk"]).selectExpr(
        "craft_id",
        "chunk",
        f"2 * node_no + int({goes_right}) AS node_no",
        TARGET,
        "slots",
    )


def _derive_child_totals(nodes: DataFrame) -> DataFrame:
    """Derive the last level's totals from the parent splits, avoiding another pass over the data."""
    return nodes.filter("j IS NOT NULL").selectExpr(
        "craft_id",
        """stack(2,
            2 * node_no, n - n_right, total - total_right,
            2 * node_no + 1, n_right, total_right
        ) AS (node_no, n, total)""",
    )
