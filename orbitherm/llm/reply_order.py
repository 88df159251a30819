"""Compute the depth-first pre-order of reply trees: each node, then its replies' subtrees.

An Euler tour enters and exits every node once. Each step points to its predecessor, and pointer
jumping computes prefix sums over the steps in logarithmic time. It runs first within blocks of
consecutively numbered steps, which resolves most trees, and then through joins between the ends of
the tour's *segments* in each block. Each step has at most one successor and no segment exceeds its
block, so the joins have no hot keys regardless of a tree's size, depth or width.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orbitherm.functions.sql import aliased_columns
from orbitherm.llm.ordering import with_global_row_number
from orbitherm.llm.tasks import ship_package
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.storage import materialize

BLOCK_STEPS = 1 << 15


def with_reply_order(tree_df: DataFrame, block_steps: int = BLOCK_STEPS) -> DataFrame:
    """Add each node's `root` and its zero-based `position` and `depth` within that tree.

    `tree_df` has one row per `node`, whose `parent` is a smaller node or null. Siblings are ordered
    by `node`. `block_steps` controls how the work is split and does not affect the result.
    """
    # Number each root next to its children so that small trees tend to fall within one block.
    keyed_df = tree_df.selectExpr("*", "coalesce(parent, node) AS family")
    nodes_df = with_global_row_number(keyed_df, "family", "node")
    steps_df = materialize(
        _accumulate_within_blocks(_build_euler_tour(nodes_df), block_steps)
    )
    segment_ends_df = _totals(steps_df.filter("ends_leg").drop("ends_leg"))
    entry_steps_df = steps_df.filter("step % 2 = 0").selectExpr(
        "*", "step DIV 2 AS number"
    )
    cross_block_df = (
        entry_steps_df.filter("before IS NOT NULL")
        .selectExpr("before AS step", "struct(number, position, depth) AS own")
        .join(segment_ends_df, "step")
        .selectExpr(
            "own.number",
            "root",
            "position + own.position AS position",
            "depth + own.depth AS depth",
        )
    )
    positions_df = union_by_name(
        [
            cross_block_df,
            entry_steps_df.filter("before IS NULL").select(*cross_block_df.columns),
        ]
    )
    return nodes_df.join(positions_df, "number").select(
        *tree_df.columns, "root", "position", "depth"
    )


def _build_euler_tour(nodes_df: DataFrame) -> DataFrame:
    """Build the Euler tour steps, each with its `position` and `depth` increments.

    Step 2n enters node n and step 2n + 1 exits it. Siblings are numbered consecutively, so the
    predecessor is `step - 1`, except when descending to a first child or returning from a last one.
    """
    child_ranges_df = (
        nodes_df.filter("parent IS NOT NULL")
        .groupBy("parent")
        .agg(*aliased_columns(first="min(number)", last="max(number)"))
        .withColumnRenamed("parent", "node")
    )
    transitions_df = child_ranges_df.join(nodes_df, "node").selectExpr(
        "stack(2, 2 * first, 2 * number, 2 * number + 1, 2 * last + 1) AS (step, turn_from)"
    )
    steps_df = nodes_df.selectExpr(
        "*", "explode(array(2 * number, 2 * number + 1)) AS step"
    ).selectExpr("step", "node", "step % 2 = 0 AND parent IS NULL AS is_start")
    return steps_df.join(transitions_df, "step", "left").selectExpr(
        "step",
        "if(is_start, NULL, coalesce(turn_from, step - 1)) AS before",
        "if(is_start, node, NULL) AS root",
        "if(is_start, 0, 1 - step % 2) AS position",
        "if(is_start, 0, 1 - 2 * (step % 2)) AS depth",
    )


def _accumulate_within_blocks(steps_df: DataFrame, block_steps: int) -> DataFrame:
    """Compute each segment's prefix sums, point `before` at its predecessor and flag its end."""
    ship_package(steps_df.sparkSession)

    def accumulate_block(block: pa.Table) -> pa.Table:
        prev_idx = (
            pc.index_in(block["before"], block["step"]).fill_null(-1).to_numpy().copy()
        )
        head_idx = np.arange(len(block))
        is_segment_end = ~np.isin(head_idx, prev_idx)
        totals = np.stack([block["position"].to_numpy(), block["depth"].to_numpy()])
        while len(active := np.flatnonzero(prev_idx >= 0)):
            predecessors = prev_idx[active]
            totals[:, active] += totals[:, predecessors]
            head_idx[active], prev_idx[active] = (
                head_idx[predecessors],
                prev_idx[predecessors],
            )
        head_cols = {name: block[name].take(head_idx) for name in ("before", "root")}
        sum_cols = dict(zip(("position", "depth"), totals))
        return pa.table(
            {"step": block["step"], **head_cols, **sum_cols, "ends_leg": is_segment_end}
        )

    schema = steps_df.selectExpr("*", "true AS ends_leg").schema
    blocks = steps_df.selectExpr("*", f"step DIV {block_steps} AS block").groupBy(
        "block"
    )
    return blocks.applyInArrow(accumulate_block, schema)


def _totals(steps_df: DataFrame) -> DataFrame:
    """Compute prefix sums by pointer jumping until every step reaches the start of its tour.

    Resolved steps with no successor leave the working set, so small trees exit the loop early.
    """
    columns, resolved_dfs = steps_df.columns, []
    while True:
        successors_df = steps_df.filter("before IS NOT NULL").selectExpr(
            "before AS step", "struct(step, position, depth) AS follower"
        )
        joined_df = materialize(steps_df.join(successors_df, "step", "left"))
        resolved_dfs.append(
            joined_df.filter("before IS NULL AND follower IS NULL").select(*columns)
        )
        active_df = joined_df.filter("follower IS NOT NULL")
        if active_df.isEmpty():
            return union_by_name(resolved_dfs)
        advanced_df = active_df.selectExpr(
            "follower.step",
            "before",
            "root",
            "position + follower.position AS position",
            "depth + follower.depth AS depth",
        )
        steps_df = union_by_name(
            [advanced_df, active_df.filter("before IS NULL").select(*columns)]
        )
