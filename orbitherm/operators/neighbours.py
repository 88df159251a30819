"""Previous and next value lookups that avoid sorting a whole series in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orbitherm.functions.sql import PRECEDING_ROWS, aliased_columns, over


def with_neighbours(
    chunked_df: DataFrame,
    keys: Sequence[str],
    order_col: str = "bin",
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> DataFrame:
    """Add the previous and next non-null values as `<column>_before` and `<column>_after`.

    `chunked_df` must come from `repartition_by_chunk` and have one row per series and `order_col`
    value. A window within each chunk resolves most neighbours. For the rest, each chunk is
    aggregated to one row of boundary values, and a second window propagates those values across
    any number of empty chunks.
    """
    partition_cols = [*keys, "chunk"]
    in_chunk_exprs = {}
    boundary_aggs = {}
    cross_chunk_exprs = {}
    for name in before:
        alias = f"{name}_before"
        in_chunk_exprs[f"near_{alias}"] = (
            f"last({name}, true) {over(partition_cols, order_col, PRECEDING_ROWS)}"
        )
        boundary_aggs[alias] = f"max_by({name}, nvl2({name}, {order_col}, NULL))"
        cross_chunk_exprs[f"far_{alias}"] = (
            f"last({alias}, true) {over(keys, 'chunk', PRECEDING_ROWS)}"
        )
    for name in after:
        alias = f"{name}_after"
        in_chunk_exprs[f"near_{alias}"] = (
            f"lead({name}) IGNORE NULLS {over(partition_cols, order_col)}"
        )
        boundary_aggs[alias] = f"min_by({name}, nvl2({name}, {order_col}, NULL))"
        cross_chunk_exprs[f"far_{alias}"] = (
            f"lead({alias}) IGNORE NULLS {over(keys, 'chunk')}"
        )

    cross_chunk_df = (
        chunked_df.groupBy(*partition_cols)
        .agg(*aliased_columns(**boundary_aggs))
        .select(*partition_cols, *aliased_columns(**cross_chunk_exprs))
    )
    neighbour_exprs = [
        f"coalesce(near_{alias}, far_{alias}) AS {alias}" for alias in boundary_aggs
    ]
    return (
        chunked_df.select("*", *aliased_columns(**in_chunk_exprs))
        .join(cross_chunk_df.hint("merge"), partition_cols, "left")
        .selectExpr(*chunked_df.columns, *neighbour_exprs)
    )
