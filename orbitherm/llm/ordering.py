"""Global row numbering from local indices and partition offsets, avoiding a single-task sort."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from orbitherm.sources.literal import create_literal_df
from orbitherm.sources.storage import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_LOCAL_INDEX_MASK = (1 << 33) - 1


def sort_into_partitions(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id as `part`."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("part", spark_partition_id())


def with_partition_offsets(materialized_df: DataFrame, size_expr: str) -> DataFrame:
    """Add `part_offset`, the sum of `size_expr` over all preceding partitions.

    Collects one total per partition to the driver.
    """
    totals = dict(
        sorted(materialized_df.groupBy("part").agg(expr(f"sum({size_expr})")).collect())
    )
    offsets = list(zip(totals, accumulate(totals.values(), initial=0)))
    offsets_df = create_literal_df(
        materialized_df.sparkSession, offsets, "part int, part_offset bigint"
    )
    return materialized_df.join(broadcast(offsets_df), "part")


def with_global_row_number(df: DataFrame, *order_by: str) -> DataFrame:
    """Add `number`, a zero-based global row number in the given sort order."""
    local_index_expr = f"monotonically_increasing_id() & {_LOCAL_INDEX_MASK} AS number"
    materialized_df = materialize(
        sort_into_partitions(df, *order_by).selectExpr("*", local_index_expr)
    )
    return with_partition_offsets(materialized_df, "1").selectExpr(
        *df.columns, "part_offset + number AS number"
    )
