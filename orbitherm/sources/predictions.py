"""Read and write per-craft prediction CSV files with the header `timestamp,predicted_value`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from orbitherm.concurrency import num_partitions_for_table
from orbitherm.functions.numeric import finite_or_null
from orbitherm.functions.time import format_time, parse_time
from orbitherm.sources.craft_files import (
    limit_listing_parallelism,
    coalesce_scan,
    write_by_craft,
)


def write_predictions(predictions_df: DataFrame, path: str) -> None:
    """Write each craft's predictions, in time order, to the partition `craft_id=<id>`.

    A long series is range-partitioned by year, so sorting its files by name preserves time order.
    """
    lines_df = (
        predictions_df.repartitionByRange(
            num_partitions_for_table(predictions_df), "craft_id", year("bin_start")
        )
        .sortWithinPartitions("craft_id", "bin_start")
        .selectExpr(
            "craft_id", f"{format_time('bin_start')} AS timestamp", "predicted_value"
        )
    )
    write_by_craft(lines_df, path, "csv")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the prediction files as `craft_id`, `time_text` and `predicted_value` columns."""
    schema = "timestamp string, predicted_value double, craft_id bigint"
    with limit_listing_parallelism(spark):
        lines_df = spark.read.schema(schema).csv(path, header=True)
    return coalesce_scan(
        lines_df.selectExpr("craft_id", "timestamp AS time_text", "predicted_value")
    )


def parse_predictions(lines_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse every line; `predicted_at` is null if invalid and `predicted_value` if not finite."""
    return lines_df.selectExpr(
        "craft_id",
        *passthrough_columns,
        f"{parse_time('time_text')} AS predicted_at",
        f"{finite_or_null('predicted_value')} AS predicted_value",
    )


def get_valid_predictions(lines_df: DataFrame) -> DataFrame:
    """Return the predictions that have both a valid timestamp and a finite value."""
    is_valid = "predicted_at IS NOT NULL AND predicted_value IS NOT NULL"
    return parse_predictions(lines_df).filter(is_valid)
