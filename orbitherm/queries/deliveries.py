"""Queries that load and validate the CSV files listed in `csv_files`."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.queries.inputs import read_csv_delivery
from orbitherm.reports import deliveries
from orbitherm.sources.staging import replace_quarantine
from orbitherm.sources.storage import scratch_dir


def csv_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all power files by column name."""
    return deliveries.union_power_files(read_csv_delivery(spark, data_dir))


def csv_load_text_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the command, event and pointing files, including their free-text fields."""
    return deliveries.union_text_feeds(read_csv_delivery(spark, data_dir))


def csv_infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the SQL type of each column from its values."""
    return deliveries.infer_column_types(read_csv_delivery(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or empty files and mismatches between headers and the schema."""
    return deliveries.audit_files(read_csv_delivery(spark, data_dir))


def csv_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that cannot be loaded, with their location and rejection reason."""
    return replace_quarantine(
        read_csv_delivery(spark, data_dir), scratch_dir(spark, "quarantine")
    )


def csv_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each series' files have the columns required by downstream stages."""
    return deliveries.audit_required_columns(read_csv_delivery(spark, data_dir))


def csv_ftl_numeric_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum any extra numeric columns in the pointing files per bin."""
    return deliveries.sum_extra_pointing_columns(read_csv_delivery(spark, data_dir))
