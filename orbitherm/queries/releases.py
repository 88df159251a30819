"""Audits of the metadata and predictions from a prior release."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.queries.inputs import read_feature_keys
from orbitherm.reports import releases
from orbitherm.sources.feeds import TEST, read_feed, read_table


def metadata_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each craft's metadata is parseable, complete and correctly ordered."""
    return releases.audit_metadata(read_table(spark, data_dir, "prior_metadata"))


def route_bins_to_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each test bin to the saved model that should predict it."""
    bins_df = read_feature_keys(spark, data_dir, TEST)
    metadata_df = read_table(spark, data_dir, "prior_metadata")
    routed_df = releases.route_by_metadata(bins_df, "bin_start", metadata_df)
    return routed_df.select(
        *bins_df.columns, "entry_no", "model_name", "file_path", "wrapped"
    )


def score_prior_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the stored predictions, per craft."""
    return releases.score_by_craft(_compute_prior_errors(spark, data_dir))


def prior_error_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the stored predictions, per model type."""
    metadata_df = read_table(spark, data_dir, "prior_metadata")
    return releases.score_by_model(_compute_prior_errors(spark, data_dir), metadata_df)


def _compute_prior_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_table(spark, data_dir, "prior_predictions")
    return releases.compute_prediction_errors(
        lines_df, read_feed(spark, data_dir, "power")
    )
