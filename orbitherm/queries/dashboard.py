"""Dashboard queries for the default filters and for all user-defined filters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orbitherm.notices import report_warning_rows
from orbitherm.plans import charts, testing
from orbitherm.queries.inputs import (
    read_feature_keys,
    feature_rows,
    build_preprocessed_features,
    create_trained_workspace,
)
from orbitherm.reports import dashboard, requests
from orbitherm.sources.feeds import read_table
from orbitherm.sources.metadata import find_unreadable_documents
from orbitherm.sources.predictions import parse_predictions
from orbitherm.sources.storage import materialize


def dashboard_date_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default date filters and row counts for each craft."""
    lines = read_table(spark, data_dir, "prior_predictions")
    return dashboard.date_defaults(read_feature_keys(spark, data_dir), lines)


def dashboard_energy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for the energy chart."""
    return dashboard.energy_series(build_preprocessed_features(spark, data_dir))


def dashboard_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and monthly rollups of the energy series."""
    return dashboard.roll_up_energy(feature_rows(spark, data_dir))


def dashboard_top_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent commands for each craft."""
    return dashboard.top_commands(build_preprocessed_features(spark, data_dir))


def dashboard_top_command_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for the command chart."""
    return dashboard.top_command_series(build_preprocessed_features(spark, data_dir))


def dashboard_prediction_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction curve. Rows with an invalid timestamp are reported and dropped."""
    lines = read_table(spark, data_dir, "prior_predictions")
    parsed_df = materialize(parse_predictions(lines, "time_text"))
    invalid_df = parsed_df.filter("predicted_at IS NULL").select(
        "craft_id", "time_text"
    )
    report_warning_rows(invalid_df, "Predictions with an invalid time")
    return dashboard.prediction_curve(parsed_df)


def dashboard_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model change markers. Unreadable metadata is reported and skipped."""
    metadata = read_table(spark, data_dir, "prior_metadata")
    report_warning_rows(
        find_unreadable_documents(metadata), "Unreadable metadata documents"
    )
    return dashboard.change_points(metadata)


def dashboard_model_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legend for the model change markers."""
    return dashboard.model_legend(read_table(spark, data_dir, "prior_metadata"))


def dashboard_finished_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return all chart points for the `sy` angle and fixed date ranges."""
    workspace = create_trained_workspace(spark, data_dir, "baselines")
    testing.predict(workspace)
    filters = charts.Filters(
        angle="sy",
        telemetry_dates=(date(2010, 1, 1), date(2012, 3, 1)),
        prediction_dates=(date(2015, 1, 1), date(2016, 2, 29)),
    )
    return charts.build_chart_points(workspace, filters)


def requests_top_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent commands for each user's filter."""
    filters = read_table(spark, data_dir, "view_requests")
    return requests.top_commands(feature_rows(spark, data_dir), filters)


def requests_energy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each user's filter and summarise the energy of the matching rows."""
    filters = read_table(spark, data_dir, "view_requests")
    return requests.summarise_energy(feature_rows(spark, data_dir), filters)
