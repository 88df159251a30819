"""Validation and scoring of stored metadata and predictions, e.g. from a previous release."""

from pyspark.sql import DataFrame

from orbitherm.features.blocks import power_means
from orbitherm.features.totals import power_totals
from orbitherm.functions.numeric import root_mean_square
from orbitherm.functions.sql import aliased_columns
from orbitherm.functions.time import BIN_MS, BIN_START, timestamp_to_bin
from orbitherm.models.routing import route_to_runs
from orbitherm.models.windows import WINDOWS
from orbitherm.sources.feeds import TARGET, TEST
from orbitherm.sources.metadata import parse_runs, with_entries
from orbitherm.sources.predictions import get_valid_predictions

UNKNOWN_MODEL = "unknown"

_OVERLAP = f"INTERVAL {(WINDOWS.length - WINDOWS.step) * BIN_MS} MILLISECONDS"


def audit_metadata(documents: DataFrame) -> DataFrame:
    """Check that each craft's metadata parses, and count its incomplete or inconsistent entries.

    Consecutive runs should overlap by the window overlap and use different models.
    """

    def is_complete(entry: str) -> str:
        fields = ("model_name", "file_path", "start_time", "end_time", "rmse")
        return f"({' AND '.join(f'{entry}.{name} IS NOT NULL' for name in fields)})"

    def count_entries(condition: str) -> str:
        return f"array_size(filter(entries, (entry, i) -> {condition}))"

    prev_entry = "get(entries, i - 1)"
    both_complete = f"{is_complete('entry')} AND {is_complete(prev_entry)}"
    overlap = f"{prev_entry}.end_time - entry.start_time"
    return with_entries(documents).select(
        "craft_id",
        *aliased_columns(
            readable="entries IS NOT NULL",
            n_entries="array_size(entries)",
            n_incomplete=count_entries(f"NOT {is_complete('entry')}"),
            n_breaks=count_entries(f"{both_complete} AND {overlap} != {_OVERLAP}"),
            n_same_model=count_entries(
                f"{both_complete} AND entry.model_name = {prev_entry}.model_name"
            ),
        ),
    )


def route_by_metadata(
    df: DataFrame, time_column: str, documents: DataFrame
) -> DataFrame:
    """Join each row to the metadata entry of the run responsible for predicting it."""
    return route_to_runs(df, time_column, parse_runs(documents), "start_time, entry_no")


def with_actuals(predictions: DataFrame, power: DataFrame) -> DataFrame:
    """Add `actual`: the mean test power in each row's bin, null where none was measured."""
    test_means = power_means(power_totals(power.filter(f"split = '{TEST}'")))
    actuals = test_means.selectExpr("craft_id", BIN_START, f"{TARGET} AS actual")
    return predictions.join(actuals.hint("merge"), ["craft_id", "bin_start"], "left")


def compute_prediction_errors(
    prediction_lines: DataFrame, power: DataFrame
) -> DataFrame:
    """Compute `error` per craft and prediction time; null where no test power was measured."""
    predictions = (
        get_valid_predictions(prediction_lines)
        .groupBy("craft_id", "predicted_at")
        .agg(
            *aliased_columns(
                predicted="avg(predicted_value)", bin=timestamp_to_bin("predicted_at")
            )
        )
    )
    actuals = power_means(power_totals(power.filter(f"split = '{TEST}'")))
    return predictions.join(
        actuals.hint("merge"), ["craft_id", "bin"], "left"
    ).selectExpr("craft_id", "predicted_at", f"predicted - {TARGET} AS error")


def score_by_craft(errors: DataFrame) -> DataFrame:
    """Compute prediction counts, RMSE, MAE and bias per craft."""
    return errors.groupBy("craft_id").agg(
        *aliased_columns(
            n_predictions="count(*)",
            n_scored="count(error)",
            rmse=root_mean_square("error"),
            mae="avg(abs(error))",
            bias="avg(error)",
        )
    )


def score_by_model(errors: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare each model type's observed fleet-wide RMSE with the RMSE reported in its metadata."""
    return (
        route_by_metadata(errors.filter("error IS NOT NULL"), "predicted_at", documents)
        .groupBy(
            *aliased_columns(model_name=f"coalesce(model_name, '{UNKNOWN_MODEL}')")
        )
        .agg(
            *aliased_columns(
                n_craft="count(DISTINCT craft_id)",
                n_scored="count(*)",
                rmse=root_mean_square("error"),
                claimed_rmse="avg(rmse)",
            )
        )
    )
