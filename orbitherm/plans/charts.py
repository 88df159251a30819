"""Dashboard tables built from the features, predictions and metadata of a completed run."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from orbitherm.functions.time import calendar_time
from orbitherm.operators.stack import union_by_name
from orbitherm.plans.preprocessing import read_latest_features
from orbitherm.plans.testing import read_prediction_lines
from orbitherm.plans.training import load_saved_models
from orbitherm.plans.workspace import Workspace
from orbitherm.reports import dashboard
from orbitherm.sources.feeds import TRAIN
from orbitherm.sources.predictions import parse_predictions

DateRange = tuple[date | None, date | None]


@dataclass(frozen=True)
class Filters:
    """User-selected chart filters.

    Telemetry and predictions have separate date ranges because they cover different years.
    """

    angle: str = dashboard.DEFAULT_ANGLE
    telemetry_dates: DateRange = (None, None)
    prediction_dates: DateRange = (None, None)


def build_chart_tables(workspace: Workspace, filters: Filters) -> dict[str, DataFrame]:
    """Build the DataFrame for each chart, keyed by name."""
    features = read_latest_features(workspace, TRAIN)
    lines = read_prediction_lines(workspace)
    metadata = load_saved_models(workspace).metadata()
    predictions = parse_predictions(lines)
    return {
        "date_defaults": dashboard.date_defaults(features, lines),
        "energy_series": dashboard.energy_series(
            features, filters.angle, *filters.telemetry_dates
        ),
        "top_commands": dashboard.top_commands(features, *filters.telemetry_dates),
        "top_command_series": dashboard.top_command_series(
            features, *filters.telemetry_dates
        ),
        "prediction_curve": dashboard.prediction_curve(
            predictions, *filters.prediction_dates
        ),
        "change_points": dashboard.change_points(metadata),
        "model_legend": dashboard.model_legend(metadata),
    }


def build_chart_points(workspace: Workspace, filters: Filters) -> DataFrame:
    """Union the points of all charts. The axis for predictions and changes ignores the year."""

    def select_points(
        df: DataFrame, chart: str, label_expr: str, time_col: str, value_expr: str
    ) -> DataFrame:
        axis_expr = (
            calendar_time(time_col) if chart in ("prediction", "change") else time_col
        )
        return df.selectExpr(
            "craft_id",
            f"'{chart}' AS chart",
            f"{label_expr} AS label",
            f"{time_col} AS point_time",
            f"{axis_expr} AS axis_time",
            f"double({value_expr}) AS value",
        )

    tables = build_chart_tables(workspace, filters)
    runs = load_saved_models(workspace).entries()
    energy_label = f"'Energy Received ({filters.angle.upper()})'"
    curve = tables["prediction_curve"]
    return union_by_name(
        [
            select_points(
                tables["energy_series"], "energy", energy_label, "bin_start", "energy"
            ),
            select_points(
                tables["top_command_series"], "commands", "command", "bin_start", "n"
            ),
            select_points(
                curve, "prediction", "'Predicted'", "predicted_at", "predicted_value"
            ),
            select_points(
                runs, "change", "model_name || ' Change'", "start_time", "NULL"
            ),
        ]
    )
