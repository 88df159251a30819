"""Three closed-form baseline models, fitted and scored for all windows in a single query plan.

Each predicts the target as a linear function of the energy received by the solar panels: `mean`
is the training mean, `ols` is a least-squares fit, and `last` is the latest training row's target.
"""

from pyspark.sql import DataFrame

from orbitherm.functions.numeric import round_for_comparison, root_mean_square
from orbitherm.functions.sql import aliased_columns, over, string_array
from orbitherm.models.routing import route_to_runs
from orbitherm.models.windows import (
    START_TIME,
    WINDOW_KEYS,
    WINDOWS,
    explode_windows,
    with_holdout,
)
from orbitherm.operators.ranking import argmin_sql
from orbitherm.sources.feeds import TARGET

PREDICTOR = "energy_received_sa"

# Each model's prediction at `mean_x` and its slope, listed in tie-breaking order.
_MODEL_COEFFICIENTS = {
    "mean": ("mean_y", "0D"),
    "ols": ("mean_y", "slope"),
    "last": ("last_y", "0D"),
}
MODEL_NAMES = tuple(_MODEL_COEFFICIENTS)
_WINNER_NAME = f"{string_array(MODEL_NAMES)}[winner] AS model_name"


def score_baselines(window_rows: DataFrame) -> DataFrame:
    """Return one row per window and baseline model, with its holdout `rmse` and `is_winner`."""
    return (
        _fit_windows(window_rows)
        .selectExpr("*", "posexplode_outer(errors) AS (model_no, rmse)")
        .selectExpr(
            "craft_id",
            "window_no",
            f"{string_array(MODEL_NAMES)}[model_no] AS model_name",
            START_TIME,
            "rmse",
            "model_no = winner AS is_winner",
        )
    )


def winners(window_rows: DataFrame) -> DataFrame:
    """Return each window's best model: `model_name`, `rmse` and `model` (intercept and slope)."""
    coefficients_sql = ", ".join(
        f"struct({level} - {slope} * mean_x AS intercept, {slope} AS slope)"
        for level, slope in _MODEL_COEFFICIENTS.values()
    )
    return _fit_windows(window_rows).selectExpr(
        *WINDOW_KEYS,
        _WINNER_NAME,
        "errors[winner] AS rmse",
        f"array({coefficients_sql})[winner] AS model",
    )


def backtest(features: DataFrame) -> DataFrame:
    """Return the holdout and forward RMSE of each window's best model.

    The forward RMSE covers the bins after the window, up to the end of the next window.
    """
    forward_condition = "is_holdout IS NULL"
    return (
        _fit_windows(
            explode_windows(features, lookahead=WINDOWS.step),
            n_forward=f"int(count_if({forward_condition}))",
            forward_errors=_candidate_errors_sql(forward_condition),
        )
        .filter("n_forward > 0")
        .selectExpr(
            "craft_id",
            "window_no",
            _WINNER_NAME,
            "errors[winner] AS holdout_rmse",
            "n_forward",
            "forward_errors[winner] AS forward_rmse",
        )
    )


def predict(features: DataFrame, runs: DataFrame, models: DataFrame) -> DataFrame:
    """Route each bin to a run by calendar time and predict with that run's linear model."""
    run_models = runs.join(models, ["craft_id", "run_no"]).select(
        *runs.columns, "model_name", "model.*"
    )
    return (
        route_to_runs(
            features.select("craft_id", "bin_start", PREDICTOR),
            "bin_start",
            run_models,
            "run_no",
        )
        .filter("run_no IS NOT NULL")
        .selectExpr(
            "craft_id",
            "bin_start",
            "run_no",
            "model_name",
            f"intercept + slope * {PREDICTOR} AS predicted_value",
        )
    )


def _fit_windows(window_rows: DataFrame, **aggregates: str) -> DataFrame:
    """Fit the baselines per window, returning parameters, holdout `errors` and `winner` index."""
    window = over(WINDOW_KEYS)
    parameters = {
        "mean_x": f"avg(fit_x) {window}",
        "mean_y": f"avg(fit_y) {window}",
        "slope": f"coalesce(regr_slope(fit_y, fit_x) {window}, 0D)",
        "last_y": f"max_by(fit_y, fit_bin) {window}",
    }
    train_columns = [
        f"if(NOT is_holdout, {column}, NULL) AS {name}"
        for name, column in (
            ("fit_x", PREDICTOR),
            ("fit_y", TARGET),
            ("fit_bin", "bin"),
        )
    ]
    best_model_sql = argmin_sql(
        [f"errors[{index}]" for index in range(len(MODEL_NAMES))]
    )
    return (
        with_holdout(window_rows)
        .selectExpr("*", *train_columns)
        .select("*", *aliased_columns(**parameters))
        .groupBy(*WINDOW_KEYS)
        .agg(
            *aliased_columns(**{name: f"max({name})" for name in parameters}),
            *aliased_columns(errors=_candidate_errors_sql("is_holdout"), **aggregates),
        )
        .selectExpr("*", f"{best_model_sql} AS winner")
    )


def _candidate_errors_sql(condition: str) -> str:
    """Build a SQL aggregate that computes each model's RMSE over the rows matching `condition`."""
    residuals = [
        f"if({condition}, {level} + {slope} * ({PREDICTOR} - mean_x) - {TARGET}, NULL)"
        for level, slope in _MODEL_COEFFICIENTS.values()
    ]
    return f"array({', '.join(round_for_comparison(root_mean_square(residual)) for residual in residuals)})"
