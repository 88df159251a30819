"""Ridge regression on all standardised features, as a deterministic candidate model."""

import numpy as np
from pyspark.sql import DataFrame

from orbitherm.functions.numeric import round_for_comparison
from orbitherm.models.batches import WindowBatch, map_windows

L2_PENALTY = 1.0


def score_windows(window_rows: DataFrame) -> DataFrame:
    """Fit a ridge model per window and return its training and holdout RMSE."""
    scored = map_windows(
        window_rows, _score_batch, "n_fit int, fit_rmse double, holdout_rmse double"
    )
    return scored.selectExpr(
        "craft_id",
        "window_no",
        "n_fit",
        f"{round_for_comparison('fit_rmse')} AS fit_rmse",
        f"{round_for_comparison('holdout_rmse')} AS holdout_rmse",
    )


def _score_batch(batch: WindowBatch) -> dict:
    """Fit and score using the dual form, which has one unknown per row instead of per feature.

    Features are centred on the training rows, so the unpenalised intercept is their mean target.
    """
    intercept = batch.y.mean(axis=1, where=batch.fit, keepdims=True)
    x_train = batch.x * batch.fit[:, :, None]
    kernel = batch.x @ x_train.transpose(0, 2, 1)
    regularised_kernel = kernel * batch.fit[:, :, None] + L2_PENALTY * np.eye(
        batch.fit.shape[1]
    )
    dual_coef = np.linalg.solve(
        regularised_kernel, ((batch.y - intercept) * batch.fit)[:, :, None]
    )
    predictions = intercept + (kernel @ dual_coef)[:, :, 0]
    return {
        "n_fit": batch.fit.sum(axis=1, dtype=np.int32),
        "fit_rmse": batch.rmse(predictions, batch.fit),
        "holdout_rmse": batch.rmse(predictions, batch.holdout),
    }
