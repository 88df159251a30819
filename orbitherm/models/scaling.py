"""Per-window feature standardisation, identical to that used in model training.

Scaling uses the mean and population standard deviation of the window's training rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orbitherm.features.layout import feature_name, vector_columns
from orbitherm.models.batches import WindowBatch, to_list_array, map_windows
from orbitherm.sources.feeds import TARGET


def compute_scaler_stats(window_rows: DataFrame) -> DataFrame:
    """Return the mean and scale per window and feature. Constant features have a scale of 1."""
    return (
        map_windows(
            window_rows,
            _compute_batch_stats,
            "n_fit int, means array<double>, scales array<double>",
        )
        .selectExpr("*", "posexplode_outer(means) AS (feature_no, fit_mean)")
        .selectExpr(
            "craft_id",
            "window_no",
            f"{feature_name()} AS feature",
            "n_fit",
            "fit_mean",
            "scales[feature_no] AS fit_scale",
        )
    )


def scale_features(window_rows: DataFrame) -> DataFrame:
    """Return one row per window and bin, with standardised features and the unscaled target."""
    row_ddl = (
        f"bin_start timestamp_ntz, is_holdout boolean, x array<double>, {TARGET} double"
    )
    return (
        map_windows(window_rows, _scale_batch, f"scaled array<struct<{row_ddl}>>")
        .selectExpr("*", "inline_outer(scaled)")
        .selectExpr(
            "craft_id",
            "window_no",
            "bin_start",
            "is_holdout",
            *vector_columns("x"),
            TARGET,
        )
    )


def _compute_batch_stats(batch: WindowBatch) -> dict:
    n_fit = batch.fit.sum(axis=1, dtype=np.int32)
    return {
        "n_fit": n_fit,
        "means": _matrix_to_list_array(batch.mean),
        "scales": _matrix_to_list_array(batch.scale),
    }


def _scale_batch(batch: WindowBatch) -> dict:
    valid_mask = batch.fit | batch.holdout
    columns = {
        "bin_start": batch.bin_start[valid_mask],
        "is_holdout": batch.holdout[valid_mask],
        "x": _matrix_to_list_array(batch.x[valid_mask]),
        TARGET: batch.y[valid_mask],
    }
    return {
        "scaled": to_list_array(
            pa.record_batch(columns).to_struct_array(), valid_mask.sum(axis=1)
        )
    }


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[-1]))
