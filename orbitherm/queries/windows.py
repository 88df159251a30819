"""Queries for the individual steps of per-window training."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.features.layout import VALUE_COLUMNS
from orbitherm.models import baselines, ensembles, ridge, scaling
from orbitherm.models.windows import explode_windows, compute_window_sizes, with_holdout
from orbitherm.queries.inputs import read_feature_keys, materialize_training_columns
from orbitherm.sources.feeds import TARGET
from orbitherm.sources.storage import materialize


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each craft's training windows and their sizes."""
    return compute_window_sizes(materialize(read_feature_keys(spark, data_dir)))


def window_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bins in each window with a holdout flag."""
    windowed_df = with_holdout(
        explode_windows(materialize(read_feature_keys(spark, data_dir)))
    )
    return windowed_df.select("craft_id", "window_no", "bin_start", "pos", "is_holdout")


def window_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and scale of each feature per window."""
    return scaling.compute_scaler_stats(_build_full_window_rows(spark, data_dir))


def window_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled feature rows used as model input for each window."""
    return scaling.scale_features(_build_full_window_rows(spark, data_dir))


def window_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for the closed-form models and identify the best model per window."""
    features_df = materialize_training_columns(
        spark, data_dir, baselines.PREDICTOR, TARGET
    )
    return baselines.score_baselines(explode_windows(features_df))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each window's best closed-form model on the following six hours."""
    return baselines.backtest(
        materialize_training_columns(spark, data_dir, baselines.PREDICTOR, TARGET)
    )


def window_ensemble_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from the three tree ensembles for each window."""
    return ensembles.predict_holdout(_build_full_window_rows(spark, data_dir))


def window_ridge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-window errors for a ridge regression fitted on all features."""
    return ridge.score_windows(_build_full_window_rows(spark, data_dir))


def _build_full_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_windows(
        materialize_training_columns(spark, data_dir, *VALUE_COLUMNS)
    )
