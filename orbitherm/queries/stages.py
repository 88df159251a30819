"""Queries that run each pipeline stage after its upstream dependencies."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.plans import application, testing
from orbitherm.plans.ingestion import ingest
from orbitherm.plans.preprocessing import preprocess
from orbitherm.plans.training import score_saved_models, load_saved_models
from orbitherm.queries.inputs import (
    read_csv_delivery,
    create_workspace,
    build_preprocessed_features,
    create_trained_workspace,
)
from orbitherm.reports import anomalies, dashboard, releases
from orbitherm.sources.feeds import TEST, TRAIN, read_feed
from orbitherm.sources.predictions import parse_predictions

_RUN_COLUMNS = (
    "craft_id",
    "run_no",
    "model_name",
    "start_time",
    "end_time",
    "n_windows",
)


def ingest_csv_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the listed CSV files and summarize loaded and rejected rows per feed, split and craft."""
    staged = ingest(create_workspace(spark), read_csv_delivery(spark, data_dir))
    return staged.summary("feed", "split", "craft_id")


def preprocess_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table: 88 features and the target per craft and bin."""
    return build_preprocessed_features(spark, data_dir, TRAIN)


def preprocess_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test table: the same 88 features as in training, without the target."""
    return build_preprocessed_features(spark, data_dir, TEST)


def train_window_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the tree ensembles; return one row per run of windows with the same best model."""
    models_df = load_saved_models(
        create_trained_workspace(spark, data_dir, "ensembles")
    ).models()
    return models_df.select(*_RUN_COLUMNS, "rmse", "ref_rmse")


def train_window_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the closed-form models; return one row per run, with its coefficients."""
    models_df = load_saved_models(
        create_trained_workspace(spark, data_dir, "baselines")
    ).models()
    return models_df.select(
        *_RUN_COLUMNS, "model.intercept", "model.slope", "rmse", "ref_rmse"
    )


def predict_test_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test bin with the saved tree ensembles."""
    return testing.predict(create_trained_workspace(spark, data_dir, "ensembles"))


def predict_with_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test bin with the saved closed-form models."""
    return testing.predict(create_trained_workspace(spark, data_dir, "baselines"))


def score_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the saved ensemble predictions against the measured test power, per craft."""
    workspace = create_trained_workspace(spark, data_dir, "ensembles")
    testing.predict(workspace)
    lines_df = testing.read_prediction_lines(workspace)
    power_df = read_feed(spark, data_dir, "power")
    return releases.score_by_craft(
        releases.compute_prediction_errors(lines_df, power_df)
    )


def saved_model_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each saved ensemble from its `file_path` and score it on every window in its run."""
    return score_saved_models(create_trained_workspace(spark, data_dir, "ensembles"))


def power_anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals where the measured current deviates from the closed-form predictions."""
    power_df = read_feed(spark, data_dir, "power")
    return anomalies.detect_episodes(
        releases.with_actuals(predict_with_baselines(spark, data_dir), power_df)
    )


def saved_run_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's change points from the JSON metadata saved by closed-form training."""
    saved_models = load_saved_models(
        create_trained_workspace(spark, data_dir, "baselines")
    )
    return dashboard.change_points(saved_models.metadata())


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from CSV files to predictions and summarize each stage's output per craft."""
    workspace = create_workspace(spark)
    application.run(workspace, read_csv_delivery(spark, data_dir))
    return application.summary(workspace)


def resume_stages_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop midway through preprocessing, resume and read the prediction CSV."""
    workspace = create_workspace(spark)
    delivery = read_csv_delivery(spark, data_dir)
    ingest(workspace, delivery)
    preprocess(workspace, [TRAIN])

    application.run(workspace, delivery, "baselines", resume=True)
    predictions_df = parse_predictions(testing.read_prediction_lines(workspace))
    return predictions_df.withColumnRenamed("predicted_at", "bin_start")
