"""Queries that build tables from rows received within a day, then merge in late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.features.layout import VALUE_COLUMNS
from orbitherm.features.store import FeatureStore
from orbitherm.models.retraining import BestModelStore, compare_best_models
from orbitherm.plans.corrections import PowerTable
from orbitherm.sources.feeds import TRAIN, split_by_lateness, filter_splits, read_feeds
from orbitherm.sources.storage import scratch_dir


def upsert_power_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert on-time and then late power samples, and return the latest version of each."""
    on_time, late = split_by_lateness(read_feeds(spark, data_dir, ["power"]))
    table = PowerTable(spark, scratch_dir(spark, "power"))
    table.merge("on-time", on_time["power"])
    table.merge("late", late["power"])
    return table.read()


def refresh_features_with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training bins inserted or updated by late rows, with their new values."""
    on_time, late = split_by_lateness(filter_splits(read_feeds(spark, data_dir), TRAIN))
    feature_store = FeatureStore(spark, scratch_dir(spark, "features"))
    feature_store.add("on-time", on_time)
    return feature_store.add("late", late).select(
        "craft_id", "bin_start", "change_kind", *VALUE_COLUMNS
    )


def retrain_changed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's best closed-form model before and after merging late rows."""
    on_time, late = split_by_lateness(filter_splits(read_feeds(spark, data_dir), TRAIN))
    feature_store = FeatureStore(spark, scratch_dir(spark, "features"))
    model_store = BestModelStore(spark, scratch_dir(spark, "winners"))

    def read_training_rows(chunks_df: DataFrame) -> DataFrame:
        return feature_store.rows_in(chunks_df.selectExpr("*", f"'{TRAIN}' AS split"))

    model_store.update(
        "on-time", feature_store.add("on-time", on_time), read_training_rows
    )
    previous_models_df = model_store.read()
    model_store.update("late", feature_store.add("late", late), read_training_rows)
    return compare_best_models(previous_models_df, model_store.read())
