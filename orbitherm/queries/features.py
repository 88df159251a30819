"""Audits and analyses of the feature tables."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.features.table import (
    build_features,
    feature_totals,
    merge,
    select_split,
    provenance,
)
from orbitherm.queries.inputs import feature_rows
from orbitherm.reports import features
from orbitherm.sources.feeds import SPLITS, TEST, TRAIN, filter_splits, read_feeds
from orbitherm.sources.storage import materialize


def feature_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each training table column is forward-filled or zero-filled."""
    feeds = filter_splits(read_feeds(spark, data_dir), TRAIN)
    return features.audit_fills(provenance(merge(feature_totals(feeds))))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the target, per craft."""
    return features.compute_target_correlation(feature_rows(spark, data_dir))


def train_test_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and test splits, per craft."""
    features_df = materialize(
        build_features(filter_splits(read_feeds(spark, data_dir), *SPLITS))
    )
    return features.compute_drift(
        select_split(features_df, TRAIN), select_split(features_df, TEST)
    )


def approx_feature_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15 approximate fleet-wide quantiles for each feature."""
    return features.estimate_split_points(feature_rows(spark, data_dir))
