"""Shared input and workspace helpers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.features.table import build_features, feature_bins, select_split
from orbitherm.plans.ingestion import adopt
from orbitherm.plans.preprocessing import preprocess, read_features
from orbitherm.plans.training import train
from orbitherm.plans.workspace import Workspace
from orbitherm.sources.delivery import Delivery
from orbitherm.sources.feeds import TRAIN, filter_splits, read_feeds, read_table
from orbitherm.sources.storage import materialize, scratch_dir


def read_csv_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Build a delivery from the files listed in the `csv_files` table."""
    return Delivery.from_bodies(read_table(spark, data_dir, "csv_files"))


def feature_rows(spark: SparkSession, data_dir: str, split: str = TRAIN) -> DataFrame:
    """Build a split's feature table lazily, so Spark can prune unused columns."""
    return select_split(
        build_features(filter_splits(read_feeds(spark, data_dir), split)), split
    )


def read_feature_keys(
    spark: SparkSession, data_dir: str, split: str = TRAIN
) -> DataFrame:
    """Return only the key columns (craft and bin) of a split's feature table."""
    return select_split(
        feature_bins(filter_splits(read_feeds(spark, data_dir), split)), split
    )


def materialize_training_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the training table's keys and the given columns for reuse across passes."""
    return materialize(
        feature_rows(spark, data_dir).select("craft_id", "bin_start", *columns)
    )


def create_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace."""
    return Workspace(spark, scratch_dir(spark, "workspace"))


def create_ingested_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace that uses the six feed tables as its staging tables."""
    workspace = create_workspace(spark)
    adopt(workspace, data_dir)
    return workspace


def build_preprocessed_features(
    spark: SparkSession, data_dir: str, split: str = TRAIN
) -> DataFrame:
    """Run preprocessing for a split and read back the stored feature table."""
    return read_features(
        preprocess(create_ingested_workspace(spark, data_dir), [split]), split
    )


def create_trained_workspace(
    spark: SparkSession, data_dir: str, family: str
) -> Workspace:
    """Create a workspace, preprocess the six feed tables and train the given model family."""
    workspace = create_ingested_workspace(spark, data_dir)
    preprocess(workspace)
    train(workspace, family)
    return workspace
