"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.plans.training import load_saved_models
from orbitherm.queries.inputs import create_trained_workspace
from orbitherm.sources.feeds import CONTEXT_FEEDS, read_feed
from orbitherm.sources.storage import scratch_dir
from orbitherm.streaming.commands import DistinctCommandCounts
from orbitherm.streaming.energy import EnergyReceived, PredictedPower
from orbitherm.streaming.errors import PredictionErrors
from orbitherm.streaming.features import LiveTestFeatures
from orbitherm.streaming.ingestion import CsvIngestionJob
from orbitherm.streaming.job import read_stream
from orbitherm.streaming.power import InterpolatedPower, PowerBins


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed CSV files as they arrive and return a per-file load summary."""
    files_df = read_stream(spark, data_dir, "csv_files")
    return CsvIngestionJob(files_df, scratch_dir(spark, "stream")).catch_up()


def stream_power_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute means of the power samples that arrive within a day."""
    power_df = read_stream(spark, data_dir, "power_samples")
    return PowerBins(power_df, scratch_dir(spark, "stream")).catch_up()


def stream_power_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the interpolated target series as samples arrive, with no lateness limit."""
    power_df = read_stream(spark, data_dir, "power_samples")
    return InterpolatedPower(power_df, scratch_dir(spark, "stream")).catch_up()


def stream_distinct_command_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated commands per group and bin."""
    dmop = read_stream(spark, data_dir, "dmop")
    return DistinctCommandCounts(dmop, scratch_dir(spark, "stream")).catch_up()


def stream_energy_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy received per bin from streaming angles and static orbit data."""
    saaf = read_stream(spark, data_dir, "saaf")
    ltdata = read_feed(spark, data_dir, "ltdata")
    return EnergyReceived(saaf, ltdata, scratch_dir(spark, "stream")).catch_up()


def stream_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the test feature table from the five context streams."""
    feeds = {name: read_stream(spark, data_dir, name) for name in CONTEXT_FEEDS}
    return LiveTestFeatures(feeds, scratch_dir(spark, "stream")).catch_up()


def stream_predict_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the closed-form models, then predict power from streaming test angles."""
    saved_models = load_saved_models(
        create_trained_workspace(spark, data_dir, "baselines")
    )
    saaf = read_stream(spark, data_dir, "saaf")
    ltdata = read_feed(spark, data_dir, "ltdata")
    return PredictedPower(
        saaf, ltdata, saved_models, scratch_dir(spark, "stream")
    ).catch_up()


def stream_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily error per craft from the prediction and measurement streams."""
    lines_df = read_stream(spark, data_dir, "prior_predictions")
    power_df = read_stream(spark, data_dir, "power_samples")
    return PredictionErrors(lines_df, power_df, scratch_dir(spark, "stream")).catch_up()
