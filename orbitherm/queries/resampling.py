"""Queries that resample each feed to the 15-minute grid."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.features import blocks, totals
from orbitherm.features.layout import ENERGIES, EVENTS, POINTINGS, unpack_array_features
from orbitherm.features.table import build_features, select_split
from orbitherm.functions.solar import cos_degrees
from orbitherm.functions.time import BIN_START
from orbitherm.operators.resample import densify
from orbitherm.sources.feeds import (
    ANGLES,
    SERIES,
    TRAIN,
    filter_splits,
    read_feed,
    read_feeds,
)


def saaf_bin_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean angles and their cosines on a dense grid."""
    cosine_exprs = [f"{cos_degrees(angle)} AS cos_{angle}" for angle in ANGLES]
    return _build_angle_grid(spark, data_dir).selectExpr(
        *SERIES, BIN_START, *ANGLES, *cosine_exprs
    )


def dmop_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute command group counts and pair flags for bins with at least one command."""
    counts_df = blocks.command_counts(
        totals.command_totals(read_feed(spark, data_dir, "dmop"))
    )
    return unpack_array_features(_replace_bin_with_start(counts_df))


def ftl_pointing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the intervals of each pointing type that start in each bin of a dense grid."""
    counts_df = totals.pointing_totals(read_feed(spark, data_dir, "ftl"))
    return unpack_array_features(
        _replace_bin_with_start(blocks.zero_filled_counts(counts_df, POINTINGS))
    )


def evtf_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events matching each keyword in each bin of a dense grid."""
    counts_df = totals.event_totals(read_feed(spark, data_dir, "evtf"))
    return unpack_array_features(
        _replace_bin_with_start(blocks.zero_filled_counts(counts_df, EVENTS))
    )


def ltdata_asof_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest orbit row as of each bin start. Fails on conflicting rows."""
    deduplicated_df = blocks.deduplicate_orbit_rows(
        read_feed(spark, data_dir, "ltdata")
    )
    return _replace_bin_with_start(
        blocks.orbit_grid(totals.orbit_totals(deduplicated_df))
    )


def solar_energy_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the solar energy received for each angle on the angle grid."""
    orbit_df = blocks.orbit_grid(
        totals.orbit_totals(read_feed(spark, data_dir, "ltdata"))
    )
    energy_df = blocks.with_energies(_build_angle_grid(spark, data_dir), orbit_df)
    return energy_df.selectExpr(*SERIES, BIN_START, *ENERGIES)


def power_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the target power line per bin and interpolate gaps."""
    return _replace_bin_with_start(
        blocks.power_grid(totals.power_totals(read_feed(spark, data_dir, "power")))
    )


def preprocess_zero_empty_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with counts zero-filled, not forward-filled, in bins without commands."""
    feeds = filter_splits(read_feeds(spark, data_dir), TRAIN)
    return select_split(build_features(feeds, carry_commands=False), TRAIN)


def _build_angle_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    saaf = read_feed(spark, data_dir, "saaf")
    return densify(blocks.angle_means(totals.angle_totals(saaf)), SERIES)


def _replace_bin_with_start(df: DataFrame) -> DataFrame:
    return df.selectExpr(*[BIN_START if name == "bin" else name for name in df.columns])
