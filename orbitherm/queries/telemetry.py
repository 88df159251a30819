"""Audits and analyses of the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.reports import commands, feeds, periods, power
from orbitherm.sources.feeds import TRAIN, read_feed, read_feeds


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, coverage, duplicate timestamps and late rows per feed and series."""
    return feeds.profile(read_feeds(spark, data_dir))


def saaf_grid_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bins and the size of each angle series."""
    return feeds.preview_angles(read_feed(spark, data_dir, "saaf"))


def unlisted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find command groups and pointing types that have no corresponding count feature."""
    dmop = read_feed(spark, data_dir, "dmop")
    ftl = read_feed(spark, data_dir, "ftl")
    return feeds.find_unlisted_categories(dmop, ftl)


def dmop_command_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all commands used across the fleet."""
    return commands.catalogue(read_feed(spark, data_dir, "dmop"))


def command_pair_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each craft's top five command group pairs by co-occurrence in training bins."""
    return commands.find_top_pairs(
        read_feed(spark, data_dir, "dmop").filter(f"split = '{TRAIN}'")
    )


def approx_distinct_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct command count for each group, per month and overall."""
    return commands.estimate_distinct_per_group(read_feed(spark, data_dir, "dmop"))


def approx_frequent_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commands that make up at least 0.5% of a split, with approximate counts."""
    return commands.find_frequent_commands(read_feed(spark, data_dir, "dmop"))


def fleet_power_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single dense time series of fleet-wide current."""
    return power.build_fleet_timeline(read_feed(spark, data_dir, "power"))


def power_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with no target measurements."""
    return power.find_gaps(read_feed(spark, data_dir, "power"))


def seasonal_power_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal profile of current across all years, comparing training and test."""
    return power.compute_seasonal_profile(read_feed(spark, data_dir, "power"))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each power line per series."""
    return power.estimate_quantiles(read_feed(spark, data_dir, "power"))


def ftl_pointing_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each pointing type within each bin."""
    return periods.compute_pointing_durations(read_feed(spark, data_dir, "ftl"))


def power_by_pointing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heater current by pointing type."""
    power_df = read_feed(spark, data_dir, "power")
    ftl = read_feed(spark, data_dir, "ftl")
    return periods.power_by_pointing(power_df, ftl)


def eclipse_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heater current over each eclipse."""
    power_df = read_feed(spark, data_dir, "power")
    evtf = read_feed(spark, data_dir, "evtf")
    return periods.compute_eclipse_power(power_df, evtf)
