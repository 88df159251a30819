"""Check the physical plan properties that determine how the jobs scale."""

import re
from collections import Counter
from datetime import date

import pytest

from orbitherm.features.layout import COMMANDS, ENERGIES, EVENTS
from orbitherm.queries import dashboard, deliveries, features, resampling
from orbitherm.queries.inputs import feature_rows, materialize_training_columns
from orbitherm.reports.dashboard import energy_series, top_command_series, top_commands
from orbitherm.sources.feeds import FEEDS
from tests.awkward import write_tables
from tests.support import at, get_executed_plan, ms


def count_parquet_scans(plan: str) -> Counter:
    return Counter(re.findall(r"FileScan parquet .*?/(\w+)\.parquet\]", plan))


@pytest.mark.parametrize(
    "query",
    [
        feature_rows,
        resampling.preprocess_zero_empty_commands,
        features.feature_fill_audit,
        dashboard.dashboard_energy_rollup,
    ],
)
def test_each_feed_is_scanned_once(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert count_parquet_scans(plan) == {feed.table: 1 for feed in FEEDS.values()}


def test_feature_plan_has_no_python_udf_broadcast_cross_join_or_single_partition(
    spark, awkward_dir
):
    plan = get_executed_plan(feature_rows(spark, awkward_dir))
    assert not re.search("Python|Arrow|Broadcast|Cartesian|SinglePartition", plan)


def test_feature_blocks_are_merged_without_full_outer_joins(spark, awkward_dir):
    plan = get_executed_plan(feature_rows(spark, awkward_dir))
    assert "FullOuter" not in plan
    assert len(re.findall(r"- Exchange ", plan)) <= 14


@pytest.mark.parametrize("query", [feature_rows, resampling.power_interpolated])
def test_forty_year_gap_is_filled_without_partition_skew(spark, tmp_path, query):
    power_rows = [
        (1, "train", ut_ms, 1.0, None, None, None, at(0)) for ut_ms in (0, ms(0))
    ]
    result_df = query(spark, write_tables(tmp_path, power_samples=power_rows))
    partition_counts_df = (
        result_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [count for _, count in partition_counts_df.collect()]
    assert sum(partition_sizes) == ms(0) // 900_000 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_only_chunk_boundary_aggregates_are_shuffled_by_series_key(spark, awkward_dir):
    plan = get_executed_plan(feature_rows(spark, awkward_dir))
    plan = re.sub(r"#\w+", "", plan)
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(craft_id, split, \d+\).*\n(.*)", plan
    )
    assert shuffle_inputs
    assert all(
        re.search(r"Aggregate\(keys?=\[craft_id, split, chunk\]", node)
        for node in shuffle_inputs
    )


def test_scans_push_down_split_filter_and_prune_unused_columns(spark, awkward_dir):
    plan = get_executed_plan(
        feature_rows(spark, awkward_dir).select("bin_start", "energy_received_sa")
    )
    assert plan.count("EqualTo(split,train)") == len(FEEDS)
    assert not re.search("received_at|npwd9104|sx:double|description|point_type", plan)


def test_csv_file_audit_has_no_shuffle(spark, awkward_dir):
    plan = get_executed_plan(deliveries.csv_file_audit(spark, awkward_dir))
    assert count_parquet_scans(plan) == {"csv_files": 1} and "Exchange" not in plan


def test_energy_series_pushes_down_date_filters(spark, awkward_dir):
    features_df = materialize_training_columns(spark, awkward_dir, *ENERGIES)
    plan = get_executed_plan(
        energy_series(features_df, "sx", date(2012, 1, 1), date(2012, 3, 1))
    )
    assert (
        "GreaterThanOrEqual(bin_start" in plan and "LessThanOrEqual(bin_start" in plan
    )
    assert "Exchange" not in plan


def test_top_commands_pushes_down_date_filters(spark, awkward_dir):
    features_df = materialize_training_columns(spark, awkward_dir, COMMANDS, EVENTS)
    plan = get_executed_plan(
        top_commands(features_df, date(2012, 2, 28), date(2012, 2, 29))
    )
    (counts_scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and COMMANDS in line
    ]
    assert (
        "GreaterThanOrEqual(bin_start" in counts_scan
        and "LessThanOrEqual(bin_start" in counts_scan
    )


def test_top_command_series_scans_counts_once(spark, awkward_dir):
    features_df = materialize_training_columns(spark, awkward_dir, COMMANDS, EVENTS)
    plan = get_executed_plan(
        top_command_series(features_df, date(1960, 1, 1), date(2030, 1, 1))
    )
    assert plan.count("FileScan") == 1
