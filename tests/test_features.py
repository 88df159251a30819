"""Tests for error-prone feature table rules, using data small enough to verify by hand."""

import pytest

from orbitherm.features import blocks
from orbitherm.features.layout import (
    FEATURES,
    feature_vector,
    unpack_array_features,
    vector_columns,
)
from orbitherm.features.table import build_features
from orbitherm.sources.feeds import FEEDS, TARGET
from tests.awkward import NAN, build_arrow_table
from tests.support import assert_same_rows, at, ms

# Each row is (minutes after midnight, *leading column values); the remaining columns are null.
ROWS = {
    "saaf": [(50, 60.0), (3, 30.0), (31, NAN), (4, 90.0), (70, 0.0), (80, 60.0)],
    "dmop": [
        (1, "AMMM1"),
        (2, "ATTT2"),
        (3, "AMMM3"),
        (20, None),
        (50, "ZZZZ"),
        (300, "Trigger"),
    ],
    "evtf": [(16, "CLOSED at AOS, AOS"), (50, "LOS")],
    "ftl": [(0, ms(500), "EARTH"), (1, None, "EARTH"), (31, None, "earth")],
    "ltdata": [(5, 1e8, 1.0), (20, 2e8, 2.0), (50, None, 3.0), (70, 4e8, 4.0)],
    "power": [(0, None), (15, 1.0), (60, 4.0), (100, NAN)],
}
MINUTES = [0, 15, 30, 45, 60, 75, 90, 300]


def create_feed_dfs(spark, rows_by_feed: dict, split: str = "train") -> dict:
    def build_row(feed, minute, *values):
        nulls = [None] * (len(feed.columns) - 1 - len(values))
        return (1, split, ms(minute), *values, *nulls, at(0))

    return {
        name: spark.createDataFrame(
            build_arrow_table(
                feed.table, [build_row(feed, *r) for r in rows_by_feed[name]]
            )
        )
        for name, feed in FEEDS.items()
    }


@pytest.fixture(scope="module")
def table(spark):
    features_df = unpack_array_features(build_features(create_feed_dfs(spark, ROWS)))
    return features_df.toPandas().sort_values("bin_start").to_dict("list")


def test_schema_has_keys_88_features_and_target(table):
    assert len(FEATURES) == 88
    assert list(table) == ["craft_id", "split", "bin_start", *FEATURES, TARGET]


def test_gaps_between_commands_do_not_generate_bins(table):
    assert table["bin_start"] == [at(minute) for minute in MINUTES]


def test_angles_are_forward_filled_means_of_finite_values(table):
    assert table["sa"] == [60, 60, 60, 60, 0, 60, 60, 60]
    assert table["sx"] == [0] * 8


def test_command_counts_are_forward_filled_but_reset_by_unknown_commands(table):
    assert table["cmd_ammm"] == [2, 2, 2, 0, 0, 0, 0, 0]
    assert table["pair_ammm_attt"] == [1, 1, 1, 0, 0, 0, 0, 0]
    assert table["cmd_trig"] == [0, 0, 0, 0, 0, 0, 0, 1]


def test_counts_are_zero_filled_within_feed_range_and_forward_filled_after(table):
    assert table["evt_los"] == [0, 1, 0, 1, 1, 1, 1, 1]
    assert table["evt_aos"] == [0, 1, 0, 0, 0, 0, 0, 0]
    assert table["is_earth"] == [2, 0, 0, 0, 0, 0, 0, 0]


def test_orbit_rows_take_effect_at_next_bin_start_within_feed_range(table):
    assert table["earth_range_km"] == [0, 1, 2, 2, 3, 3, 3, 3]
    assert table["sunmars_km"] == [0, 1e8] + [2e8] * 6


def test_energy_is_forward_filled_not_recomputed_from_filled_inputs(table):
    assert table["energy_received_sa"] == pytest.approx(
        [0, 0, 0, 2.5, 2.5, 2.5, 2.5, 2.5]
    )


def test_target_is_interpolated_between_samples_and_forward_filled_after(table):
    assert table[TARGET] == pytest.approx([0, 1, 2, 3, 4, 4, 4, 4])


def test_command_forward_fill_can_be_disabled(spark):
    features_df = unpack_array_features(
        build_features(create_feed_dfs(spark, ROWS), carry_commands=False)
    )
    assert [row.cmd_ammm for row in features_df.orderBy("bin_start").collect()] == [
        2
    ] + [0] * 7


def test_power_in_test_split_adds_no_bins_or_target_values(spark):
    rows = build_features(create_feed_dfs(spark, ROWS, "test")).collect()
    assert at(90) not in [row.bin_start for row in rows]
    assert {row[TARGET] for row in rows} == {0}


def test_feature_vector_round_trip(spark):
    features_df = build_features(create_feed_dfs(spark, ROWS)).drop(
        "craft_id", "split", TARGET
    )
    vectors_df = features_df.selectExpr("bin_start", f"{feature_vector()} AS x")
    restored_df = unpack_array_features(
        vectors_df.selectExpr("bin_start", *vector_columns("x"))
    )
    assert_same_rows(
        restored_df, unpack_array_features(features_df).to(restored_df.schema)
    )


def test_deduplicate_orbit_rows_removes_duplicates_and_rejects_conflicts(spark):
    duplicates_df = create_feed_dfs(
        spark, ROWS | {"ltdata": [(45, 1.0, NAN), (45, 1.0, None)]}
    )["ltdata"]
    assert blocks.deduplicate_orbit_rows(duplicates_df).count() == 1
    conflicts_df = create_feed_dfs(
        spark, ROWS | {"ltdata": [(45, 1.0), (45, 1.0, 2.0)]}
    )["ltdata"]
    with pytest.raises(Exception, match="Conflicting orbit rows: craft 1"):
        blocks.deduplicate_orbit_rows(conflicts_df).count()
