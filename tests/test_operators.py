"""Compare the chunked operators with plain Python implementations on the same random rows."""

import itertools
import random
import re

import pandas as pd
import pytest

from orbitherm.operators.chunks import (
    CHUNK_BINS,
    repartition_by_chunk,
    aggregate_series,
)
from orbitherm.operators.hopping import HoppingWindow
from orbitherm.operators.neighbours import with_neighbours
from orbitherm.operators.periods import with_period, remove_overlaps
from orbitherm.operators.ranges import MAX_LEVEL, with_covering_blocks
from orbitherm.operators.ranking import argmin_sql, top_k_columns_sql
from orbitherm.operators.resample import densify, interpolate, spans
from orbitherm.operators.salting import salted_join
from tests.support import get_executed_plan, collect_sorted_tuples

SCHEMA = "k int, bin bigint, v double"


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple]]:
    """Generate rows clustered around chunk boundaries, leaving some chunks empty or all null."""
    rng = random.Random(1)
    boundary_bins = [
        chunk * CHUNK_BINS + offset
        for chunk in (-1, 0, 1, 5)
        for offset in range(-30, 30)
    ]
    values_by_key = {1: [1.0, 2.0, 7.0, None], 2: [None] * 40 + [3.0, 5.0], 3: [None]}
    rows_by_key = {
        key: [
            (key, bin_id, rng.choice(values))
            for bin_id in sorted(rng.sample(boundary_bins, 150))
        ]
        for key, values in values_by_key.items()
    }
    return rows_by_key | {4: [(4, 17, 1.0)]}


@pytest.fixture(scope="module")
def table(spark, series):
    rows = [row for series_rows in series.values() for row in series_rows]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(params=["4096", "3"], ids=["in_memory", "spilled"])
def window_buffer(spark, request):
    config_keys = [
        f"spark.sql.windowExec.buffer.{name}.threshold"
        for name in ("in.memory", "spill")
    ]
    for config_key in config_keys:
        spark.conf.set(config_key, request.param)
    yield
    for config_key in config_keys:
        spark.conf.unset(config_key)


def test_neighbours_are_found_across_chunks(table, series, window_buffer):
    def first_non_null(rows):
        return next((value for *_, value in rows if value is not None), None)

    expected = [
        (
            key,
            bin_id,
            first_non_null(rows[:index][::-1]),
            first_non_null(rows[index + 1 :]),
        )
        for rows in series.values()
        for index, (key, bin_id, _) in enumerate(rows)
    ]
    neighbours_df = with_neighbours(
        repartition_by_chunk(table, ["k"]), ["k"], before=["v"], after=["v"]
    )
    assert (
        collect_sorted_tuples(neighbours_df, "k", "bin", "v_before", "v_after")
        == expected
    )


def test_densify_fills_bin_range_of_each_series(table, series):
    expected = [
        (k, b) for k, rows in series.items() for b in range(rows[0][1], rows[-1][1] + 1)
    ]
    assert collect_sorted_tuples(densify(table, ["k"]), "k", "bin") == expected


@pytest.mark.parametrize("keys", [["k"], []])
def test_interpolate_matches_pandas(table, series, keys):
    selected_series = series if keys else {2: series[2]}
    expected = []
    for rows in selected_series.values():
        observed = pd.Series({bin_id: value for _, bin_id, value in rows}, dtype=float)
        expected += (
            observed.reindex(range(rows[0][1], rows[-1][1] + 1)).interpolate().tolist()
        )
    result_df = interpolate(
        table if keys else table.where("k = 2").drop("k"), keys, "v"
    )
    values = result_df.toPandas().sort_values([*keys, "bin"]).v.tolist()
    assert values == pytest.approx(expected, nan_ok=True)


def test_series_aggregates_are_replicated_to_every_non_empty_chunk(table, series):
    expected = {
        (k, len(rows), b // CHUNK_BINS) for rows in series.values() for k, b, _ in rows
    }
    counts_df = aggregate_series(
        repartition_by_chunk(table, ["k"]), ["k"], n="count(*)"
    )
    assert collect_sorted_tuples(counts_df) == sorted(expected)


@pytest.mark.parametrize("lookahead", [0, 24])
def test_hopping_windows_are_inclusive_complete_and_anchored_per_series(
    table, series, lookahead
):
    hopping_window = HoppingWindow(length=28, step=24)
    starts = {
        key: range(rows[0][1], rows[-1][1] - 28 + 1, 24) for key, rows in series.items()
    }
    expected = [
        (key, window_no, bin_id)
        for key, rows in series.items()
        for window_no, start in enumerate(starts[key])
        for _, bin_id, _ in rows
        if start <= bin_id <= start + 28 + lookahead
    ]
    assigned_df = hopping_window.assign(table, spans(table, ["k"]), ["k"], lookahead)
    assert collect_sorted_tuples(assigned_df, "k", "window_no", "bin") == expected
    windows_df = hopping_window.windows(spans(table, ["k"]), ["k"])
    assert collect_sorted_tuples(windows_df, "k", "start_bin") == [
        (k, s) for k in starts for s in starts[k]
    ]


def test_remove_overlaps_covers_each_timestamp_once(spark):
    rng = random.Random(3)
    periods = [
        (1, b, b + rng.randrange(-3, 25)) for b in rng.choices(range(-200, 200), k=40)
    ]
    periods_df = spark.createDataFrame(
        periods * 2, "k int, begin_ms bigint, end_ms bigint"
    )
    disjoint_periods = collect_sorted_tuples(
        remove_overlaps(periods_df, ["k"], 16), "begin_ms", "end_ms"
    )
    covered = [t for begin, end in disjoint_periods for t in range(begin, end)]
    assert covered == sorted(
        {t for _, begin, end in periods for t in range(begin, end)}
    )


def test_with_period_joins_points_to_containing_period(spark):
    periods = [
        (1, -20, -3, "a"),
        (1, -3, 0, None),
        (1, 5, 5, "b"),
        (1, 8, 41, "c"),
        (2, 0, 1, "d"),
    ]
    points = [(key, t) for key in (1, 2, 3) for t in range(-25, 50)] * 2
    expected = [
        (
            key,
            t,
            next((name for k, b, e, name in periods if k == key and b <= t < e), None),
        )
        for key, t in sorted(points)
    ]
    result_df = with_period(
        spark.createDataFrame(points, "k int, t bigint"),
        spark.createDataFrame(
            periods, "k int, begin_ms bigint, end_ms bigint, name string"
        ),
        ["k"],
        "t",
        8,
    )
    assert collect_sorted_tuples(result_df) == expected


def test_range_decomposes_into_bounded_number_of_disjoint_blocks(spark):
    endpoints = [-2500, -1025, -1024, -17, -1, 0, 1, 2, 7, 8, 1023, 1024, 3000]
    ranges_df = spark.createDataFrame(
        list(itertools.product(endpoints, endpoints)), "a bigint, b bigint"
    )
    blocks = with_covering_blocks(ranges_df, "a", "b").collect()
    for first, last in itertools.product(endpoints, endpoints):
        range_blocks = [
            (row.block, 2**row.level)
            for row in blocks
            if (row.a, row.b) == (first, last)
        ]
        covered = [
            block * size + offset
            for block, size in range_blocks
            for offset in range(size)
        ]
        assert sorted(covered) == list(range(first, last + 1))
        assert len(range_blocks) <= 2 * MAX_LEVEL + len(covered) // 2**MAX_LEVEL


def test_salted_join_matches_inner_join_and_salts_join_key(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2900, 0, id) AS k")
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS k", "-id AS v")
    joined_df = salted_join(skewed_df, lookup_df, ["k"], "id")
    assert re.search(r"SortMergeJoin \[k#\w+, salt#", get_executed_plan(joined_df))
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "k")
    )


def test_top_k_breaks_ties_by_name_and_argmin_by_position(spark):
    top_k_sql = top_k_columns_sql({"c": "1", "b": "2", "a": "1", "d": "0"}, 3)
    row = spark.range(1).selectExpr(top_k_sql, argmin_sql(["3D", "1D", "1D"])).first()
    assert list(map(tuple, row[0])) == [("b", 2), ("a", 1), ("c", 1)]
    assert row[1] == 1
