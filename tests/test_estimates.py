"""Check approximate queries against their error bounds and pruned searches against brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from orbitherm.functions.time import BIN_MS
from orbitherm.queries import features, telemetry
from orbitherm.reports import commands
from orbitherm.reports.power import QUANTILES
from orbitherm.sources.feeds import POWER_LINES
from tests.awkward import build_arrow_table
from tests.support import (
    at,
    get_dataset_path,
    run_duckdb_query,
    run_reference_query,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module", params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir):
    """Return a dataset directory. The larger dataset's cardinality exceeds the sketch capacity."""
    return (
        awkward_dir if request.param == "awkward" else get_dataset_path(request.param)
    )


def assert_is_quantile(
    estimate: float, values: np.ndarray, quantile: float, rank_error: float
) -> None:
    is_equal = np.isclose(values, estimate, rtol=1e-9, atol=0)
    n_below = np.sum((values < estimate) & ~is_equal)
    assert is_equal.any()
    assert n_below <= (quantile + rank_error) * len(values) + 1
    assert n_below + is_equal.sum() >= (quantile - rank_error) * len(values) - 1


def test_approx_power_quantiles_are_within_error_bounds(spark, data_dir):
    samples_pdf = run_duckdb_query("FROM power_samples", data_dir).to_pandas()
    samples_pdf = samples_pdf.melt(["craft_id", "split"], POWER_LINES, "line")
    groups = (
        samples_pdf[np.isfinite(samples_pdf.value)]
        .groupby(["craft_id", "split", "line"])
        .value
    )
    rows = telemetry.approx_power_quantiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group(row[:3]).to_numpy()
        assert row.n_samples == len(values)
        assert list(row[4:]) == sorted(row[4:])
        for name, quantile in QUANTILES.items():
            assert_is_quantile(row[name], values, quantile, 0.005)


def test_approx_feature_split_points_are_within_error_bounds(spark, either_dir):
    groups = (
        run_reference_query("feature_values", either_dir)
        .query("split == 'train'")
        .groupby("feature")
        .value
    )
    split_points_pdf = features.approx_feature_split_points(
        spark, either_dir
    ).toPandas()
    assert len(split_points_pdf) == 88 * 15
    for name, group_pdf in split_points_pdf.sort_values("cut_no").groupby("feature"):
        values = groups.get_group(name).to_numpy()
        assert group_pdf.cut_value.is_monotonic_increasing and set(
            group_pdf.n_rows
        ) == {len(values)}
        for cut_no, cut_value in enumerate(group_pdf.cut_value, 1):
            assert_is_quantile(cut_value, values, cut_no / 16, 0.01)


def test_approx_distinct_commands_are_within_error_bounds(spark, data_dir):
    exact_counts = run_duckdb_query(
        """SELECT substr(subsystem, 1, 4), month_text, count(*), count(DISTINCT subsystem)
           FROM (SELECT *, unnest([strftime(epoch_ms(ut_ms), '%Y-%m'), 'all']) AS month_text
                 FROM dmop)
           WHERE ut_ms IS NOT NULL AND subsystem IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    approx_counts = collect_sorted_tuples(
        telemetry.approx_distinct_commands(spark, data_dir)
    )
    for approx_row, exact_row in zip(
        approx_counts, zip(*exact_counts.to_pydict().values()), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert abs(approx_row[3] - exact_row[3]) <= max(3, 0.05 * exact_row[3])


def test_approx_frequent_commands_are_within_error_bounds(spark, data_dir):
    dmop_pdf = run_duckdb_query(
        "FROM dmop WHERE subsystem IS NOT NULL", data_dir
    ).to_pandas()
    estimates_pdf = telemetry.approx_frequent_commands(spark, data_dir).toPandas()
    for split, group_pdf in dmop_pdf.groupby("split"):
        counts = group_pdf.subsystem.value_counts()
        actual_pdf = estimates_pdf[estimates_pdf.split == split]
        frequencies = counts / len(group_pdf)
        assert set(actual_pdf.n_total) == {len(group_pdf)}
        assert set(frequencies.index[frequencies >= 0.005]) <= set(actual_pdf.subsystem)
        assert frequencies[actual_pdf.subsystem].min() >= 0.004
        assert abs(
            actual_pdf.n_estimated - counts[actual_pdf.subsystem].to_numpy()
        ).max() <= 0.001 * len(group_pdf)


def test_top_pairs_match_brute_force_with_dense_bins_and_ties(spark):
    rng, rows, expected = random.Random(4), [], []
    for craft_id in range(60):
        names = [
            f"G{group_id:03}"
            for group_id in rng.sample(range(999), rng.choice([3, 12, 300]))
        ]
        bin_sizes = [
            rng.randint(1, min(len(names), 40)) for _ in range(rng.choice([1, 3, 25]))
        ]
        bins = [sorted(rng.sample(names, size)) for size in bin_sizes]
        rows += [
            (craft_id, "train", 700 * bin_index * BIN_MS, name, at(0))
            for bin_index, groups in enumerate(bins)
            for name in groups
        ]
        pair_counts = Counter(
            pair for groups in bins for pair in itertools.combinations(groups, 2)
        )
        top_pairs = sorted(pair_counts.items(), key=lambda item: (-item[1], item[0]))[
            :5
        ]
        expected += [
            (craft_id, rank, *pair, n) for rank, (pair, n) in enumerate(top_pairs, 1)
        ]
    dmop_df = spark.createDataFrame(build_arrow_table("dmop", rows * 2))
    assert collect_sorted_tuples(commands.find_top_pairs(dmop_df)) == expected


def test_top_pairs_avoid_pair_explosion_when_many_groups_share_bins(spark):
    dmop_df = spark.range(300_000).selectExpr(
        "1L AS craft_id",
        f"id % 3 * {BIN_MS} AS ut_ms",
        "lpad(conv(id div 3, 10, 36), 4, '0') AS subsystem",
    )
    assert collect_sorted_tuples(commands.find_top_pairs(dmop_df)) == [
        (1, n, "0000", f"000{n}", 3) for n in range(1, 6)
    ]
