"""Incremental loads match a full recompute, however telemetry is split into deliveries."""

import random
from collections.abc import Iterable
from functools import partial
from itertools import product

import pytest

from orbitherm.features.history import filter_to_revised_ranges
from orbitherm.features.store import FeatureStore
from orbitherm.features.table import feature_totals, forward_fill, merge
from orbitherm.functions.time import BIN_MS, HOUR_MS, timestamp_to_bin
from orbitherm.models import baselines
from orbitherm.models.retraining import BestModelStore
from orbitherm.models.windows import START_TIME, explode_windows
from orbitherm.operators.chunks import chunk_id_sql, with_time_chunk
from orbitherm.plans.corrections import PowerTable
from orbitherm.queries.statements import render_statement
from orbitherm.sources.feeds import FEEDS, TARGET, read_feed
from orbitherm.sources.literal import create_literal_df
from tests.awkward import (
    CHUNK_DURATION_MS,
    NAN,
    build_arrow_table,
    generate_burst_rows,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    at,
    get_executed_plan,
    run_duckdb_query,
    collect_sorted_tuples,
)


def create_feed_dfs(spark, rows_by_feed: dict[str, list[tuple]]) -> dict:
    return {
        name: spark.createDataFrame(
            build_arrow_table(feed.table, rows_by_feed.get(name, []))
        )
        for name, feed in FEEDS.items()
    }


def generate_sparse_delivery(
    rng: random.Random, chunks: range
) -> dict[str, list[tuple]]:
    """Generate a few rows per craft near random chunk boundaries, so feeds pause, end and resume."""
    rows_by_feed = {name: [] for name in FEEDS}
    for craft_id in range(16):
        for name in FEEDS:
            for chunk in rng.sample(chunks, rng.choice([0, 0, 1, 2])):
                start_ms = chunk * CHUNK_DURATION_MS - rng.choice([1, 5, 9]) * HOUR_MS
                rows_by_feed[name] += rng.sample(
                    generate_burst_rows(rng, name, craft_id, "train", start_ms), 2
                )
    return rows_by_feed


def test_feature_store_matches_full_recompute_after_each_delivery(spark, tmp_path):
    rng = random.Random(5)
    store = FeatureStore(spark, str(tmp_path / "store"))
    cumulative_rows = {feed.table: [] for feed in FEEDS.values()}
    for delivery_no, chunks in enumerate(
        [range(1, 7), range(6, 9), range(8, 10), range(0, 10)]
    ):
        delivery = generate_sparse_delivery(rng, chunks)
        store.add(f"delivery-{delivery_no}", create_feed_dfs(spark, delivery))
        for name, rows in delivery.items():
            cumulative_rows[FEEDS[name].table] += rows
        expected = run_duckdb_query(
            render_statement("filled_features"),
            write_tables(tmp_path, **cumulative_rows),
        )
        assert_same_rows(store.read(), expected)

    store.add("delivery-3", create_feed_dfs(spark, delivery))
    assert store.add("nothing", create_feed_dfs(spark, {})).count() == 0
    assert_same_rows(store.read(), expected)


def test_late_rows_in_long_series_are_recomputed_in_separate_ranges(spark, tmp_path):
    rng = random.Random(9)
    store = FeatureStore(spark, str(tmp_path / "store"))
    initial_rows, late_rows = ({name: [] for name in FEEDS} for _ in range(2))
    for craft_id, name, chunk in product(range(5), FEEDS, range(14)):
        rows = generate_burst_rows(
            rng, name, craft_id, "train", chunk * CHUNK_DURATION_MS - HOUR_MS
        )
        n_late = rng.choice([1, len(rows)]) if rng.random() < 0.04 else 0
        if n_late or rng.random() < 0.8:
            initial_rows[name] += rows[: len(rows) - n_late]
            late_rows[name] += rows[len(rows) - n_late :]
    store.add("past", create_feed_dfs(spark, initial_rows))
    store.add("late", create_feed_dfs(spark, late_rows))
    tables = {FEEDS[name].table: initial_rows[name] + late_rows[name] for name in FEEDS}
    expected = run_duckdb_query(
        render_statement("filled_features"), write_tables(tmp_path, **tables)
    )
    assert_same_rows(store.read(), expected)
    ranges_df = store.history.add(
        "late", feature_totals(create_feed_dfs(spark, late_rows))
    ).stretches()
    assert ranges_df.count() > ranges_df.select("craft_id").distinct().count()


def test_late_row_update_reads_only_surrounding_chunks(spark, tmp_path):
    def make_row(craft_id: int, chunk: int, value: float) -> tuple:
        return (
            craft_id,
            "train",
            chunk * CHUNK_DURATION_MS + BIN_MS,
            value,
            value,
            value,
            value,
            at(0),
        )

    complete_rows = [make_row(1, chunk, 1.0) for chunk in range(190)]
    rows_with_gap = [
        make_row(2, chunk, NAN if 10 <= chunk < 40 else 1.0) for chunk in range(50)
    ]
    history = FeatureStore(spark, str(tmp_path)).history
    initial_rows = {
        "power": [*complete_rows, *rows_with_gap, make_row(3, 0, 1.0)],
        "saaf": complete_rows,
        "ltdata": complete_rows,
    }
    history.add("past", feature_totals(create_feed_dfs(spark, initial_rows)))
    new_rows = {
        "power": [make_row(1, 2, 2.0), make_row(1, 190, 2.0), make_row(2, 20, 2.0)],
        "saaf": [make_row(1, 90, 2.0)],
    }
    update = history.add("news", feature_totals(create_feed_dfs(spark, new_rows)))
    ranges_df = update.stretches()
    actual = collect_sorted_tuples(ranges_df, "craft_id", "first_chunk", "last_chunk")
    assert actual == [(1, 1, 3), (1, 89, 91), (1, 189, 190), (2, 9, 40)]
    power_totals_df = update.totals_for(ranges_df)["power"].filter("craft_id = 1")
    chunks = [
        chunk
        for (chunk,) in collect_sorted_tuples(power_totals_df, chunk_id_sql("bin"))
    ]
    assert chunks == [*range(5), *range(88, 93), 188, 189, 190]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 2, 1)])
def test_correction_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, order
):
    samples_df = read_feed(spark, awkward_dir, "power")
    table = PowerTable(spark, str(tmp_path))
    for delivery_no, bucket in enumerate(order):
        table.merge(
            f"delivery-{delivery_no}", samples_df.filter(f"pmod(hash(*), 3) = {bucket}")
        )
    assert table.merge("everything-again", samples_df).count() == 0
    expected = run_duckdb_query(
        render_statement("upsert_power_corrections"), awkward_dir
    )
    assert_same_rows(table.read(), expected)


def test_only_changed_windows_are_refitted(spark, tmp_path):
    def create_features_df(bins: Iterable[int], changed_bin: int | None = None):
        rows = [
            (1, at(15 * b), float(b % 7), float(b % 5 + (b == changed_bin)))
            for b in bins
        ]
        values_ddl = f"{baselines.PREDICTOR} double, {TARGET} double"
        return create_literal_df(
            spark, rows, f"craft_id bigint, bin_start timestamp_ntz, {values_ddl}"
        )

    store = BestModelStore(spark, str(tmp_path))
    previous_df = create_features_df([])
    steps = [
        (create_features_df(range(101)), [0, 1, 2, 3]),
        (create_features_df(range(101)), []),
        (create_features_df(range(125), changed_bin=50), [1, 2, 4]),
        (create_features_df([*range(125), 160], changed_bin=50), [5]),
        (
            create_features_df([*range(-1, 125), 160], changed_bin=50),
            [0, 1, 2, 3, 4, 5],
        ),
    ]
    for step_no, (features_df, expected_windows) in enumerate(steps):
        filter_to_chunks = partial(
            with_time_chunk(features_df).join, on=["craft_id", "chunk"], how="semi"
        )
        refitted_df = store.update(
            f"step-{step_no}", features_df.exceptAll(previous_df), filter_to_chunks
        )
        assert collect_sorted_tuples(refitted_df, "window_no") == [
            (window_no,) for window_no in expected_windows
        ]
        full_refit_df = baselines.winners(explode_windows(features_df))
        assert collect_sorted_tuples(
            store.read(), "start_time", "model_name", "rmse"
        ) == collect_sorted_tuples(full_refit_df, START_TIME, "model_name", "rmse")
        previous_df = features_df


def test_range_totals_are_scanned_once_directly_from_storage(spark, tmp_path):
    rng = random.Random(5)
    history = FeatureStore(spark, str(tmp_path)).history
    for label in ("past", "late"):
        feeds = create_feed_dfs(spark, generate_sparse_delivery(rng, range(1, 4)))
        update = history.add(label, feature_totals(feeds))
    totals = update.totals_for(update.stretches())
    assert any(f"{tmp_path}/totals" in file for file in totals["saaf"].inputFiles())
    plan = get_executed_plan(
        filter_to_revised_ranges(
            forward_fill(merge(totals)), timestamp_to_bin("bin_start")
        )
    )
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "sa_sum" in line
    ]
    assert len(scans) == 2, "one for each stored version"


def test_only_later_orbit_row_can_invalidate_full_bin(spark, tmp_path):
    history = FeatureStore(spark, str(tmp_path)).history
    deliveries = {
        "past": [(1, 1e8), (BIN_MS + 1, 1e8)],
        "late": [(2, None), (3 * BIN_MS, 1e8)],
    }
    for label, samples in deliveries.items():
        rows = [(1, "train", ut_ms, *[value] * 4, at(0)) for ut_ms, value in samples]
        history.add(
            label,
            feature_totals(create_feed_dfs(spark, {"saaf": rows, "ltdata": rows})),
        )
    entries = collect_sorted_tuples(
        history.index.read(), "feed", "has_full_bin", "full_bins"
    )
    assert entries == [("ltdata", True, 0b1100), ("saaf", True, 0b1011)]
