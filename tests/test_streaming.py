"""Test that streaming jobs match batch results across multiple micro-batches, failures and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orbitherm.functions.time import DAY_MS, is_late
from orbitherm.plans.training import load_saved_models
from orbitherm.queries.inputs import create_trained_workspace
from orbitherm.queries.statements import render_statement
from orbitherm.sources.feeds import CONTEXT_FEEDS, TABLE_SCHEMAS, read_feed, table_path
from orbitherm.streaming.commands import DistinctCommandCounts
from orbitherm.streaming.energy import EnergyReceived, PredictedPower
from orbitherm.streaming.errors import PredictionErrors
from orbitherm.streaming.features import LiveTestFeatures
from orbitherm.streaming.ingestion import CsvIngestionJob
from orbitherm.streaming.job import read_stream
from orbitherm.streaming.power import InterpolatedPower, PowerBins
from tests.awkward import build_arrow_table
from tests.support import (
    assert_same_rows,
    at,
    ms,
    run_duckdb_query,
    collect_sorted_tuples,
)

N_PARTS = 3


class LandingZone:
    """A landing directory that receives shuffled input rows, one part file per table at a time."""

    def __init__(self, spark, source_dir: str, folder: Path):
        self.spark = spark
        self.source_dir = source_dir
        self.folder = folder
        self.output = str(folder / "output")
        for table in TABLE_SCHEMAS:
            (folder / f"{table}.parquet").mkdir()

    def stream(self, table: str):
        return read_stream(self.spark, str(self.folder), table)

    def put(self, table: str, part: int, rows) -> None:
        pq.write_table(rows, self.folder / f"{table}.parquet" / f"part-{part}.parquet")

    def deliver(self, part: int) -> None:
        for table in TABLE_SCHEMAS:
            rows = pq.read_table(table_path(self.source_dir, table))
            rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
            part_size = len(rows) // N_PARTS + 1
            self.put(table, part, rows.slice(part * part_size, part_size))


@pytest.fixture
def landing(spark, awkward_dir, tmp_path):
    return LandingZone(spark, awkward_dir, tmp_path)


@pytest.fixture
def check(landing, stop_before_marker):
    """Return a helper that restarts a job for each input part and compares it with the batch query.

    The second part injects one failure per given table. The third compacts before processing.
    """

    def assert_matches_batch(query_name: str, create_job, *failing_tables: str) -> None:
        for part in range(N_PARTS):
            landing.deliver(part)
            for table in failing_tables if part == 1 else ():
                with stop_before_marker(f"output/{table}/"), pytest.raises(
                    StreamingQueryException
                ):
                    create_job().catch_up()
            if part == 2:
                create_job().compact()
            result_df = create_job().catch_up()
        assert_same_rows(
            result_df,
            run_duckdb_query(render_statement(query_name), landing.source_dir),
        )

    return assert_matches_batch


def test_csv_ingestion(landing, check):
    def create_job():
        return CsvIngestionJob(landing.stream("csv_files"), landing.output)

    check("stream_ingest_csv", create_job, "staged")
    expected_quarantine = run_duckdb_query(
        render_statement("csv_quarantine_lines"), landing.source_dir
    )
    assert_same_rows(create_job().tables().quarantine(), expected_quarantine)


def test_power_bins(spark, landing, check):
    def create_job():
        return PowerBins(landing.stream("power_samples"), landing.output)

    check("stream_power_bins", create_job, "bins")
    late_df = read_feed(spark, landing.source_dir, "power").filter(is_late("ut_ms"))
    assert_same_rows(create_job().late_rows(), late_df)


def test_clock_skew_does_not_mark_other_craft_samples_late(landing):
    def make_sample(craft_id: int, event_ms: int, arrival_minute: int) -> tuple:
        return (craft_id, "test", event_ms, 1.0, None, None, None, at(arrival_minute))

    future_ms = ms(0) + 400 * DAY_MS
    parts = [
        [make_sample(1, future_ms, 0)],
        [make_sample(1, future_ms, 1430)],
        [make_sample(2, ms(14), 1454)],
    ]
    job = PowerBins(landing.stream("power_samples"), landing.output)
    for part, rows in enumerate(parts):
        landing.put("power_samples", part, build_arrow_table("power_samples", rows))
        result_df = job.catch_up()
    assert collect_sorted_tuples(result_df, "craft_id", "n_samples") == [(1, 2), (2, 1)]


def test_power_bins_merge_partial_aggregates_across_days(spark, landing):
    job = PowerBins(landing.stream("power_samples"), landing.output)
    columns = ["craft_id", "split", "bin", "part", "n", "total", "peak"]
    updates = [(at(0), 1, 1.0, 1.0), (at(0), 2, 5.0, 4.0), (at(1440), 1, 1.0, 1.0)]
    for batch_id, update in enumerate(updates):
        job.apply(
            spark.createDataFrame([(1, "test", 0, *update)], columns),
            f"batch-{batch_id}",
        )
    assert collect_sorted_tuples(
        job.result(), "n_samples", "mean_power", "max_power"
    ) == [(3, 2.0, 4.0)]


def test_backlog_is_split_into_batches_without_skipping_old_files(spark, landing):
    job = DistinctCommandCounts(
        read_stream(spark, str(landing.folder), "dmop", 1), landing.output
    )
    for parts in ([0, 1], [2]):
        for part in parts:
            landing.put(
                "dmop",
                part,
                build_arrow_table("dmop", [(1, "test", part, "ATTT", at(0))]),
            )
        if parts == [2]:
            os.utime(landing.folder / "dmop.parquet/part-2.parquet", (1e9, 1e9))
        result_df = job.catch_up()
    assert collect_sorted_tuples(result_df, "n_commands") == [(3,)]
    assert len(list(Path(landing.output, "counts").iterdir())) == 3


def test_interpolated_power(landing, check):
    def create_job():
        return InterpolatedPower(landing.stream("power_samples"), landing.output)

    check("stream_power_interpolated", create_job, "totals", "index", "bins")


def test_distinct_command_counts(landing, check):
    def create_job():
        return DistinctCommandCounts(landing.stream("dmop"), landing.output)

    check("stream_distinct_command_counts", create_job, "seen", "counts")


def test_energy_received(spark, landing, check):
    def create_job():
        ltdata_df = read_feed(spark, landing.source_dir, "ltdata")
        return EnergyReceived(landing.stream("saaf"), ltdata_df, landing.output)

    check("stream_energy_received", create_job, "bins")


def test_predicted_power(spark, landing, check):
    models = load_saved_models(
        create_trained_workspace(spark, landing.source_dir, "baselines")
    )

    def create_job():
        ltdata_df = read_feed(spark, landing.source_dir, "ltdata")
        return PredictedPower(landing.stream("saaf"), ltdata_df, models, landing.output)

    check("stream_predict_power", create_job, "predictions")


def test_live_test_features(landing, check):
    def create_job():
        feeds = {name: landing.stream(name) for name in CONTEXT_FEEDS}
        return LiveTestFeatures(feeds, landing.output)

    check("stream_test_features", create_job, "features")


def test_prediction_errors(landing, check):
    def create_job():
        streams = map(landing.stream, ("prior_predictions", "power_samples"))
        return PredictionErrors(*streams, landing.output)

    check("stream_prediction_errors", create_job, "totals", "days")
