"""Test completion markers, restarts and persisted outputs of the four pipeline stages."""

import csv
import json
import logging
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orbitherm import cli
from orbitherm.functions.time import DAY_MS
from orbitherm.notices import read_notices
from orbitherm.plans import (
    application,
    charts,
    ingestion,
    preprocessing,
    testing,
    training,
)
from orbitherm.plans.workspace import Stage, StageNotCompleteError, Workspace
from orbitherm.queries import stages
from orbitherm.queries.inputs import read_csv_delivery
from orbitherm.queries.statements import render_statement
from orbitherm.reports.releases import audit_metadata
from orbitherm.sources.feeds import TARGET, TEST, TRAIN, MissingColumnError
from orbitherm.sources.predictions import parse_predictions, write_predictions
from orbitherm.sources.storage import Folder
from tests.awkward import build_arrow_table, write_tables
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    run_reference_query,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    """Run each stage in order through the CLI and return the completed workspace."""
    path = str(tmp_path_factory.mktemp("finished"))
    for command in (
        ["adopt", "--data-dir", awkward_dir],
        ["preprocess"],
        ["train"],
        ["predict"],
    ):
        cli.main([*command, "--workspace", path])
    return Workspace(spark, path)


@pytest.mark.parametrize(
    "job", [preprocessing.preprocess, training.train, testing.predict]
)
def test_stage_requires_completed_upstream_stage(spark, tmp_path, job):
    with pytest.raises(StageNotCompleteError):
        job(Workspace(spark, str(tmp_path)))
    assert not list(tmp_path.iterdir())


def test_new_attempt_invalidates_downstream_stages_but_preserves_output(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    for stage in Stage:
        workspace.begin(stage).mark_complete()
    attempt = workspace.begin(Stage.PREPROCESSING)
    assert list(map(workspace.is_complete, Stage)) == [True, False, False, False]
    assert workspace.output(Stage.PREPROCESSING).number == 1
    attempt.mark_complete()
    assert list(map(workspace.is_complete, Stage)) == [True, True, False, False]


def test_preprocessing_fails_on_missing_column(spark, tmp_path):
    write_tables(tmp_path)
    pq.write_table(
        build_arrow_table("saaf", []).drop_columns("sx"), tmp_path / "saaf.parquet"
    )
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    ingestion.adopt(workspace, str(tmp_path))
    with pytest.raises(MissingColumnError, match="saaf lacks the required columns sx"):
        preprocessing.preprocess(workspace)
    assert not workspace.is_complete(Stage.PREPROCESSING)


def test_preprocessing_is_complete_once_both_splits_are_written(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    ingestion.adopt(workspace, awkward_dir)
    for split in (TEST, TEST):
        preprocessing.preprocess(workspace, [split])
        assert not workspace.is_complete(Stage.PREPROCESSING)
    preprocessing.preprocess(workspace, [TRAIN])
    assert workspace.is_complete(Stage.PREPROCESSING)
    for split in (TRAIN, TEST):
        expected = run_duckdb_query(
            render_statement(f"preprocess_{split}_features"), awkward_dir
        )
        assert_same_rows(preprocessing.read_latest_features(workspace, split), expected)


def test_training_fails_on_missing_target_column(spark, finished, tmp_path):
    features_df = preprocessing.read_latest_features(finished, TRAIN).drop(TARGET)
    with pytest.raises(MissingColumnError, match=TARGET):
        training.train_and_save(features_df, "baselines", Folder(spark, str(tmp_path)))


def test_resuming_after_interruption_in_every_stage_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, stop_before_marker
):
    workspace = Workspace(spark, str(tmp_path))
    delivery = read_csv_delivery(spark, awkward_dir)
    for stage in Stage:
        with stop_before_marker(f"/{stage.name.lower()}/"), pytest.raises(
            InterruptedError
        ):
            application.run(workspace, delivery, "baselines", resume=True)
        assert [s for s in Stage if workspace.is_complete(s)] == list(Stage)[
            : stage.value
        ]

    assert application.run(workspace, delivery, "baselines", resume=True) == [
        Stage.TESTING
    ]
    assert application.run(workspace, delivery, "baselines", resume=True) == []
    predictions_df = parse_predictions(testing.read_prediction_lines(workspace))
    assert_same_rows(
        predictions_df.withColumnRenamed("predicted_at", "bin_start"),
        run_duckdb_query(render_statement("resume_stages_after_stop"), awkward_dir),
    )
    rerun_stages = application.run(workspace, delivery, "ensembles", resume=True)
    assert rerun_stages == [Stage.TRAINING, Stage.TESTING]


def test_run_all_stages_reports_every_craft(spark, awkward_dir):
    summaries = {
        row.craft_id: row for row in stages.run_all_stages(spark, awkward_dir).collect()
    }
    loaded_counts = (
        run_reference_query("ingest_csv_catalog", awkward_dir)
        .groupby("craft_id")
        .rows_loaded.sum()
    )
    assert {craft_id: row.rows_loaded for craft_id, row in summaries.items()} == {
        **loaded_counts,
        11: 0,
    }
    assert [craft_id for craft_id, row in summaries.items() if row.has_target] == [2]
    assert summaries[1].train_bins > 29 and summaries[1].test_bins > 0
    assert (
        summaries[1].n_windows == summaries[1].n_runs == summaries[1].n_predictions == 0
    )
    assert 1 <= summaries[2].n_runs <= summaries[2].n_windows
    expected_test_bins = len(
        run_reference_query("resume_stages_after_stop", awkward_dir)
    )
    assert summaries[2].n_predictions == summaries[2].test_bins == expected_test_bins
    assert tuple(summaries[10]) == (10, False, 0, 0, 0, 0, 0, 0)


def test_output_files_sorted_by_name_are_in_time_order(spark, tmp_path):
    times = [0, 4000 * DAY_MS, 2**62]
    power_rows = [
        (craft_id, TRAIN, t, 1.0 * t, None, None, None, at(0))
        for craft_id in (2, 1)
        for t in times
    ]
    workspace = Workspace(spark, f"{tmp_path}/out")
    ingestion.adopt(workspace, write_tables(tmp_path, power_samples=power_rows))
    version = preprocessing.preprocess(workspace)
    files = sorted(Path(version.path).glob("features/split=train/*.parquet"))
    keys = pa.concat_tables(
        pq.ParquetFile(file).read(["craft_id", "bin_start"]) for file in files
    )
    assert len(files) > 2 and len(keys) == 2 * (4000 * 96 + 1)
    assert keys.equals(
        keys.sort_by([("craft_id", "ascending"), ("bin_start", "ascending")])
    )
    (skipped_df,) = read_notices(version).values()
    assert collect_sorted_tuples(skipped_df) == [
        ("power", craft_id, TRAIN, 2**62) for craft_id in (1, 2)
    ]

    features_df = preprocessing.read_latest_features(workspace, TRAIN).filter(
        "day(bin_start) = 1"
    )
    write_predictions(
        features_df.withColumnRenamed(TARGET, "predicted_value"), f"{tmp_path}/csv"
    )
    files = sorted(tmp_path.glob("csv/craft_id=1/*.csv"))
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert len(files) > 2 and lines == sorted(lines)


def test_preprocessing_stays_incomplete_when_splits_use_different_settings(
    spark, tmp_path
):
    workspace = Workspace(spark, f"{tmp_path}/out")
    ingestion.adopt(workspace, write_tables(tmp_path))
    preprocessing.preprocess(workspace, [TRAIN])
    preprocessing.preprocess(workspace, [TEST], carry_commands=False)
    assert not workspace.is_complete(Stage.PREPROCESSING)


def test_models_are_stored_only_for_windows_that_can_start_a_run(finished):
    saved_models = training.load_saved_models(finished)
    assert (
        saved_models.models().count()
        <= saved_models.windows().filter("model IS NOT NULL").count()
    )
    assert (
        saved_models.windows().filter("model IS NULL").count()
        > saved_models.windows().count() / 4
    )


def test_load_returns_models_by_file_path_and_fails_on_unknown_path(finished):
    saved_models = training.load_saved_models(finished)
    paths_df = saved_models.entries().select("file_path")
    assert collect_sorted_tuples(saved_models.load(paths_df)) == collect_sorted_tuples(
        saved_models.models(), "file_path", "model"
    )
    with pytest.raises(Exception, match="No saved model has the file_path craft_"):
        saved_models.load(
            paths_df.selectExpr("file_path || '.old' AS file_path")
        ).collect()


def test_metadata_is_one_json_array_of_runs_per_craft(finished):
    saved_models = training.load_saved_models(finished)
    (file,) = Path(finished.output(Stage.TRAINING).path).glob(
        "metadata/craft_id=1/part-*"
    )
    expected = [
        {
            "model_name": run.model_name,
            "file_path": f"craft_1/model_{run.model_name}_run_{run.run_no}",
            "start_time": str(run.start_time),
            "end_time": str(run.end_time),
            "rmse": run.rmse,
        }
        for run in saved_models.models()
        .filter("craft_id = 1")
        .orderBy("run_no")
        .collect()
    ]
    assert len(expected) > 1
    assert json.loads(file.read_text()) == expected
    audit_df = audit_metadata(saved_models.metadata())
    assert set(
        collect_sorted_tuples(audit_df, "readable", "n_incomplete", "n_same_model")
    ) == {(True, 0, 0)}


def test_predictions_are_written_as_csv_in_time_order(finished):
    output_dir = Path(finished.output(Stage.TESTING).path)
    (file,) = output_dir.glob("predictions/craft_id=2/part-*")
    header, *rows = csv.reader(file.read_text().splitlines())
    routed_df = finished.spark.read.parquet(str(output_dir / "routed")).filter(
        "craft_id = 2"
    )
    assert header == ["timestamp", "predicted_value"]
    assert [
        (timestamp, float(value)) for timestamp, value in rows
    ] == collect_sorted_tuples(routed_df, "string(bin_start)", "predicted_value")


def test_craft_without_a_model_are_reported(spark, tmp_path, caplog):
    saaf = [(5, "test", 0, 1.0, 2.0, 3.0, 4.0, at(0))]
    with caplog.at_level(logging.WARNING, "orbitherm"):
        assert (
            stages.predict_test_power(spark, write_tables(tmp_path, saaf=saaf)).count()
            == 0
        )
    summary, path = caplog.messages[-1].split("; all are in ")
    assert summary == 'Craft without a model: 1, such as {"craft_id":5}'
    assert collect_sorted_tuples(spark.read.parquet(path)) == [(5,)]


def test_build_chart_tables_applies_filters(finished):
    filters = charts.Filters(
        "sz", (date(2012, 2, 29),) * 2, (date(2016, 2, 28), date(2016, 2, 29))
    )
    tables = charts.build_chart_tables(finished, filters)
    features_df = preprocessing.read_latest_features(finished, TRAIN).filter(
        "bin_start = '2012-02-29'"
    )
    expected_energies = collect_sorted_tuples(
        features_df, "craft_id", "bin_start", "energy_received_sz"
    )
    assert collect_sorted_tuples(tables["energy_series"]) == expected_energies
    assert collect_sorted_tuples(
        tables["top_command_series"], "craft_id", "place", "command", "n"
    ) == collect_sorted_tuples(tables["top_commands"].filter("craft_id = 2"))
    assert collect_sorted_tuples(
        tables["top_commands"].filter("craft_id != 2"), "max(total)"
    ) == [(0,)]
    assert collect_sorted_tuples(tables["prediction_curve"], "max(calendar_time)") == [
        (at(0, "2000-02-29"),)
    ]


def test_build_chart_tables_rejects_unknown_angle(finished):
    with pytest.raises(ValueError, match="'SX'"):
        charts.build_chart_tables(finished, charts.Filters(angle="SX"))


def test_cli_writes_charts_and_query_results(finished, awkward_dir, tmp_path):
    cli.main(["dashboard", "--workspace", finished.path, "--output", str(tmp_path)])
    cli.main(
        [
            "query",
            "power_gaps",
            "--data-dir",
            awkward_dir,
            "--output",
            f"{tmp_path}/gaps",
        ]
    )
    row_counts = {
        folder.name: pq.read_table(folder).num_rows for folder in tmp_path.iterdir()
    }
    assert len(row_counts) == 8 and all(row_counts.values())


def test_cli_ingests_files_from_folder(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/power.csv").write_text("ut_ms,NPWD2372\n5,0.5\n")
    catalogue_csv = "file_path,file_id,craft_id,feed,split\npower.csv,1,7,power,train"
    (tmp_path / "list.csv").write_text(catalogue_csv)
    paths_by_option = {
        "--workspace": "workspace",
        "--catalogue": "list.csv",
        "--files": "files",
    }
    options = [
        f"{option}={tmp_path / name}" for option, name in paths_by_option.items()
    ]
    cli.main(["ingest", *options])
    power_df = ingestion.read_staged_feeds(
        Workspace(spark, str(tmp_path / "workspace"))
    )["power"]
    assert collect_sorted_tuples(power_df, "craft_id", "ut_ms", TARGET) == [(7, 5, 0.5)]
