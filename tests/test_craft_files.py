"""Outputs with a folder for each craft."""

import pytest

from orbitherm.sources.craft_files import write_by_craft
from orbitherm.sources.metadata import read_metadata, write_metadata
from orbitherm.sources.predictions import read_predictions, write_predictions
from orbitherm.sources.storage import Folder
from orbitherm.sources.text_files import TextFiles
from tests.support import at, collect_sorted_tuples

PREDICTIONS_SCHEMA = "craft_id bigint, bin_start timestamp_ntz, predicted_value double"


def read_part_files_by_craft(folder) -> dict[str, list[str]]:
    return {
        craft.name: [file.read_text() for file in sorted(craft.glob("part-*"))]
        for craft in folder.glob("craft_id=*")
    }


def test_tasks_write_the_same_prediction_files_as_spark_s_writer(
    spark, tmp_path, monkeypatch
):
    values = enumerate([0.5, None, 1e-9, float("nan"), 3e12])
    rows = [
        (craft, at(-15 * n), value) for n, value in values for craft in (-1, 7, None)
    ]
    predictions = spark.createDataFrame(rows, PREDICTIONS_SCHEMA)
    write_predictions(predictions, f"file://{tmp_path}/by tasks")
    monkeypatch.setattr(Folder, "uri", lambda folder: f"hdfs://{folder.path}")
    write_predictions(predictions, f"{tmp_path}/by spark")
    assert read_part_files_by_craft(tmp_path / "by tasks") == read_part_files_by_craft(
        tmp_path / "by spark"
    )
    assert (
        len(list((tmp_path / "by tasks").glob("*/*"))) == 3 * 2
    ), "one file per craft and year"


def test_an_existing_folder_is_not_written_into(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_by_craft(
            spark.createDataFrame([], PREDICTIONS_SCHEMA), str(tmp_path), "csv"
        )


@pytest.mark.parametrize("read", [read_metadata, read_predictions])
def test_folders_are_listed_with_a_task_per_core(spark, tmp_path, read):
    session = spark.newSession()
    context = spark.sparkContext
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 2)
    n_craft = 5 * context.defaultParallelism
    for craft in range(n_craft):
        (tmp_path / f"craft_id={craft}").mkdir()
        (tmp_path / f"craft_id={craft}" / "part-0").write_text("\n")
    context.setLocalProperty("spark.jobGroup.id", read.__name__)
    try:
        assert len(read(session, str(tmp_path)).inputFiles()) == n_craft
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    (job,) = tracker.getJobIdsForGroup(read.__name__)
    (stage,) = tracker.getJobInfo(job).stageIds
    assert tracker.getStageInfo(stage).numTasks == context.defaultParallelism


def test_delivered_files_are_listed_with_a_task_per_core(spark, tmp_path):
    def read_delivery(session, path):
        names = [str(file.relative_to(path)) for file in tmp_path.glob("*/*")]
        return TextFiles(Folder(session, path), names).splits()

    test_folders_are_listed_with_a_task_per_core(spark, tmp_path, read_delivery)


def test_tasks_write_the_same_metadata_files_as_spark_s_writer(
    spark, tmp_path, monkeypatch
):
    rows = [
        (craft, n, "ols", f"é/{n}", at(n), at(9), n / 3)
        for n in (2, 3, 1)
        for craft in (4, 5)
    ]
    runs = spark.createDataFrame(
        rows,
        "craft_id bigint, run_no int, model_name string, file_path string,"
        " start_time timestamp_ntz, end_time timestamp_ntz, rmse double",
    )
    write_metadata(runs, f"{tmp_path}/by tasks")
    monkeypatch.setattr(Folder, "uri", lambda folder: f"hdfs://{folder.path}")
    write_metadata(runs, f"{tmp_path}/by spark")
    assert read_part_files_by_craft(tmp_path / "by tasks") == read_part_files_by_craft(
        tmp_path / "by spark"
    )
    assert len(list((tmp_path / "by tasks").glob("*/*"))) == 2


@pytest.mark.parametrize("read", [read_metadata, read_predictions])
def test_tiny_files_are_read_with_a_task_per_core(spark, tmp_path, read):
    n_cores = spark.sparkContext.defaultParallelism
    for craft in range(70 * n_cores):
        (tmp_path / f"craft_id={craft}").mkdir()
        (tmp_path / f"craft_id={craft}" / "part-0").write_text(
            "timestamp,predicted_value\nx,1\n"
        )
    rows = read(spark, str(tmp_path))
    assert rows.rdd.getNumPartitions() == n_cores
    assert collect_sorted_tuples(rows, "craft_id") == [
        (craft,) for craft in range(70 * n_cores)
    ]
