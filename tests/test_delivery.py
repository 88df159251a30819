import logging

import pytest

from orbitherm.notices import read_notices
from orbitherm.plans.ingestion import ingest
from orbitherm.plans.workspace import Stage, Workspace
from orbitherm.sources import delivery_folder
from orbitherm.sources.delivery import Delivery
from orbitherm.sources.delivery_folder import (
    DeliveryFolder,
    MisplacedFileError,
    build_catalogue,
)
from orbitherm.sources.feeds import FEEDS, SERIES, read_table
from orbitherm.sources.literal import create_literal_df
from orbitherm.sources.storage import Folder
from orbitherm.sources.text_files import TextFiles
from tests.awkward import build_arrow_table
from tests.support import at, get_executed_plan, collect_sorted_tuples


def create_delivery(spark, *files: tuple[str, str | None], renames=None) -> Delivery:
    rows = [
        (i, 1, feed, "train", f"{i}.csv", body, at(0))
        for i, (feed, body) in enumerate(files)
    ]
    return Delivery.from_bodies(
        spark.createDataFrame(build_arrow_table("csv_files", rows)), renames
    )


@pytest.fixture
def tiny_file_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("tiny_file_splits")
def test_delivery_from_disk_matches_delivery_from_table(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(delivery_folder, "PART_FILES", 25)
    monkeypatch.setattr(delivery_folder, "PART_BYTES", 50_000)
    catalogue_df = read_table(spark, awkward_dir, "csv_files").filter("feed != 'notes'")
    input_dir = tmp_path / "drop [é] {1}*"
    for file in catalogue_df.filter("body IS NOT NULL").collect():
        (input_dir / file.file_path).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / file.file_path).write_bytes(file.body.encode())
    (input_dir / "unlisted.csv").write_text("a\n1\n")

    files, lines = [], []
    for batch in DeliveryFolder(str(input_dir), catalogue_df).parts():
        files += collect_sorted_tuples(batch.files)
        lines += collect_sorted_tuples(batch.lines)
        assert not any(
            name.endswith("unlisted.csv") for name in batch.lines.inputFiles()
        )
        assert "hashpartitioning" not in get_executed_plan(batch.lines)
    expected = Delivery.from_bodies(catalogue_df)
    assert sorted(files) == collect_sorted_tuples(expected.files)
    assert sorted(lines) == collect_sorted_tuples(expected.lines)


def test_line_count_avoids_sort_aggregate(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a\n1\n")
    plan = get_executed_plan(
        TextFiles(Folder(spark, str(tmp_path)), ["a.csv"]).splits()
    )
    assert "SortAggregate" not in plan


def test_ingest_reports_status_of_every_catalogued_file(spark, tmp_path):
    file_contents = {
        "a": "utb_ms,type,x\n5,SLEW,1\n,,\nbad,,",
        "b": "",
        "c": "\r\n\n",
        "d": "ut_ms\n1",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    entries = [("ftl", "test", name) for name in "abcz"] + [
        (None, "test", "d"),
        ("dmop", None, "z"),
    ]
    schema = (
        "file_id bigint, craft_id bigint, feed string, split string, file_path string"
    )
    catalogue_df = create_literal_df(
        spark, [(n, 1, *entry) for n, entry in enumerate(entries)], schema
    )
    workspace = Workspace(spark, f"{tmp_path}/out")
    statuses = ["empty", "empty", "absent", "unplaced", "unplaced"]
    skipped_files = [
        (n, status, 0, 0, 0, 0, None, None) for n, status in enumerate(statuses, 1)
    ]
    staged = ingest(workspace, DeliveryFolder(str(tmp_path), catalogue_df))
    assert collect_sorted_tuples(staged.file_accounts()) == [
        (0, "loaded", 2, 1, 6, 1, 5, 5),
        *skipped_files,
    ]
    staged = ingest(
        workspace,
        DeliveryFolder(str(tmp_path), catalogue_df.filter("file_id IN (1, 3)")),
    )
    assert collect_sorted_tuples(staged.file_accounts()) == [
        skipped_files[0],
        skipped_files[2],
    ]


def test_catalogue_is_inferred_from_file_paths(spark, tmp_path):
    expected_by_path = {
        "craft_7/testing/2015--SAAF.csv": (7, "saaf", "test"),
        "training/notes.csv": (1, None, "train"),
        "training/power--2010.csv": (1, "power", "train"),
        "training/saaf.txt": (1, None, "train"),
    }
    for path in expected_by_path:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("ut_ms\n1\n")
    actual = collect_sorted_tuples(
        build_catalogue(spark, str(tmp_path)), "file_path", "craft_id", "feed", "split"
    )
    assert actual == [(path, *entry) for path, entry in expected_by_path.items()]

    (tmp_path / "b--saaf.csv").write_text("ut_ms\n1\n")
    with pytest.raises(MisplacedFileError, match="b--saaf.csv"):
        build_catalogue(spark, str(tmp_path))


def test_staged_tables_match_columns_by_name_and_keep_extras(spark, tmp_path):
    delivery = create_delivery(
        spark,
        ("dmop", "ut_ms,subsystem\n1,A\nx,B"),
        ("dmop", "station,subsystem,ut_ms\nNNO,C,3"),
    )
    staged = ingest(Workspace(spark, str(tmp_path)), delivery)
    feed_dfs = staged.feeds()
    assert collect_sorted_tuples(feed_dfs["dmop"], "ut_ms", "subsystem", "extras") == [
        (1, "A", {}),
        (3, "C", {"station": "NNO"}),
    ]
    assert collect_sorted_tuples(staged.quarantine()) == [
        (0, 3, "bad_value", "ut_ms", "x,B")
    ]
    for name, feed in FEEDS.items():
        assert feed_dfs[name].dtypes[len(SERIES) : -2] == list(feed.columns.items())


def test_missing_files_and_tables_are_reported(spark, tmp_path, caplog):
    delivery = create_delivery(
        spark, ("dmop", "ut_ms,subsystem\n1,"), ("dmop", None), ("evtf", None)
    )
    workspace = Workspace(spark, str(tmp_path))
    with caplog.at_level(logging.WARNING, "orbitherm"):
        ingest(workspace, delivery)
    assert sorted(message.partition(";")[0] for message in caplog.messages) == [
        'Absent files: 2, such as {"file_path":"1.csv"}',
        'Tables whose files are all absent: 1, such as {"feed":"evtf","split":"train"}',
    ]
    missing_files_df = read_notices(workspace.output(Stage.INGESTION))["absent_files"]
    assert collect_sorted_tuples(missing_files_df) == [("1.csv",), ("2.csv",)]


def test_header_columns_can_be_renamed(spark):
    file = ("ftl", "begin,type\n1,EARTH")
    parsed_df = create_delivery(spark, file, renames={"begin": "utb_ms"}).parsed_lines(
        "ftl"
    )
    assert collect_sorted_tuples(parsed_df, "utb_ms", "point_type", "extras") == [
        (1, "EARTH", {})
    ]
    assert collect_sorted_tuples(
        create_delivery(spark, file).parsed_lines("ftl"), "point_type"
    ) == [(None,)]
