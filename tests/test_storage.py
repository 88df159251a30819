from pathlib import Path

import pytest

from orbitherm.sources import keyed, storage
from orbitherm.sources.keyed import TOMBSTONE_COLUMN, KeyedTable, TotalsTable
from orbitherm.sources.literal import create_literal_df
from orbitherm.sources.storage import VersionedFolder, scratch_dir, scratch_of
from tests.support import get_executed_plan, collect_sorted_tuples

SCHEMA = "k string, bin bigint, v double"


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["k", "bin"])
    keyed_table.upsert(
        "first", lambda: spark.createDataFrame([("a", 1, 1.0), ("a", 2, None)], SCHEMA)
    )
    return keyed_table


def test_scratch_dir_is_unique_and_under_checkpoint_dir(spark):
    first = scratch_dir(spark, "rows")
    second = scratch_dir(spark, "rows")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir", ""))


def test_scratch_dir_is_namespaced_by_owner(spark):
    with scratch_of("job/batch-3"):
        path = scratch_dir(spark, "rows")
    assert f"/{spark.sparkContext.applicationId}/job/batch-3/rows-" in path
    assert "batch-3" not in scratch_dir(spark, "rows")


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "is_local", lambda master: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(spark, "rows")


def test_version_is_visible_only_after_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "table"))
    with folder.new_version("a"):
        pass
    with pytest.raises(KeyError), folder.new_version("b"):
        raise KeyError
    assert [version.label for version in folder.attempts()] == ["b", "a"]
    assert [version.label for version in folder.completed()] == ["a"]
    assert folder.find("b") is None
    assert folder.begin("b").number == 3


def test_rejects_label_with_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError):
        VersionedFolder(spark, str(tmp_path)).begin("../elsewhere")


def test_read_returns_latest_row_per_key_and_drops_tombstones(spark, table):
    table.upsert(
        "second", lambda: spark.createDataFrame([("a", 1, None), ("b", 1, 5.0)], SCHEMA)
    )
    changes = [("b", 1, 6.0, False), ("a", 2, None, True)]
    table.upsert(
        "third",
        lambda: spark.createDataFrame(changes, f"{SCHEMA}, {TOMBSTONE_COLUMN} boolean"),
    )
    assert collect_sorted_tuples(table.read()) == [("a", 1, None), ("b", 1, 6.0)]


def test_upsert_is_idempotent_per_label(table):
    replayed_df = table.upsert("first", lambda: pytest.fail("computed again"))
    assert (
        collect_sorted_tuples(replayed_df)
        == collect_sorted_tuples(table.read())
        == [("a", 1, 1.0), ("a", 2, None)]
    )


def test_failed_upsert_leaves_table_readable(spark, table):
    value_expr = "if(id < 7, 0D, raise_error('stop')) AS v"
    failing_df = spark.range(8).selectExpr("'a' AS k", "id AS bin", value_expr)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.upsert("second", lambda: failing_df)
    assert collect_sorted_tuples(table.read()) == [("a", 1, 1.0), ("a", 2, None)]
    table.upsert("second", lambda: failing_df.filter("bin = 1"))
    assert collect_sorted_tuples(table.read()) == [("a", 1, 0.0), ("a", 2, None)]


def test_compaction_preserves_rows_and_existing_files(spark, table, tmp_path):
    table.upsert("second", lambda: spark.createDataFrame([("a", 1, 9.0)], SCHEMA))
    rows = collect_sorted_tuples(table.read())
    files = set(tmp_path.rglob("*"))
    table.compact()
    assert collect_sorted_tuples(table.read()) == rows
    version_dirs = {Path(name).parent.name for name in table.read().inputFiles()}
    assert version_dirs == {"version=000003-compacted"}
    assert files < set(tmp_path.rglob("*"))


def test_auto_compaction_limits_live_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LIVE_VERSIONS", 3)
    table = KeyedTable(spark, str(tmp_path), ["bin"])
    expected = dict.fromkeys(range(16), -1)
    table.upsert(
        "base",
        lambda: create_literal_df(
            spark, list(expected.items()), "bin bigint, v bigint"
        ),
    )
    for n in range(10):
        change_df = create_literal_df(
            spark, [(n, n, n == 1)], f"bin bigint, v bigint, {TOMBSTONE_COLUMN} boolean"
        )
        table.upsert(f"batch-{n}", change_df.distinct)
        assert len({Path(name).parent for name in table.read().inputFiles()}) <= 3
        expected[n] = n
        if n in (4, 9):
            assert collect_sorted_tuples(table.read()) == [
                row for row in expected.items() if row[0] != 1
            ]
    assert {"folded", "compacted"} <= {
        path.name.partition("-")[2] for path in tmp_path.iterdir()
    }


def test_lookup_pushes_down_range_filter(spark, table):
    keys_df = spark.createDataFrame([("a", 2), ("b", 5)], "k string, bin bigint")
    matched_df = table.lookup(keys_df, table.keys)
    assert "GreaterThanOrEqual(bin,2)" in get_executed_plan(matched_df)
    assert collect_sorted_tuples(matched_df) == [("a", 2, None)]


def test_differing_returns_only_new_or_changed_rows(spark, table):
    incoming_df = spark.createDataFrame(
        [("a", 1, 2.0), ("a", 2, None), ("a", 3, None)], SCHEMA
    )
    assert collect_sorted_tuples(table.differing(incoming_df)) == [
        ("a", 1, 2.0),
        ("a", 3, None),
    ]


def test_totals_are_merged_by_column_type(spark, tmp_path):
    schema = "bin bigint, total double, counts array<bigint>, latest struct<ms bigint>"
    totals = TotalsTable(spark, str(tmp_path), ["bin"])
    totals.add(
        "a",
        spark.createDataFrame([(1, None, [1, 2], (9,)), (2, 1.0, None, None)], schema),
    )
    increment_df = spark.createDataFrame(
        [(1, 2.0, [3, 4], (5,)), (2, 3.0, None, None)], schema
    )
    for _ in range(2):
        totals.add("b", increment_df)
    assert collect_sorted_tuples(totals.read()) == [
        (1, 2.0, [4, 6], (9,)),
        (2, 4.0, None, None),
    ]
