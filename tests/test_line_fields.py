"""Batched CSV parsing during staging matches row-by-row parsing."""

import re

from orbitherm.features.layout import TABLE_SCHEMA
from orbitherm.models.windows import collect_window_samples, explode_windows
from orbitherm.queries.inputs import read_csv_delivery
from orbitherm.sources.delivery import Delivery
from orbitherm.sources.delivery_folder import DeliveryFolder
from orbitherm.sources.feeds import FEEDS
from orbitherm.sources.storage import Folder
from tests.support import collect_sorted_tuples

CATALOGUE_SCHEMA = (
    "file_id long, craft_id long, feed string, split string, file_path string"
)


def assert_same_parsed_fields(delivery: Delivery) -> list[tuple]:
    staged_rows = collect_sorted_tuples(delivery.staged_lines())
    assert staged_rows == collect_sorted_tuples(
        delivery.parsed_lines(*FEEDS).drop("extras")
    )
    return staged_rows


def test_batch_and_row_parsing_match_for_all_feeds(spark, awkward_dir):
    assert assert_same_parsed_fields(read_csv_delivery(spark, awkward_dir))


def test_batch_and_row_parsing_match_for_malformed_lines(spark, tmp_path):
    # Synthetic data covering quotes, missing and extra fields, bad values and invalid UTF-8.
    lines = [
        b'"x,""y",1,2,,4',
        b"1,2",
        b",,,,",
        b"1,2,3,4,5,6",
        b"a,b,c,d,e",
        b'1,2,3,"open,5',
    ]
    lines += [b"\xff\xed\xa0\x80,1,2,NaN,", "é,1,2.5,ü,".encode()]
    (tmp_path / "a.csv").write_bytes(b"\n".join([b"b,sa,ut_ms,a,b", *lines]))
    catalogue_df = spark.createDataFrame(
        [(1, 1, "saaf", "train", "a.csv")], CATALOGUE_SCHEMA
    )
    for part in DeliveryFolder(str(tmp_path), catalogue_df).parts():
        assert len(assert_same_parsed_fields(part)) == len(lines)
        invalid_df = part.staged_lines().filter("bad_column IS NOT NULL")
        assert collect_sorted_tuples(invalid_df, "line_no", "bad_column") == [
            (6, "sa"),
            (9, "ut_ms"),
        ]


def test_local_file_sizes_match_hadoop_file_sizes(spark, tmp_path, monkeypatch):
    (tmp_path / "a b").write_text("abc")
    (tmp_path / "empty").touch()
    folder = Folder(spark, f"file://{tmp_path}")
    names = ["a b", "empty", "absent", "."]
    assert folder.file_sizes(names) == [3, 0, None, None]
    monkeypatch.setattr(Folder, "uri", lambda folder: f"hdfs://{folder.path}")
    assert folder.file_sizes(names) == [3, 0, None, None]


def test_feature_vectors_are_built_before_collect_list(spark):
    windows_df = collect_window_samples(
        explode_windows(spark.createDataFrame([], TABLE_SCHEMA))
    )
    plan = windows_df._jdf.queryExecution().optimizedPlan().toString()
    (collect_list_expr,) = re.findall(r"collect_list\(.*", plan)
    assert "concat" not in collect_list_expr
