"""Tests for files with many extra columns, where cost must scale at most linearly with cell count."""

from orbitherm.plans import ingestion
from orbitherm.plans.workspace import Workspace
from orbitherm.sources.delivery import Delivery
from orbitherm.sources.further_texts import expand_to_columns, count_value_patterns
from orbitherm.sources.text_files import steady_splits
from tests.support import get_executed_plan, collect_sorted_tuples

TEXTS_SCHEMA = "further_names string, further_texts string"
CATALOGUE_SCHEMA = "file_id long, craft_id long, feed string, split string, file_path string, body string"


def create_power_delivery(spark, *lines: str) -> Delivery:
    row = (1, 1, "power", "train", "power.csv", "\n".join(lines))
    return Delivery.from_bodies(spark.createDataFrame([row], CATALOGUE_SCHEMA))


def test_lines_include_extra_column_names_and_positions(spark):
    # Synthetic lines; the last one is deliberately truncated.
    delivery = create_power_delivery(
        spark, "b,ut_ms,a,b", "1,2,3,4", "NaN,2,3,4", "1,2,,4", "1,2"
    )
    assert (
        collect_sorted_tuples(delivery.lines, "further.names", "further.places")
        == [(["b", "a"], [0, 2])] * 4
    )
    extras = [
        row[1]
        for row in collect_sorted_tuples(
            delivery.parsed_lines("power"), "line_no", "extras"
        )
    ]
    assert extras == [{"b": "1", "a": "3"}, {"a": "3"}, {"b": "1"}, {"b": "1"}]


def test_expand_to_columns_handles_reordered_and_missing_fields(spark):
    extras = [
        {"a": "1", "B": "é"},
        {},
        {"other": "2", "b": "3"},
        None,
        {"b": "4", "a": "5"},
    ]
    serialized = [
        ("\n".join(fields), "\n".join(fields.values())) if fields else (None, None)
        for fields in extras
    ]
    df = spark.createDataFrame(
        [(n, *fields) for n, fields in enumerate(serialized)], f"n int, {TEXTS_SCHEMA}"
    )
    columns = ["B", "a", "b"]
    expected = [
        (n, *map((fields or {}).get, columns)) for n, fields in enumerate(extras)
    ]
    assert (
        collect_sorted_tuples(
            expand_to_columns(df.coalesce(1), dict.fromkeys(columns, "string"))
        )
        == expected
    )


def test_large_file_among_small_files_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(("x" * 1023 + "\n") * 8192)
    for file_idx in range(4 * spark.sparkContext.defaultParallelism):
        (tmp_path / f"{file_idx}.csv").write_text("y\n")
    with steady_splits(spark):
        lines_df = spark.read.text(str(tmp_path)).filter("value != 'y'")
        assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_numeric_parsing_matches_spark_cast(spark):
    values = [
        "+1.",
        ".5",
        "-0",
        "1E+5",
        "1e999",
        "-1e999",
        "1e-999",
        "4.9e-324",
        "007",
        "9" * 40,
    ]
    values += [
        "1e99999999999",
        "+.5e-1",
        "1.e2",
        "0.1000000000000000055511151231257827",
    ]
    df = spark.createDataFrame(
        [(value, "x", value) for value in values], f"text string, {TEXTS_SCHEMA}"
    )
    results = collect_sorted_tuples(
        expand_to_columns(df, {"x": "double"}),
        "string(value_0)",
        "string(double(text))",
    )
    assert len(results) == len(values) and all(
        actual == expected for actual, expected in results
    )


def test_plain_numbers_are_counted_by_pattern_within_partition(spark):
    values = [*map(str, range(50)), "1.5", "-2.25", "", "NaN", "9" * 19, "True", "True"]
    rows = [("power", "train", "x", value) for value in values]
    df = spark.createDataFrame(
        rows, f"feed string, split string, {TEXTS_SCHEMA}"
    ).coalesce(1)
    counts = {"0": 50, "0.0": 2, "9" * 19: 1, "True": 2}
    expected = [(None, None, 57), *(("x", value, n) for value, n in counts.items())]
    assert (
        collect_sorted_tuples(count_value_patterns(df), "name", "text", "n") == expected
    )


def test_wide_table_is_profiled_without_shuffling_unpivoted_rows(spark, tmp_path):
    columns = [f"line_{n:02d}" for n in range(20)]
    workspace = Workspace(spark, str(tmp_path))
    lines = [",".join(map(str, row)) for row in (columns, range(20), range(2, 22))]
    ingestion.ingest(workspace, create_power_delivery(spark, *lines), all_columns=True)
    stats_df = ingestion.load_typed_tables(workspace).description()
    expected = [
        (name, "bigint", 2, 0, n, n + 1, n + 2) for n, name in enumerate(columns)
    ]
    assert [
        row[2:] for row in collect_sorted_tuples(stats_df) if row[2] in columns
    ] == expected
    exchanges = [
        line for line in get_executed_plan(stats_df).splitlines() if "Exchange" in line
    ]
    assert exchanges and not any("column_name" in line for line in exchanges)
