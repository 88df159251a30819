"""Shared test helpers."""

import os
from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orbitherm.queries.statements import render_statement
from orbitherm.sources.feeds import TABLE_SCHEMAS, table_path

# Error metrics rounded to 9 decimals may differ by one unit in the last decimal place.
_ABSOLUTE_TOLERANCE = 2e-9
_RELATIVE_TOLERANCE = 1e-7


def get_dataset_path(name: str) -> str:
    """Return the directory of a shared test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(minutes: float, day: str = "2010-01-01") -> datetime:
    """Return the timestamp `minutes` after midnight on `day`."""
    return datetime.fromisoformat(day) + timedelta(minutes=minutes)


def ms(minutes: float, day: str = "2010-01-01") -> int:
    """Return `at(minutes, day)`, interpreted as UTC, in epoch milliseconds."""
    return round(at(minutes, day).replace(tzinfo=UTC).timestamp() * 1000)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns or expressions (default: all columns) as sorted tuples, nulls first."""
    rows = map(tuple, df.selectExpr(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def to_matrix(pdf: pd.DataFrame, columns) -> np.ndarray:
    """Stack the given columns into a float matrix, expanding arrays to one column per element."""
    return np.column_stack([np.array(pdf[name].tolist(), float) for name in columns])


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(query))


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named reference SQL statement in DuckDB and return a pandas DataFrame."""
    return run_duckdb_query(render_statement(name), data_dir).to_pandas()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal column names, types and rows, ignoring row order and within float tolerance."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has other nulls"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                _RELATIVE_TOLERANCE,
                _ABSOLUTE_TOLERANCE,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def _to_sorted_table(data: pa.Table | DataFrame) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
