"""Helpers for building SQL strings and using them with the DataFrame API."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword, for `select` and `agg`."""
    return [
        expr(f"{expression} AS {alias}") for alias, expression in expressions.items()
    ]


def over(partition_cols: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {order}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> str:
    """Build a SQL array literal of strings."""
    return f"array({', '.join(map(quoted, values))})"
