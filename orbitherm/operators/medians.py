"""Exact medians for groups that are too large to process in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orbitherm.functions.sql import aliased_columns
from orbitherm.operators.numbering import with_row_numbers

_CHUNKS_PER_DOUBLING = 256

# Adding this offset makes log2(abs(x)) positive for every nonzero double.
_EXPONENT_OFFSET = 1075


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Compute the median of a finite expression per key, averaging the middle two for even counts.

    Values are bucketed into chunks by magnitude, and each chunk is sorted independently to assign
    row numbers.
    """
    magnitude = (
        f"ceil({_CHUNKS_PER_DOUBLING} * (log2(abs(value)) + {_EXPONENT_OFFSET}))"
    )
    chunked_df = df.selectExpr(*keys, f"{value_expr} AS value").selectExpr(
        "*", f"if(value = 0, 0, bigint(signum(value)) * {magnitude}) AS chunk"
    )
    middle_rows = with_row_numbers(chunked_df, keys, "value").filter(
        "abs(2 * row_no - n_rows - 1) <= 1"
    )
    return middle_rows.groupBy(*keys).agg(
        *aliased_columns(**{output_col: "avg(value)"})
    )
