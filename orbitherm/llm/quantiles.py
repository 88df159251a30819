"""Mergeable quantile sketches as tables of logarithmic buckets (Masson et al., "DDSketch", 2019).

A sketch consists of the `(value, n)` rows for one key. Merging sums the bucket counts, so unlike
sampling-based sketches, the quantiles are deterministic regardless of partitioning or task retries.
A sketch has about 115 rows per order of magnitude that its values span.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orbitherm.functions.sql import CUMULATIVE_ROWS, aliased_columns, over

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one sketch per key from the `value` column, which must be non-null and non-negative."""
    bucket_expr = f"{1 - RELATIVE_ERROR}D * pow({_GAMMA}D, ceil(log({_GAMMA}D, value)))"
    bucketed_df = df.selectExpr(*keys, f"if(value > 0, {bucket_expr}, 0) AS value")
    return bucketed_df.groupBy(*keys, "value").agg(*aliased_columns(n="count(*)"))


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge any number of sketches into one per key."""
    return sketches_df.groupBy(*keys, "value").agg(*aliased_columns(n="sum(n)"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], **probs: float
) -> DataFrame:
    """Return `n_values` and one quantile column per `name=probability` argument for each key.

    A quantile is the smallest bucket value whose cumulative fraction reaches the probability.
    """
    cumulative_df = sketches_df.selectExpr(
        "*",
        f"sum(n) {over(keys, 'value', CUMULATIVE_ROWS)} AS n_so_far",
        f"sum(n) {over(keys)} AS n_all",
    )
    quantile_exprs = {
        name: f"min(value) FILTER (WHERE n_so_far >= {prob}D * n_all)"
        for name, prob in probs.items()
    }
    return cumulative_df.groupBy(*keys).agg(
        *aliased_columns(n_values="sum(n)", **quantile_exprs)
    )
