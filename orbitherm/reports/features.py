"""Feature table reports: imputation, target correlation, drift and split points."""

from pyspark.sql import DataFrame

from orbitherm.features.layout import (
    ARRAY_FEATURES,
    VALUE_COLUMNS,
    explode_features,
    feature_name,
)
from orbitherm.functions.numeric import (
    TOLERANCE,
    round_for_comparison,
    has_multiple_values,
)
from orbitherm.functions.sql import (
    PRECEDING_ROWS,
    CUMULATIVE_ROWS,
    aliased_columns,
    over,
    string_array,
)
from orbitherm.operators.chunks import repartition_by_chunk, with_time_chunk
from orbitherm.sources.feeds import CRAFT, TARGET
from orbitherm.sources.storage import materialize

# Accuracy for approx_percentile: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def audit_fills(provenance: DataFrame) -> DataFrame:
    """Count observed, forward-filled and zero-filled bins per craft and column of one split.

    Also reports the longest forward fill. Each chunk is summarised by its first and last observed
    rows, so fills that cross chunk boundaries can be measured from the summaries alone.
    """
    column_keys = ["craft_id", "column_no"]
    row_offset = f"sum(n) {over(column_keys, 'chunk', CUMULATIVE_ROWS)} - n AS n_before"
    prev_observed_row = (
        f"max(n_before + last_own) {over(column_keys, 'chunk', PRECEDING_ROWS)}"
    )
    cross_chunk_fill = (
        f"n_before + coalesce(first_own - 1, n) - {prev_observed_row} AS carried_in"
    )
    counts = {
        "n_own": "sum(n_own)",
        "n_carried": "sum(n_known - n_own)",
        "n_zeroed": "sum(n - n_known)",
        "longest_carry": "coalesce(max(greatest(longest_carry, carried_in)), 0)",
    }
    names = ", ".join(
        string_array(ARRAY_FEATURES.get(name, [name])) for name in VALUE_COLUMNS
    )
    return (
        _summarise_observed_by_chunk(provenance)
        .selectExpr("*", row_offset)
        .selectExpr("*", cross_chunk_fill)
        .groupBy(*column_keys)
        .agg(*aliased_columns(**counts))
        .selectExpr(
            "craft_id", f"explode(array({names})[column_no]) AS column_name", *counts
        )
    )


def _summarise_observed_by_chunk(provenance: DataFrame) -> DataFrame:
    chunk_keys = ["craft_id", "chunk"]
    window = over(chunk_keys, "bin", CUMULATIVE_ROWS)
    last_observed_rows = [
        f"max(if({name}, row_no, NULL)) {window} AS {name}_row"
        for name in VALUE_COLUMNS
    ]
    summaries = ", ".join(f"""struct(
            count_if({name}) AS n_own, count({name}) AS n_known, min({name}_row) AS first_own,
            max({name}_row) AS last_own, max(row_no - {name}_row) AS longest_carry
        )""" for name in VALUE_COLUMNS)
    return (
        repartition_by_chunk(provenance, CRAFT)
        .selectExpr("*", f"row_number() {over(chunk_keys, 'bin')} AS row_no")
        .selectExpr("*", *last_observed_rows)
        .groupBy(*chunk_keys)
        .agg(*aliased_columns(n="count(*)", summaries=f"array({summaries})"))
        .selectExpr(
            *chunk_keys, "n", "posexplode_outer(summaries) AS (column_no, summary)"
        )
        .select(*chunk_keys, "n", "column_no", "summary.*")
    )


def compute_target_correlation(features: DataFrame) -> DataFrame:
    """Compute feature-target Pearson correlations per craft; null if either side is constant."""
    pearson = f"try_divide(covar_pop(value, {TARGET}), stddev_pop(value) * stddev_pop({TARGET}))"
    correlation = f"if({has_multiple_values('value')} AND {has_multiple_values(TARGET)}, {round_for_comparison(pearson)}, NULL)"
    return (
        features.selectExpr("craft_id", TARGET, explode_features())
        .groupBy("craft_id", "feature_no")
        .agg(
            *aliased_columns(
                feature=feature_name(), n_bins="count(*)", correlation=correlation
            )
        )
        .drop("feature_no")
    )


def compute_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the mean shift and count test rows outside the training range, per craft and feature."""
    keys = ["craft_id", "feature_no"]
    train_stats = materialize(
        train.selectExpr("craft_id", explode_features())
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                train_mean=_exact_mean_sql("value"),
                train_scale=f"if({has_multiple_values('value')}, stddev_pop(value), 1D)",
                low="min(value)",
                high="max(value)",
            )
        )
    )
    chunked = with_time_chunk(test)
    train_ranges = (
        train_stats.groupBy("craft_id")
        .agg(
            *aliased_columns(
                ranges="sort_array(collect_list(struct(feature_no, low, high)))"
            )
        )
        .selectExpr("craft_id", "ranges.low AS lows", "ranges.high AS highs")
        .join(chunked.select("craft_id", "chunk").distinct(), "craft_id")
    )
    out_of_range = f"value < lows[feature_no] - {TOLERANCE} OR value > highs[feature_no] + {TOLERANCE}"
    test_stats = (
        chunked.join(train_ranges, ["craft_id", "chunk"])
        .selectExpr("craft_id", "lows", "highs", explode_features())
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                test_mean=_exact_mean_sql("value"),
                n_outside=f"count_if({out_of_range})",
            )
        )
    )
    return train_stats.join(test_stats, keys).selectExpr(
        "craft_id",
        f"{feature_name()} AS feature",
        "train_mean",
        "train_scale",
        "test_mean",
        f"{round_for_comparison('(test_mean - train_mean) / train_scale')} AS shift",
        "n_outside",
    )


def _exact_mean_sql(value: str) -> str:
    """Build a mean aggregate that avoids rounding error when all values are equal."""
    return f"if({has_multiple_values(value)}, avg({value}), min({value}))"


def estimate_split_points(features: DataFrame, n_buckets: int = 16) -> DataFrame:
    """Estimate fleet-wide quantiles of each feature as candidate split thresholds for tree models."""
    probabilities = ", ".join(f"{i / n_buckets}D" for i in range(1, n_buckets))
    quantiles = (
        f"approx_percentile(value, array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    return (
        features.selectExpr(explode_features())
        .groupBy("feature_no")
        .agg(*aliased_columns(n_rows="count(*)", cuts=quantiles))
        .selectExpr("*", "posexplode(cuts) AS (index, cut_value)")
        .selectExpr(
            f"{feature_name()} AS feature", "index + 1 AS cut_no", "n_rows", "cut_value"
        )
    )
