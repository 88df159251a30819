"""Deterministic gradient boosting of decision stumps over the whole fleet.

Each boosting round aggregates all residuals into a fixed-size histogram and selects the best
split from it.
"""

import json
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from orbitherm.features.layout import FEATURES
from orbitherm.functions.numeric import TOLERANCE
from orbitherm.functions.sql import aliased_columns
from orbitherm.models.thresholds import N_BUCKETS, N_SLOTS, RANGES, TOTAL_SLOT, slots
from orbitherm.sources.feeds import TARGET
from orbitherm.sources.literal import create_literal_df

_SCHEMA = (
    "round_no int, feature string, threshold double, n_left bigint,"
    " left_value double, right_value double, rmse double"
)


def boost_stumps(
    features: DataFrame, n_rounds: int = 20, learning_rate: float = 0.3
) -> DataFrame:
    """Fit boosted stumps and return each one's split, leaf values and RMSE after its round."""
    spark = features.sparkSession
    stats = features.agg(*aliased_columns(mean=f"avg({TARGET})", **RANGES)).first()
    if stats.mean is None:
        return create_literal_df(spark, [], _SCHEMA)
    bucketed = (
        features.select(
            "*",
            *aliased_columns(
                lows=_array_literal_sql(stats.lows),
                highs=_array_literal_sql(stats.highs),
            ),
        )
        .selectExpr(TARGET, f"{slots()} AS slots")
        .persist()
    )
    try:
        stumps = []
        for feature_no, j, *stump_stats in _fit_stumps(
            bucketed, stats.mean, n_rounds, learning_rate
        ):
            low, high = stats.lows[feature_no], stats.highs[feature_no]
            threshold = low + j * (high - low) / N_BUCKETS
            stumps.append(
                (len(stumps) + 1, FEATURES[feature_no], threshold, *stump_stats)
            )
    finally:
        bucketed.unpersist()
    return create_literal_df(spark, stumps, _SCHEMA)


def _fit_stumps(
    df: DataFrame, target_mean: float, n_rounds: int, learning_rate: float
) -> Iterator[tuple]:
    """Yield each stump's feature index, threshold index, left row count, leaf values and RMSE."""
    # The ensemble is additive over buckets, so a row's prediction is the sum of its slot weights.
    weights = np.zeros((len(FEATURES), N_BUCKETS))
    weights.flat[TOTAL_SLOT] = target_mean
    for _ in range(n_rounds):
        histogram = _residual_histogram(df, weights)
        n, total, sse = histogram[:, TOTAL_SLOT]
        bucket_stats = histogram[:2].reshape(2, *weights.shape)
        n_right, sum_right = np.cumsum(bucket_stats[:, :, ::-1], axis=2)[:, :, ::-1]
        gains = {
            (feature_no, j): _split_gain(
                n, total, n_right[feature_no, j], sum_right[feature_no, j]
            )
            for feature_no in range(len(FEATURES))
            for j in range(1, N_BUCKETS)
            if 0 < n_right[feature_no, j] < n
        }
        if not gains:
            return
        gain_cutoff = max(gains.values()) * (1 - TOLERANCE)
        tied_splits = (split for split, gain in gains.items() if gain >= gain_cutoff)
        feature_no, j = best_split = min(
            tied_splits, key=lambda split: (FEATURES[split[0]], split[1])
        )

        leaf_counts = np.array([n - n_right[best_split], n_right[best_split]])
        leaf_sums = np.array([total - sum_right[best_split], sum_right[best_split]])
        leaf_values = learning_rate * leaf_sums / leaf_counts
        weights.flat[TOTAL_SLOT] += leaf_values[0]
        weights[feature_no, j:] += leaf_values[1] - leaf_values[0]
        remaining_sse = max(
            sse - leaf_values @ (2 * leaf_sums - leaf_counts * leaf_values), 0
        )
        yield feature_no, j, int(leaf_counts[0]), *leaf_values.tolist(), float(
            np.sqrt(remaining_sse / n)
        )


def _split_gain(n: float, total: float, n_right: float, sum_right: float) -> float:
    return (sum_right - total * n_right / n) ** 2 * n / (n_right * (n - n_right))


def _residual_histogram(df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return the residual count, sum and sum of squares for each of the `N_SLOTS` slots."""
    weights_sql = _array_literal_sql(weights.ravel().tolist())
    prediction_sql = (
        f"aggregate(slots, 0D, (total, slot) -> total + {weights_sql}[slot])"
    )
    slot_stats = (
        df.selectExpr(f"{TARGET} - {prediction_sql} AS residual", "slots")
        .selectExpr("residual", "explode(slots) AS slot")
        .groupBy("slot")
        .agg(
            *aliased_columns(
                n="count(*)", total="sum(residual)", squares="sum(residual * residual)"
            )
        )
    )
    histogram = np.zeros((3, N_SLOTS))
    for slot, *values in slot_stats.collect():
        histogram[:, slot] = values
    return histogram


def _array_literal_sql(values: list[float]) -> str:
    return f"from_json('{json.dumps(values)}', 'array<double>')"
