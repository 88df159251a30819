"""Hopping training windows: 7 hours long with a 6-hour step, each with a 20% holdout set."""

import math

import numpy as np
from pyspark.sql import DataFrame

from orbitherm.features.layout import EXTRA_FEATURES, feature_vector
from orbitherm.functions.sql import aliased_columns, over
from orbitherm.functions.time import BIN, BINS_PER_HOUR, bin_to_timestamp
from orbitherm.operators.hopping import HoppingWindow
from orbitherm.operators.resample import spans
from orbitherm.sources.feeds import CRAFT, TARGET

WINDOWS = HoppingWindow(length=7 * BINS_PER_HOUR, step=6 * BINS_PER_HOUR)

# Window bounds are inclusive. A window needs at least one training row and one holdout row.
MAX_ROWS = WINDOWS.length + 1
MIN_ROWS = 2

HOLDOUT_ONE_IN = 5
SEED = 42

# `craft_id` and `window_no` identify a window. Grouping by the other two keys as well keeps them
# in the result and lets Spark reuse the existing partitioning.
WINDOW_KEYS = ("craft_id", "chunk", "window_no", "start_bin")

START_TIME = f"{bin_to_timestamp('start_bin')} AS start_time"
END_TIME = f"{bin_to_timestamp(f'start_bin + {WINDOWS.length}')} AS end_time"


def holdout_positions(n_rows: int) -> list[int]:
    """Return the holdout row positions, in time order, for a window of `n_rows` rows."""
    shuffled = np.random.RandomState(SEED).permutation(n_rows)
    return sorted(shuffled[: math.ceil(n_rows / HOLDOUT_ONE_IN)].tolist())


_HOLDOUT_MASKS = ", ".join(
    str(sum(1 << position for position in holdout_positions(n_rows)))
    for n_rows in range(MAX_ROWS + 1)
)


def is_holdout(position: str, n_rows: str) -> str:
    """Build a SQL predicate matching `holdout_positions`, using one bitmask per window size."""
    return f"(getbit(array({_HOLDOUT_MASKS})[{n_rows}], {position}) = 1)"


def explode_windows(
    features: DataFrame, craft_ids: DataFrame | None = None, lookahead: int = 0
) -> DataFrame:
    """Emit each feature row once per window that contains it, adding `bin` and `WINDOW_KEYS`.

    `craft_ids` limits the result to those craft; `lookahead` adds that many bins after each window.
    """
    binned = features.selectExpr("*", BIN)
    craft_spans = spans(binned, CRAFT)
    if craft_ids is not None:
        craft_spans = craft_spans.join(craft_ids, "craft_id", "left_semi")
    return WINDOWS.assign(binned, craft_spans, CRAFT, lookahead)


def compute_window_sizes(features: DataFrame) -> DataFrame:
    """Return each window's time range and row counts, including windows left empty by data gaps."""
    counts = explode_windows(features).groupBy(*WINDOW_KEYS).count()
    return (
        WINDOWS.windows(spans(features.selectExpr("craft_id", BIN), CRAFT), CRAFT)
        .join(counts, list(WINDOW_KEYS), "left")
        .selectExpr("*", "int(coalesce(count, 0)) AS n_rows")
        .selectExpr("*", f"int(ceil(n_rows / {HOLDOUT_ONE_IN})) AS n_holdout")
        .selectExpr(
            "craft_id",
            "window_no",
            START_TIME,
            END_TIME,
            "n_rows",
            "n_rows - n_holdout AS n_fit",
            "n_holdout",
        )
    )


def with_holdout(df: DataFrame) -> DataFrame:
    """Add `pos` and `is_holdout` (null for lookahead rows); drop windows too small to split."""
    in_window = f"bin <= start_bin + {WINDOWS.length}"
    return (
        df.selectExpr(
            "*",
            f"row_number() {over(WINDOW_KEYS, 'bin')} - 1 AS pos",
            f"int(count_if({in_window}) {over(WINDOW_KEYS)}) AS n_rows",
        )
        .filter(f"n_rows >= {MIN_ROWS}")
        .selectExpr(
            "*", f"if({in_window}, {is_holdout('pos', 'n_rows')}, NULL) AS is_holdout"
        )
    )


def feature_vector_sql(df: DataFrame) -> str:
    """Build a select expression for the feature vector `x`, for use before `collect_list`.

    A generator stops Catalyst from inlining it into the aggregate, where codegen would not apply.
    """
    return f"stack(1, {feature_vector(EXTRA_FEATURES in df.columns)}) AS x"


def collect_window_samples(df: DataFrame) -> DataFrame:
    """Collect up to `MAX_ROWS` time-ordered `samples` for each window large enough to split.

    Each sample contains `bin_start`, the feature vector `x` and the target `y`.
    """
    return (
        df.selectExpr(
            *WINDOW_KEYS, "bin_start", feature_vector_sql(df), f"{TARGET} AS y"
        )
        .groupBy(*WINDOW_KEYS)
        .agg(
            *aliased_columns(
                samples="sort_array(collect_list(struct(bin_start, x, y)))"
            )
        )
        .filter(f"size(samples) >= {MIN_ROWS}")
    )
