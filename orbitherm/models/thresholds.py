"""Evenly spaced candidate splits for histogram-based tree training.

Each feature's range is divided into `N_BUCKETS` buckets. Threshold j (1-based) sends buckets below
j left. A *slot* is the flat index of a (feature, bucket) pair. Most count features fall in their
lowest bucket, which histograms do not need, so rows store only their other slots: about a fifth
of the 88.
"""

from orbitherm.features.layout import FEATURES, feature, feature_vector
from orbitherm.functions.numeric import TOLERANCE

N_BUCKETS = 16
N_SLOTS = len(FEATURES) * N_BUCKETS

# Every row includes this slot, so its histogram entry holds the totals.
TOTAL_SLOT = 0

# Aggregate expressions for the minimum and maximum of every feature.
RANGES = {
    name: f"array({', '.join(f'double({agg_func}({feature(column)}))' for column in FEATURES)})"
    for name, agg_func in (("lows", "min"), ("highs", "max"))
}


def threshold(feature_no: str, j: str | int) -> str:
    """Build SQL for a feature's j-th threshold. Requires the `lows` and `highs` columns."""
    low = f"lows[{feature_no}]"
    high = f"highs[{feature_no}]"
    return f"({low} + {j} * ({high} - {low}) / {N_BUCKETS})"


def slots() -> str:
    """Build SQL for a feature row's slots. Requires the `lows` and `highs` columns."""
    slot = (
        f"if(value > lows[i], i * {N_BUCKETS} + {_bucket_search_sql(0, N_BUCKETS)}, 0)"
    )
    all_slots = f"transform({feature_vector()}, (value, i) -> {slot})"
    return f"concat(array({TOTAL_SLOT}), filter({all_slots}, slot -> slot % {N_BUCKETS} > 0))"


def _bucket_search_sql(start: int, end: int) -> str:
    """Build a SQL binary search over the thresholds; division could round into the wrong bucket."""
    if end - start == 1:
        return str(start)
    middle = (start + end) // 2
    goes_left = f"value <= {threshold('i', middle)} + {TOLERANCE}"
    return f"if({goes_left}, {_bucket_search_sql(start, middle)}, {_bucket_search_sql(middle, end)})"
