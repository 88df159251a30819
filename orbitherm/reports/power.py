"""Analyses of the measured heater current."""

from pyspark.sql import DataFrame

from orbitherm.features.blocks import power_grid
from orbitherm.features.totals import power_totals, sum_and_count, with_bin
from orbitherm.functions.numeric import finite_or_null
from orbitherm.functions.sql import aliased_columns
from orbitherm.functions.time import (
    BIN_START,
    BINS_PER_DAY,
    calendar_time,
    bin_to_timestamp,
)
from orbitherm.operators.chunks import repartition_by_chunk
from orbitherm.operators.neighbours import with_neighbours
from orbitherm.operators.resample import interpolate, spans
from orbitherm.sources.feeds import POWER_LINES, SERIES, SPLITS, TARGET

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Accuracy for approx_percentile: the relative rank error per series is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_fleet_timeline(power: DataFrame) -> DataFrame:
    """Average the samples of all craft per bin into one time series, interpolating gaps."""
    by_craft = (
        with_bin(power)
        .groupBy("bin", "craft_id")
        .agg(*aliased_columns(**sum_and_count(TARGET)))
    )
    bins = by_craft.groupBy("bin").agg(
        *aliased_columns(
            n_samples=f"sum({TARGET}_n)",
            n_craft=f"sum(least({TARGET}_n, 1))",
            **{TARGET: f"try_divide(sum({TARGET}_sum), sum({TARGET}_n))"},
        )
    )
    count_columns = ["n_samples", "n_craft"]
    return (
        interpolate(bins, [], TARGET)
        .fillna(0, count_columns)
        .selectExpr(BIN_START, *count_columns, TARGET)
    )


def find_gaps(power: DataFrame) -> DataFrame:
    """Find runs of bins with no measured target, and classify them by position in the series.

    The full bin grid is never built. Gaps are detected between consecutive measured bins, with a
    sentinel bin added just outside each end of the series.
    """
    bins = power_totals(power)
    measured = bins.filter(f"{TARGET}_n > 0").selectExpr(
        *SERIES, "bin", "false AS outside"
    )
    sentinels = spans(bins, SERIES).selectExpr(
        *SERIES, "stack(2, first_bin - 1, last_bin + 1) AS bin", "true AS outside"
    )
    boundaries = measured.unionByName(sentinels)
    gap_type = """CASE
        WHEN outside AND outside_after THEN 'whole'
        WHEN outside THEN 'leading'
        WHEN outside_after THEN 'trailing'
        ELSE 'inner'
    END AS kind"""
    return (
        with_neighbours(
            repartition_by_chunk(boundaries, SERIES), SERIES, after=["bin", "outside"]
        )
        .filter("bin_after > bin + 1")
        .selectExpr(
            *SERIES,
            f"{bin_to_timestamp('bin + 1')} AS gap_start",
            f"{bin_to_timestamp('bin_after')} AS gap_end",
            "bin_after - bin - 1 AS n_bins",
            gap_type,
        )
    )


def compute_seasonal_profile(power: DataFrame) -> DataFrame:
    """Compute each craft's mean current per calendar day across all years, pivoted by split."""
    daily_totals = (
        power_grid(power_totals(power.filter(f"split IN {SPLITS}")))
        .filter(f"{TARGET} IS NOT NULL")
        .groupBy(*SERIES, *aliased_columns(day=f"bin - pmod(bin, {BINS_PER_DAY})"))
        .agg(*aliased_columns(n="count(*)", total=f"sum({TARGET})"))
        .selectExpr("*", f"{bin_to_timestamp('day')} AS midnight")
    )
    split_aggs = {}
    for split in SPLITS:
        n_bins, total = (
            f"sum(if(split = '{split}', {name}, 0))" for name in ("n", "total")
        )
        split_aggs |= {
            f"{split}_bins": n_bins,
            f"{split}_mean": f"try_divide({total}, {n_bins})",
        }
    return daily_totals.groupBy(
        "craft_id", *aliased_columns(calendar_date=f"date({calendar_time('midnight')})")
    ).agg(*aliased_columns(n_years="int(count(DISTINCT year(midnight)))", **split_aggs))


def estimate_quantiles(power: DataFrame) -> DataFrame:
    """Estimate the quantiles of each power line per series."""
    probabilities = f"array({', '.join(map(str, QUANTILES.values()))})"
    summaries = {
        line: f"struct(count({finite_or_null(line)}) AS n,"
        f" approx_percentile({finite_or_null(line)}, {probabilities}, {_QUANTILE_ACCURACY}) AS cuts)"
        for line in POWER_LINES
    }
    quantile_columns = [
        f"summary.cuts[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return (
        power.groupBy(*SERIES)
        .agg(*aliased_columns(**summaries))
        .unpivot(list(SERIES), list(POWER_LINES), "line", "summary")
        .filter("summary.n > 0")
        .selectExpr(*SERIES, "line", "summary.n AS n_samples", *quantile_columns)
    )
