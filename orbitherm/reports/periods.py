"""Reports on pointing and eclipse intervals, and the heater current during them."""

from pyspark.sql import DataFrame

from orbitherm.functions.numeric import is_finite
from orbitherm.functions.sql import aliased_columns
from orbitherm.functions.time import (
    BIN_MS,
    BIN_START,
    DAY_MS,
    HOUR_MS,
    is_valid_epoch_ms,
    millis_to_timestamp,
)
from orbitherm.notices import report_warning_rows
from orbitherm.operators.chunks import repartition_by_chunk
from orbitherm.operators.neighbours import with_neighbours
from orbitherm.operators.periods import cut, with_period, remove_overlaps
from orbitherm.operators.resample import latest
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.feeds import SERIES, TARGET, find_out_of_range_times
from orbitherm.sources.storage import materialize

ECLIPSE_START = "MAR_UMBRA_START"
ECLIPSE_END = "MAR_UMBRA_END"
NO_POINTING = "(none)"

_SAMPLE_CHUNK_MS = 6 * HOUR_MS


def compute_pointing_durations(ftl: DataFrame) -> DataFrame:
    """Compute the milliseconds covered per bin and pointing type, counting overlaps once.

    Intervals extending outside the years 1 to 9999 cannot be binned, so are reported and dropped.
    """
    intervals = _get_pointing_intervals(ftl)
    in_range = f"{is_valid_epoch_ms('begin_ms')} AND {is_valid_epoch_ms('end_ms')}"
    report_warning_rows(
        intervals.filter(f"NOT ({in_range})"), "Intervals outside the years 1 to 9999"
    )
    disjoint = remove_overlaps(
        intervals.filter(in_range), [*SERIES, "point_type"], DAY_MS
    )
    return (
        cut(disjoint, BIN_MS)
        .groupBy(*SERIES, *aliased_columns(bin="chunk"), "point_type")
        .agg(*aliased_columns(covered_ms="sum(end_ms - begin_ms)"))
        .selectExpr(*SERIES, BIN_START, "point_type", "covered_ms")
    )


def power_by_pointing(power: DataFrame, ftl: DataFrame) -> DataFrame:
    """Aggregate the heater current by the pointing type active at each sample.

    An interval is active until it ends or another begins. Ties on start time are broken by longest
    duration, then by the pointing type that sorts first.
    """
    interval_starts = (
        _get_pointing_intervals(ftl)
        .groupBy(*SERIES, *aliased_columns(ut_ms="begin_ms"))
        .agg(
            *aliased_columns(
                opens="min_by(struct(end_ms, point_type), (-end_ms, point_type))"
            )
        )
    )
    # Intervals are forward-filled from their start and never split, so their length does not matter.
    timeline = (
        repartition_by_chunk(
            union_by_name([_aggregate_by_timestamp(power), interval_starts]),
            SERIES,
            "ut_ms",
            DAY_MS,
        )
        .groupBy(*SERIES, "chunk", "ut_ms")
        .agg(
            *aliased_columns(
                **{name: f"max({name})" for name in ("n", "total", "peak", "opens")}
            )
        )
    )
    interval = latest("opens")
    active_type = (
        f"if(ut_ms < {interval}.end_ms, {interval}.point_type, '{NO_POINTING}')"
    )
    return (
        with_neighbours(timeline, SERIES, "ut_ms", before=["opens"])
        .filter("n > 0")
        .groupBy(*SERIES, *aliased_columns(point_type=active_type))
        .agg(
            *aliased_columns(
                n_samples="sum(n)",
                mean_power="sum(total) / sum(n)",
                max_power="max(peak)",
            )
        )
    )


def find_eclipses(evtf: DataFrame) -> DataFrame:
    """Return the intervals where an umbra start event is directly followed by an umbra end event."""
    boundaries = (
        evtf.filter(is_valid_epoch_ms("ut_ms"))
        .selectExpr(
            *SERIES,
            f"""stack(2,
                2 * ut_ms, contains(description, '{ECLIPSE_END}'),
                2 * ut_ms + 1, contains(description, '{ECLIPSE_START}')
            ) AS (mark, is_given)""",
        )
        .filter("is_given")
        .select(*SERIES, "mark")
        .distinct()
    )
    # `mark` is 2 * ut_ms, plus 1 for a start, so ends sort before starts within a millisecond.
    chunked = repartition_by_chunk(boundaries, SERIES, "mark", 2 * DAY_MS)
    return (
        with_neighbours(chunked, SERIES, "mark", after=["mark"])
        .filter("pmod(mark, 2) = 1 AND pmod(mark_after, 2) = 0")
        .selectExpr(
            *SERIES, "(mark - 1) div 2 AS begin_ms", "mark_after div 2 AS end_ms"
        )
    )


def compute_eclipse_power(power: DataFrame, evtf: DataFrame) -> DataFrame:
    """Return one row per eclipse with the count and mean of its power samples."""
    report_warning_rows(
        find_out_of_range_times({"evtf": evtf}), "Events outside the years 1 to 9999"
    )
    eclipses = materialize(find_eclipses(evtf).selectExpr("*", "begin_ms AS eclipse"))
    power_stats = (
        with_period(
            _aggregate_by_timestamp(power), eclipses, SERIES, "ut_ms", _SAMPLE_CHUNK_MS
        )
        .groupBy(*SERIES, "eclipse")
        .agg(*aliased_columns(n_samples="sum(n)", mean_power="sum(total) / sum(n)"))
    )
    return eclipses.join(power_stats, [*SERIES, "eclipse"], "left").selectExpr(
        *SERIES,
        f"{millis_to_timestamp('begin_ms')} AS start_time",
        f"{millis_to_timestamp('end_ms')} AS end_time",
        "coalesce(n_samples, 0) AS n_samples",
        "mean_power",
    )


def _get_pointing_intervals(ftl: DataFrame) -> DataFrame:
    return ftl.filter("utb_ms < ute_ms AND point_type IS NOT NULL").selectExpr(
        *SERIES, "utb_ms AS begin_ms", "ute_ms AS end_ms", "point_type"
    )


def _aggregate_by_timestamp(power: DataFrame) -> DataFrame:
    """Aggregate valid samples per series and timestamp to collapse duplicates before any sort."""
    return (
        power.filter(f"ut_ms IS NOT NULL AND {is_finite(TARGET)}")
        .groupBy(*SERIES, "ut_ms")
        .agg(
            *aliased_columns(
                n="count(*)", total=f"sum({TARGET})", peak=f"max({TARGET})"
            )
        )
    )
