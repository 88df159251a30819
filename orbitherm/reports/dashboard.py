"""The data behind the dashboard's filters and charts.

A date range runs from midnight of its first date to midnight of its last, both included, so the
last day gives only its 00:00 bin. Where a date is None, each craft's own first or last is taken.
"""

from datetime import date

from pyspark.sql import DataFrame

from orbitherm.features.layout import COMMANDS, ENERGIES, ARRAY_FEATURES, feature
from orbitherm.functions.sql import aliased_columns, over, string_array
from orbitherm.functions.time import calendar_time, midnight
from orbitherm.operators.chunks import (
    repartition_by_time_chunk,
    aggregate_series,
    with_time_chunk,
)
from orbitherm.operators.ranking import top_k_columns_sql
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.feeds import ANGLES, CRAFT
from orbitherm.sources.metadata import parse_runs
from orbitherm.sources.predictions import parse_predictions

# The columns that the command chart chooses from; ground contacts are shown among the commands.
CHART_COMMANDS = (*ARRAY_FEATURES[COMMANDS], "evt_los", "evt_aos")
N_TOP_COMMANDS = 10
DEFAULT_ANGLE = "sa"


def date_defaults(features: DataFrame, prediction_lines: DataFrame) -> DataFrame:
    """Each craft's default date filters, and how many rows lie behind them."""
    telemetry = features.groupBy("craft_id").agg(
        *aliased_columns(
            telemetry_start="date(min(bin_start))",
            telemetry_end="date(max(bin_start))",
            n_bins="count(*)",
        )
    )
    predictions = (
        parse_predictions(prediction_lines)
        .groupBy("craft_id")
        .agg(
            *aliased_columns(
                prediction_start="date(min(predicted_at))",
                prediction_end="date(max(predicted_at))",
                n_predictions="count(predicted_at)",
                n_invalid="count(*) - count(predicted_at)",
            )
        )
    )
    both = telemetry.join(predictions, "craft_id", "full")
    return both.fillna(0, ["n_bins", "n_predictions", "n_invalid"])


def energy_series(
    features: DataFrame,
    angle: str = DEFAULT_ANGLE,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """The energy received along one angle, bin by bin."""
    if angle not in ANGLES:
        raise ValueError(f"The angle must be one of {', '.join(ANGLES)}, not {angle!r}")
    series = features.selectExpr(
        "craft_id", "bin_start", f"energy_received_{angle} AS energy"
    )
    return _filter_by_date_range(series, "bin_start", start, end)


def roll_up_energy(features: DataFrame) -> DataFrame:
    """The four energies by day and by month, with the extremes that a mean would hide."""
    summaries = {angle: f"""struct(
            min({energy}) AS min_energy, sum({energy}) AS total, max({energy}) AS max_energy,
            min_by({energy}, bin_start) AS first_energy, max_by({energy}, bin_start) AS last_energy
        )""" for angle, energy in zip(ANGLES, ENERGIES)}
    days = (
        features.groupBy("craft_id", *aliased_columns(day="date(bin_start)"))
        .agg(*aliased_columns(n_bins="count(*)", **summaries))
        .unpivot(["craft_id", "day", "n_bins"], list(ANGLES), "angle", "summary")
        .selectExpr("craft_id", "day", "n_bins", "angle", "summary.*")
    )
    periods = (
        "stack(2, 'day', day, 'month', trunc(day, 'month')) AS (grain, period_start)"
    )
    return (
        days.selectExpr("*", periods)
        .groupBy("craft_id", "angle", "grain", "period_start")
        .agg(
            *aliased_columns(
                n_bins="sum(n_bins)",
                min_energy="min(min_energy)",
                mean_energy="sum(total) / sum(n_bins)",
                max_energy="max(max_energy)",
                first_energy="min_by(first_energy, day)",
                last_energy="max_by(last_energy, day)",
            )
        )
    )


def top_commands(
    features: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Each craft's ten most frequent commands in the range; all totals are 0 if it is empty."""
    # No range separates the bins that follow a day's midnight, so they are summed beforehand.
    part_start = f"least(bin_start, {midnight('bin_start')} + INTERVAL 15 MINUTES)"
    parts = (
        features.filter(_date_range_predicate("bin_start", start, end))
        .groupBy("craft_id", *aliased_columns(part_start=part_start))
        .agg(
            *aliased_columns(
                **{name: f"sum({feature(name)})" for name in CHART_COMMANDS}
            )
        )
    )
    all_craft = features.select("craft_id").distinct()
    rows = union_by_name(
        [_filter_by_date_range(parts, "part_start", start, end), all_craft]
    )
    sums = {name: f"sum({name})" for name in CHART_COMMANDS}
    return rank_commands(
        rows.groupBy("craft_id").agg(*aliased_columns(**sums)), "craft_id"
    )


def rank_commands(totals: DataFrame, *keys: str) -> DataFrame:
    """From one column per command to the ten greatest, as `place`, `command` and `total`."""
    top = top_k_columns_sql(
        {name: f"coalesce({name}, 0)" for name in CHART_COMMANDS}, N_TOP_COMMANDS
    )
    return totals.selectExpr(
        *keys, f"posexplode_outer({top}) AS (index, top)"
    ).selectExpr(
        *keys, "index + 1 AS place", "top.name AS command", "top.value AS total"
    )


def top_command_series(
    features: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """The counts of each craft's ten most frequent commands, bin by bin."""
    names = string_array(CHART_COMMANDS)
    counts = f"array({', '.join(map(feature, CHART_COMMANDS))}) AS counts"
    rows = _filter_by_date_range(
        features.selectExpr("craft_id", "bin_start", counts), "bin_start", start, end
    )
    chunked = repartition_by_time_chunk(rows, CRAFT)
    sums = {name: f"sum(counts[{index}])" for index, name in enumerate(CHART_COMMANDS)}
    top = top_k_columns_sql({name: name for name in CHART_COMMANDS}, N_TOP_COMMANDS)
    chosen = aggregate_series(chunked, CRAFT, **sums).selectExpr(
        "craft_id",
        "chunk",
        f"transform({top}, top -> int(array_position({names}, top.name)) - 1) AS chosen",
    )
    return (
        chunked.join(chosen, ["craft_id", "chunk"])
        .selectExpr("*", "posexplode_outer(chosen) AS (index, command_no)")
        .selectExpr(
            "craft_id",
            "bin_start",
            f"{names}[command_no] AS command",
            "index + 1 AS place",
            "counts[command_no] AS n",
        )
    )


def prediction_curve(
    predictions: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """The parsed predictions that have a valid time in the range, on an axis without years."""
    timed = predictions.filter("predicted_at IS NOT NULL")
    return _filter_by_date_range(timed, "predicted_at", start, end).selectExpr(
        "craft_id",
        "predicted_at",
        f"{calendar_time('predicted_at')} AS calendar_time",
        "predicted_value",
    )


def change_points(documents: DataFrame) -> DataFrame:
    """Where each run begins and ends on the axis without years."""
    return parse_runs(documents).selectExpr(
        "craft_id",
        "entry_no",
        "model_name",
        f"{calendar_time('start_time')} AS calendar_start",
        f"{calendar_time('end_time')} AS calendar_end",
    )


def model_legend(documents: DataFrame) -> DataFrame:
    """One legend entry per craft and model, in order of first appearance."""
    return (
        parse_runs(documents)
        .filter("model_name IS NOT NULL")
        .groupBy("craft_id", "model_name")
        .agg(*aliased_columns(first_entry="min(entry_no)", n_markers="count(*)"))
        .selectExpr(
            "craft_id",
            "model_name",
            "concat(model_name, ' Change') AS legend_text",
            f"row_number() {over(CRAFT, 'first_entry')} AS place",
            "n_markers",
        )
    )


def _date_range_predicate(time: str, start: date | None, end: date | None) -> str:
    """The dates that are given as a plain predicate, which reaches the scan."""
    lower = f"{time} >= TIMESTAMP_NTZ '{start.isoformat()}'" if start else "true"
    upper = f"{time} <= TIMESTAMP_NTZ '{end.isoformat()}'" if end else "true"
    return f"{lower} AND {upper}"


def _filter_by_date_range(
    rows: DataFrame, time: str, start: date | None, end: date | None
) -> DataFrame:
    rows = rows.filter(_date_range_predicate(time, start, end))
    if end:
        return rows
    chunked = with_time_chunk(rows, time)
    ends = aggregate_series(chunked, CRAFT, last_midnight=midnight(f"max({time})"))
    joined = chunked.join(ends, ["craft_id", "chunk"])
    return joined.filter(f"{time} <= last_midnight").select(*rows.columns)
