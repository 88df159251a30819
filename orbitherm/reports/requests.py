"""Batch evaluation of dashboard filter requests, without joining each request to all of its bins.

A date range includes only the midnight bin of its end date, so each day is split into two *parts*:
its 00:00 bin and the rest. A request maps to a range of parts, served by a few pre-aggregated blocks.
"""

from pyspark.sql import DataFrame

from orbitherm.features.layout import ENERGIES, feature
from orbitherm.functions.sql import aliased_columns, string_array
from orbitherm.functions.time import midnight
from orbitherm.operators.ranges import with_covering_blocks, with_enclosing_blocks
from orbitherm.operators.salting import salted_join
from orbitherm.reports.dashboard import CHART_COMMANDS, DEFAULT_ANGLE, rank_commands
from orbitherm.sources.feeds import ANGLES, CRAFT
from orbitherm.sources.storage import materialize

_BLOCK_KEYS = ("craft_id", "level", "block")


def top_commands(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ten most frequent commands for each request whose craft has feature rows."""
    sums = {name: ("sum", feature(name)) for name in CHART_COMMANDS}
    return rank_commands(
        _aggregate_request_ranges(features, requests, sums), "request_id"
    )


def summarise_energy(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's `status` ('ok', 'empty' or 'bad_angle'), with energy statistics if 'ok'."""
    measures = {"n": ("sum", "1L")}
    for angle, energy in zip(ANGLES, ENERGIES):
        measures |= {
            f"{agg_func}_{angle}": (agg_func, energy)
            for agg_func in ("min", "sum", "max")
        }

    def angle_stat_sql(agg_func: str) -> str:
        return f"get(array({', '.join(f'{agg_func}_{angle}' for angle in ANGLES)}), angle_no)"

    angle_position = (
        f"array_position({string_array(ANGLES)}, coalesce(angle, '{DEFAULT_ANGLE}'))"
    )
    return (
        requests.selectExpr("request_id", f"int({angle_position}) - 1 AS angle_no")
        .join(
            _aggregate_request_ranges(features, requests, measures),
            "request_id",
            "left",
        )
        .selectExpr(
            "request_id",
            "if(angle_no < 0, 'bad_angle', nvl2(n, 'ok', 'empty')) AS status",
            "if(angle_no < 0, 0, coalesce(n, 0)) AS n_bins",
            f"{angle_stat_sql('min')} AS min_energy",
            f"{angle_stat_sql('sum')} / n AS mean_energy",
            f"{angle_stat_sql('max')} AS max_energy",
        )
    )


def _aggregate_request_ranges(
    features: DataFrame, requests: DataFrame, measures: dict[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate each measure (sum, min or max) over each request's date range.

    Measures are null if the range has no bins. Requests whose craft has no feature rows are dropped.
    """
    day_part = (
        f"2L * unix_date(date(bin_start)) + int(bin_start > {midnight('bin_start')})"
    )
    day_parts = materialize(
        features.groupBy("craft_id", *aliased_columns(part=day_part)).agg(
            *aliased_columns(
                **{
                    name: f"{agg_func}({expr})"
                    for name, (agg_func, expr) in measures.items()
                }
            )
        )
    )
    merge_aggs = aliased_columns(
        **{name: f"{agg_func}({name})" for name, (agg_func, _) in measures.items()}
    )
    blocks = (
        with_enclosing_blocks(day_parts, "part").groupBy(*_BLOCK_KEYS).agg(*merge_aggs)
    )

    ranges = materialize(_resolve_request_ranges(requests, day_parts))
    request_blocks = with_covering_blocks(ranges, "from_part", "to_part")
    aggregated = (
        salted_join(request_blocks, blocks, _BLOCK_KEYS, "request_id")
        .groupBy("request_id")
        .agg(*merge_aggs)
    )
    return ranges.select("request_id").join(aggregated, "request_id", "left")


def _resolve_request_ranges(requests: DataFrame, day_parts: DataFrame) -> DataFrame:
    """Convert request dates to part ranges, applying defaults and clamping to the craft's data."""
    bounds = day_parts.groupBy("craft_id").agg(
        *aliased_columns(first_part="min(part)", last_part="max(part)")
    )
    end_part = "coalesce(2L * unix_date(end_date), last_part - pmod(last_part, 2))"
    return salted_join(requests, bounds, CRAFT, "request_id").selectExpr(
        "request_id",
        "craft_id",
        "greatest(2L * unix_date(start_date), first_part) AS from_part",
        f"least({end_part}, last_part) AS to_part",
    )
