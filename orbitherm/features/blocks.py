"""Per-feed feature blocks on the 15-minute grid, before merging and forward filling."""

from pyspark.sql import DataFrame

from orbitherm.features.layout import (
    COMMAND_GROUPS,
    COMMAND_PAIRS,
    COMMANDS,
    ENERGIES,
    ARRAY_FEATURES,
    extra_columns,
)
from orbitherm.features.totals import mean_of
from orbitherm.functions.numeric import finite_or_null
from orbitherm.functions.solar import energy_received
from orbitherm.functions.sql import aliased_columns
from orbitherm.functions.time import millis_to_bin
from orbitherm.operators.chunks import repartition_by_chunk
from orbitherm.operators.neighbours import with_neighbours
from orbitherm.operators.resample import densify, interpolate, explode_over_bins
from orbitherm.sources.feeds import ANGLES, ORBIT_COLUMNS, SERIES, TARGET

# SQL expressions for the energy features, computed from the mean angles and distance to the Sun.
ENERGY_FORMULAS = {
    name: energy_received(angle, "sunmars_km") for name, angle in zip(ENERGIES, ANGLES)
}


def default_value(column: str) -> str:
    """Return the SQL default for a feature column with nothing to count or forward-fill."""
    return (
        f"array_repeat(0L, {len(ARRAY_FEATURES[column])})"
        if column in ARRAY_FEATURES
        else "0D"
    )


def angle_means(angle_totals: DataFrame) -> DataFrame:
    """Return `n_rows` and the mean of each angle and extra feature per non-empty bin."""
    mean_exprs = [
        f"{mean_of(name)} AS {name}" for name in (*ANGLES, *extra_columns(angle_totals))
    ]
    return angle_totals.selectExpr(*SERIES, "bin", "n_rows", *mean_exprs)


def power_means(power_totals: DataFrame) -> DataFrame:
    """Return `n_samples` and the target mean per non-empty bin."""
    return power_totals.selectExpr(
        *SERIES, "bin", f"{TARGET}_n AS n_samples", f"{mean_of(TARGET)} AS {TARGET}"
    )


def power_grid(power_totals: DataFrame) -> DataFrame:
    """Return `n_samples` and the target mean for every bin of a series, interpolating gaps."""
    return interpolate(power_means(power_totals), SERIES, TARGET).fillna(
        0, ["n_samples"]
    )


def command_counts(command_totals: DataFrame) -> DataFrame:
    """Return the group counts followed by the pair flags for each bin that has a command."""
    counts = {
        group: f"{COMMANDS}[{index}]" for index, group in enumerate(COMMAND_GROUPS)
    }
    flags = ", ".join(
        f"if({counts[a]} > 0 AND {counts[b]} > 0, 1L, 0L)" for a, b in COMMAND_PAIRS
    )
    return command_totals.selectExpr(
        *SERIES, "bin", f"concat({COMMANDS}, array({flags})) AS {COMMANDS}"
    )


def zero_filled_counts(totals: DataFrame, column: str) -> DataFrame:
    """Return event or pointing counts, zero-filling empty bins within each series' range."""
    return densify(totals, SERIES).selectExpr(
        *SERIES, "bin", f"coalesce({column}, {default_value(column)}) AS {column}"
    )


def deduplicate_orbit_rows(ltdata: DataFrame) -> DataFrame:
    """Deduplicate by series and timestamp. The query fails if duplicates have different values."""
    orbit_struct = f"struct({', '.join(f'{finite_or_null(name)} AS {name}' for name in ORBIT_COLUMNS)})"
    error_message = (
        "printf('Conflicting orbit rows: craft %s, %s, %s ms', craft_id, split, ut_ms)"
    )
    return (
        ltdata.groupBy(*SERIES, "ut_ms")
        .agg(
            *aliased_columns(
                lowest=f"min({orbit_struct})", highest=f"max({orbit_struct})"
            )
        )
        .filter(f"if(lowest = highest, true, raise_error({error_message}))")
        .select(*SERIES, "ut_ms", "highest.*")
    )


def orbit_grid(orbit_totals: DataFrame) -> DataFrame:
    """Return the full orbit row as of each bin's start, from the first row's bin to the last's."""
    chunked_df = repartition_by_chunk(
        orbit_totals.select(*SERIES, "bin", "orbit", "n_early"), SERIES
    )
    value_columns = [*ORBIT_COLUMNS, *extra_columns(orbit_totals.select("orbit.*"))]
    last_bin = millis_to_bin("coalesce(orbit_after.source_ms - 1, orbit.source_ms)")
    intervals_df = with_neighbours(
        chunked_df, SERIES, before=["n_early"], after=["orbit"]
    ).selectExpr(
        *SERIES,
        "bin",
        "if(n_early_before IS NULL AND n_early > 0, bin - 1, bin) AS first_bin",
        f"{last_bin} AS last_bin",
        "orbit.source_ms",
        *[f"{finite_or_null(f'orbit.{name}')} AS {name}" for name in value_columns],
    )
    exploded_df = explode_over_bins(intervals_df, SERIES, "first_bin", "last_bin")
    as_of_exprs = [
        f"if(bin >= source_bin, {name}, NULL) AS {name}"
        for name in ("source_ms", *value_columns)
    ]
    return exploded_df.selectExpr(*SERIES, "bin", *as_of_exprs)


def with_energies(angles_df: DataFrame, orbit_df: DataFrame) -> DataFrame:
    """Add the four energy features to binned angles; they are null outside the orbit grid."""
    join_keys = [*SERIES, "bin"]
    distances_df = orbit_df.select(*join_keys, "sunmars_km").hint("merge")
    return angles_df.join(distances_df, join_keys, "left").select(
        "*", *aliased_columns(**ENERGY_FORMULAS)
    )
