"""Gap filling and interpolation for data with at most one row per series and `bin`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orbitherm.concurrency import dealt_out
from orbitherm.functions.sql import aliased_columns
from orbitherm.operators.chunks import (
    CHUNK_BINS,
    chunk_id_sql,
    explode_chunks_sql,
    repartition_by_chunk,
)
from orbitherm.operators.neighbours import with_neighbours


def spans(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `first_bin` and `last_bin` of each series."""
    return binned_df.groupBy(*keys).agg(
        *aliased_columns(first_bin="min(bin)", last_bin="max(bin)")
    )


def build_bin_grid(series_spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate one row per series and `bin` from `first_bin` to `last_bin`, chunk by chunk."""
    first = f"greatest(first_bin, chunk * {CHUNK_BINS})"
    last = f"least(last_bin, (chunk + 1) * {CHUNK_BINS} - 1)"
    return (
        series_spans.selectExpr("*", explode_chunks_sql("first_bin", "last_bin"))
        .transform(dealt_out, *keys, "chunk")
        .selectExpr("*", f"explode(sequence({first}, {last})) AS bin")
        .drop("chunk", "first_bin", "last_bin")
    )


def densify(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row of nulls for every missing bin between the first and last bin of each series."""
    return build_bin_grid(spans(binned_df, keys), keys).join(
        binned_df.hint("merge"), [*keys, "bin"], "left"
    )


def explode_over_bins(
    df: DataFrame, keys: Sequence[str], first: str, last: str
) -> DataFrame:
    """Explode each row over bins `first` to `last`, keeping its original bin in `source_bin`.

    The range is split into chunk-sized steps that are repartitioned before being exploded,
    so the rows for a long gap are generated across many tasks.
    """
    steps_sql = f"if({first} <= {last}, sequence({first}, {last}, {CHUNK_BINS}), NULL)"
    bins_sql = f"sequence(step_bin, least(step_bin + {CHUNK_BINS - 1}, final_bin))"
    return (
        df.selectExpr("*", f"{last} AS final_bin", f"explode({steps_sql}) AS step_bin")
        .withColumnRenamed("bin", "source_bin")
        .transform(dealt_out, *keys, expr(chunk_id_sql("step_bin")))
        .selectExpr("*", f"explode({bins_sql}) AS bin")
        .drop("step_bin", "final_bin")
    )


def known_bin(value_col: str) -> str:
    """Build the select expression for `known_bin`: the row's bin, or null if its value is null.

    The column is an input to `latest` and `interpolate_sql`.
    """
    return f"nvl2({value_col}, bin, NULL) AS known_bin"


def latest(value_col: str) -> str:
    """Build SQL that forward-fills `value_col`. Apply `with_neighbours` first."""
    return f"coalesce({value_col}, {value_col}_before)"


def interpolate_sql(value_col: str) -> str:
    """Build SQL that linearly interpolates `value_col` at `bin`.

    Apply `with_neighbours` to `value_col` and `known_bin` first. The result is null before the
    first known value and after the last.
    """
    start_bin = latest("known_bin")
    start_value = latest(value_col)
    fraction = f"(bin - {start_bin}) / (known_bin_after - {start_bin})"
    return f"if(bin = {start_bin}, {start_value}, {start_value} + ({value_col}_after - {start_value}) * ({fraction}))"


def interpolate(binned_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add missing bins and fill gaps in `value_col` by linear interpolation.

    The last known value is forward-filled to the end of the series; leading nulls stay null.
    Other columns are null in the added bins. If `keys` is empty, all rows form one series.
    """
    other_cols = [
        name for name in binned_df.columns if name not in (*keys, "bin", value_col)
    ]
    neighbours_df = with_neighbours(
        repartition_by_chunk(binned_df, keys).selectExpr("*", known_bin(value_col)),
        keys,
        before=[value_col, "known_bin"],
        after=[value_col, "known_bin", "bin"],
    )
    return explode_over_bins(
        neighbours_df, keys, "bin", "coalesce(bin_after - 1, bin)"
    ).selectExpr(
        *keys,
        "bin",
        *[f"if(bin = source_bin, {name}, NULL) AS {name}" for name in other_cols],
        f"coalesce({interpolate_sql(value_col)}, {latest(value_col)}) AS {value_col}",
    )
