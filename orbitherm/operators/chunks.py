"""Time chunking, used to distribute a single series across tasks.

Ordered operations and joins are partitioned by series *and* chunk. A chunk of binned rows holds at
most `CHUNK_BINS` rows, so group size is bounded regardless of a series' length or event rate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orbitherm.functions.sql import aliased_columns
from orbitherm.functions.time import timestamp_to_bin

CHUNK_BINS = 1024


def chunk_id_sql(position: str, chunk_size: int = CHUNK_BINS) -> str:
    """Build SQL for the ID of the chunk containing an integer position."""
    return f"floor(({position}) / {chunk_size})"


def explode_chunks_sql(first: str, last: str, chunk_size: int = CHUNK_BINS) -> str:
    """Build a select expression emitting one row per `chunk` overlapping [`first`, `last`]."""
    return f"explode(sequence({chunk_id_sql(first, chunk_size)}, {chunk_id_sql(last, chunk_size)})) AS chunk"


def with_time_chunk(df: DataFrame, timestamp_col: str = "bin_start") -> DataFrame:
    """Add a `chunk` column derived from the time bin of `timestamp_col`."""
    return df.selectExpr(
        "*", f"{chunk_id_sql(timestamp_to_bin(timestamp_col))} AS chunk"
    )


def repartition_by_chunk(
    df: DataFrame,
    keys: Sequence[str],
    position: str = "bin",
    chunk_size: int = CHUNK_BINS,
) -> DataFrame:
    """Add `chunk` and repartition by series and chunk so that downstream steps share one shuffle.

    Rows with a null key or position are dropped. Filtering explicitly keeps Catalyst from
    inferring the filter for only one of the steps, which would prevent shuffle reuse.
    """
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in [*keys, "chunk"])
    chunked = df.selectExpr("*", f"{chunk_id_sql(position, chunk_size)} AS chunk")
    return chunked.filter(not_null).repartition(*keys, "chunk")


def repartition_by_time_chunk(
    df: DataFrame, keys: Sequence[str], timestamp_col: str = "bin_start"
) -> DataFrame:
    """Repartition like `repartition_by_chunk`, deriving the chunk from a timestamp.

    The shuffle is reused even by downstream steps that do not read the timestamp.
    """
    chunk = chunk_id_sql(timestamp_to_bin(timestamp_col))
    not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in [*keys, timestamp_col, chunk]
    )
    return with_time_chunk(
        df.filter(not_null).repartition(*keys, expr(chunk)), timestamp_col
    )


def aggregate_series(
    chunked: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate each full series and replicate the result for every `chunk` in which it has rows.

    Joining the result back on series and chunk distributes a long series across many tasks.
    """
    return (
        chunked.groupBy(*keys)
        .agg(*aliased_columns(**aggregates, chunks="collect_set(chunk)"))
        .selectExpr(*keys, *aggregates, "explode(chunks) AS chunk")
    )
