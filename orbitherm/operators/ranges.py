"""Bulk range aggregation over a series, using an equi-join on aligned blocks.

The series is rolled up into blocks of 1, 2, 4, ... positions. A range decomposes into disjoint
blocks, at most two of each size below the largest, so even a long range joins to few rows.
"""

from pyspark.sql import DataFrame

# The largest block spans 2 ** MAX_LEVEL positions; longer ranges use several such blocks.
MAX_LEVEL = 10

_EXPLODE_LEVELS_SQL = f"explode(sequence(0, {MAX_LEVEL})) AS level"


def with_enclosing_blocks(df: DataFrame, position: str) -> DataFrame:
    """Explode each row into one row per (`level`, `block`) that contains its position."""
    return df.selectExpr("*", _EXPLODE_LEVELS_SQL).selectExpr(
        "*", f"shiftright({position}, level) AS block"
    )


def with_covering_blocks(ranges: DataFrame, first: str, last: str) -> DataFrame:
    """Decompose each inclusive range from `first` to `last` into (`level`, `block`) rows."""
    # At each level, blocks inside the range merge pairwise into the next level. Only an
    # odd-numbered first block and an even-numbered last block remain unpaired.
    unpaired_sql = (
        "array(if(pmod(low, 2) = 1, low, NULL), if(pmod(high, 2) = 0, high, NULL))"
    )
    blocks_sql = f"if(level = {MAX_LEVEL}, sequence(low, high), {unpaired_sql})"
    return (
        ranges.selectExpr("*", _EXPLODE_LEVELS_SQL)
        .selectExpr(
            "*",
            f"shiftright({first} - 1, level) + 1 AS low",
            f"shiftright({last} + 1, level) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr("*", f"explode({blocks_sql}) AS block")
        .filter("block IS NOT NULL")
        .drop("low", "high")
    )
