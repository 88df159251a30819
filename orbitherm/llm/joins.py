"""Joins for skewed data, where one join key may account for a large share of the rows.

They rely on a materialized table of key counts, with one row per key and its row count in `n_rows`.
That table comes from an aggregation, which is not sensitive to hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 16 << 20

_MIN_ROWS_PER_SALT = 100


def lookup(
    df: DataFrame, key_counts: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `key_counts`, using a broadcast join if it is small and a salted join if not."""
    n_bytes = (
        key_counts.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    if n_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(key_counts), key, how)
    return salted_join(
        df, key_counts, key, find_hot_keys(key_counts, key), salt_by, how
    )


def find_hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    """Return keys with more rows than an average shuffle partition, and the salt count for each.

    There cannot be more hot keys than shuffle partitions.
    """
    n_partitions = int(key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = key_counts.selectExpr("sum(n_rows)").first()[0] or 0
    rows_per_salt = max(_MIN_ROWS_PER_SALT, n_rows // n_partitions)
    return key_counts.filter(f"n_rows > {rows_per_salt}").selectExpr(
        key, f"ceil(n_rows / {rows_per_salt}) AS n_salts"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: DataFrame,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting hot keys in `left` by `salt_by` and replicating them in `right`."""
    hot_keys = broadcast(hot_keys.toDF(key, "n_salts"))
    salted = left.join(hot_keys, key, "left").selectExpr(
        *left.columns, f"pmod(xxhash64({salt_by}), coalesce(n_salts, 1)) AS salt"
    )
    replicated = right.join(hot_keys, key, "left").selectExpr(
        *right.columns, "explode(sequence(0, coalesce(n_salts, 1) - 1)) AS salt"
    )
    return salted.join(replicated.hint("merge"), [key, "salt"], how).drop("salt")
