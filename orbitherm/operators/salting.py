"""A salted many-to-one join for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join on `keys`, salting `skewed_df` by `salt_by` to spread each key across tasks.

    Each row of `lookup_df` is replicated only for the salt values that occur for its key.
    """
    n_salts = skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    salted_df = skewed_df.selectExpr("*", f"pmod(hash({salt_by}), {n_salts}) AS salt")
    replicated_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"]).drop("salt")
