"""A persisted power table that keeps the latest version of each sample."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.functions.numeric import finite_or_null
from orbitherm.functions.sql import aliased_columns
from orbitherm.sources.feeds import POWER_LINES, SERIES
from orbitherm.sources.keyed import KeyedTable
from orbitherm.sources.storage import materialize

_KEYS = [*SERIES, "ut_ms"]

# Order versions by `received_at`, then by value, so the result is independent of merge order.
_VERSION = f"struct(received_at, {', '.join(POWER_LINES)})"


class PowerTable:
    """Power samples keyed by series and time. Updates replace whole rows, never single columns."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _KEYS)

    def read(self) -> DataFrame:
        return self.table.read().select(*_KEYS, *POWER_LINES, "received_at")

    def merge(self, label: str, delivery: DataFrame) -> DataFrame:
        """Upsert new samples and newer versions, and return the rows written."""
        return self.table.upsert(
            label, lambda: self._improvements(_get_latest_versions(delivery))
        )

    def _improvements(self, incoming_df: DataFrame) -> DataFrame:
        if not self.table.exists():
            return incoming_df
        incoming_df = materialize(incoming_df)
        existing_df = self.table.lookup(incoming_df, _KEYS).selectExpr(
            *_KEYS, f"{_VERSION} AS stored"
        )
        joined_df = incoming_df.join(existing_df, _KEYS, "left")
        return joined_df.filter(f"stored IS NULL OR {_VERSION} > stored").drop("stored")


def _get_latest_versions(delivery: DataFrame) -> DataFrame:
    value_exprs = [f"{finite_or_null(name)} AS {name}" for name in POWER_LINES]
    return (
        delivery.filter("ut_ms IS NOT NULL")
        .selectExpr(*_KEYS, "received_at", *value_exprs)
        .groupBy(*_KEYS)
        .agg(*aliased_columns(latest=f"max({_VERSION})"))
        .select(*_KEYS, "latest.*")
    )
