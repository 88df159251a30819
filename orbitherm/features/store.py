"""An incremental feature store that recomputes only the ranges that new telemetry can affect."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.features.history import (
    RANGE_AS_SERIES,
    CHUNK_KEYS,
    Addition,
    History,
    revised_chunks,
    filter_to_revised_ranges,
)
from orbitherm.features.layout import FEATURE_COLUMNS, ARRAY_FEATURES, VALUE_COLUMNS
from orbitherm.features.table import feature_totals, forward_fill, merge
from orbitherm.functions.numeric import differs
from orbitherm.functions.sql import aliased_columns
from orbitherm.functions.time import timestamp_to_bin
from orbitherm.operators.chunks import CHUNK_BINS, with_time_chunk
from orbitherm.sources.feeds import SERIES, Feeds
from orbitherm.sources.keyed import KeyedTable
from orbitherm.sources.storage import materialize

_VALUES = f"struct({', '.join(VALUE_COLUMNS)})"


class FeatureStore:
    """The stored feature table and the per-bin totals it was computed from."""

    def __init__(self, spark: SparkSession, path: str):
        self.history = History(spark, path)
        self.features = KeyedTable(
            spark, f"{path}/features", [*CHUNK_KEYS, "bin_start"]
        )

    def read(self) -> DataFrame:
        """Read the feature table, equivalent to `build_features` over all deliveries so far."""
        return self.features.read().drop("chunk", "change_kind")

    def rows_in(self, chunks_df: DataFrame) -> DataFrame:
        """Look up the feature rows for a stored DataFrame of series and chunk keys."""
        return self.features.lookup(chunks_df, CHUNK_KEYS).drop("chunk", "change_kind")

    def add(self, label: str, feeds: Feeds) -> DataFrame:
        """Ingest one delivery of the six feeds. Idempotent per label.

        If a call is interrupted, retry it before adding another delivery.

        Returns the changed bins, with `change_kind` 'inserted' or 'updated'. One input row can
        change many bins: earlier ones through interpolation and later ones through forward fill.
        """
        addition = self.history.add(label, feature_totals(feeds))
        return self.features.upsert(label, lambda: self._changes(addition)).drop(
            "chunk"
        )

    def _changes(self, addition: Addition) -> DataFrame:
        if not self.features.exists():
            new_df = with_time_chunk(forward_fill(merge(addition.own_totals())))
            return new_df.selectExpr("*", "'inserted' AS change_kind")

        ranges_df = addition.stretches()
        filled_df = forward_fill(
            merge(addition.totals_for(ranges_df), self._seeds(ranges_df))
        )
        new_df = with_time_chunk(
            filter_to_revised_ranges(filled_df, timestamp_to_bin("bin_start"))
        )
        existing_df = self.features.lookup(
            revised_chunks(ranges_df), CHUNK_KEYS
        ).selectExpr(*self.features.keys, f"{_VALUES} AS old")
        has_changed = " OR ".join(
            (
                f"{name} != old.{name}"
                if name in ARRAY_FEATURES
                else differs(f"old.{name}", name)
            )
            for name in VALUE_COLUMNS
        )
        return (
            new_df.join(existing_df.hint("merge"), self.features.keys, "left")
            .filter(f"old IS NULL OR {has_changed}")
            .selectExpr(
                *new_df.columns, "nvl2(old, 'updated', 'inserted') AS change_kind"
            )
        )

    def _seeds(self, ranges_df: DataFrame) -> DataFrame:
        """Return each range's initial forward-fill values as a row preceding all its input bins."""
        # A chunk that contains only a series' last orbit row may have no bins in the feature table.
        chunks_df = ranges_df.selectExpr(
            "*", "explode(array(seed_chunk - 1, seed_chunk)) AS chunk"
        )
        seed_bin = (
            f"(least(first_chunk, array_min(anchors.chunk)) - 1) * {CHUNK_BINS} AS bin"
        )
        return materialize(
            self.features.lookup(chunks_df, CHUNK_KEYS)
            .join(chunks_df, list(CHUNK_KEYS))
            .selectExpr(*RANGE_AS_SERIES, seed_bin, "bin_start", *FEATURE_COLUMNS)
            .groupBy(*SERIES, "bin")
            .agg(
                *aliased_columns(
                    seed=f"max_by(struct({', '.join(FEATURE_COLUMNS)}), bin_start)"
                )
            )
            .select(*SERIES, "bin", "seed.*")
        )
