"""Incrementally aggregate and interpolate heater current from a stream of samples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from orbitherm.features.blocks import power_grid
from orbitherm.features.history import Addition, History, filter_to_revised_ranges
from orbitherm.features.totals import power_totals, with_bin
from orbitherm.functions.numeric import is_finite
from orbitherm.functions.sql import aliased_columns
from orbitherm.functions.time import BIN_START, is_late
from orbitherm.sources.feeds import SERIES, TARGET
from orbitherm.sources.keyed import KeyedTable
from orbitherm.streaming.job import StreamJob

_BIN_KEYS = [*SERIES, "bin"]


class PowerBins(StreamJob):
    """Computes 15-minute means of samples that arrive within a day; later ones go to a side table.

    Lateness is defined per row, so it cannot use an event-time watermark, which rows from other
    craft also advance. State is instead keyed by processing day and evicted by a processing-time
    watermark. A bin whose samples are processed on two days is stored as two partial aggregates.
    """

    output_mode = "update"

    def __init__(self, samples: DataFrame, path: str):
        totals = (
            with_bin(samples)
            .filter(f"NOT {is_late('ut_ms')} AND {is_finite(TARGET)}")
            .selectExpr("*", "current_timestamp() AS processed_at")
            .withWatermark("processed_at", "1 hour")
            .groupBy(*_BIN_KEYS, window("processed_at", "1 day"))
            .agg(
                *aliased_columns(
                    n="count(*)", total=f"sum({TARGET})", peak=f"max({TARGET})"
                )
            )
            .selectExpr(*_BIN_KEYS, "window.start AS part", "n", "total", "peak")
        )
        super().__init__(totals, path)
        self._late = samples.filter(is_late("ut_ms"))
        self.bins = KeyedTable(self.spark, f"{path}/bins", ["part", *_BIN_KEYS])

    def apply(self, batch: DataFrame, label: str) -> None:
        # Force evaluation even if the batch is already stored, or Spark will not commit its state.
        cached_batch = batch.persist()
        try:
            cached_batch.count()
            self.bins.upsert(label, lambda: cached_batch)
        finally:
            cached_batch.unpersist()

    def result(self) -> DataFrame:
        aggregations = {
            "n_samples": "sum(n)",
            "mean_power": "sum(total) / sum(n)",
            "max_power": "max(peak)",
        }
        bins = (
            self.bins.read().groupBy(*_BIN_KEYS).agg(*aliased_columns(**aggregations))
        )
        return bins.selectExpr(*SERIES, BIN_START, *aggregations)

    def late_rows(self) -> DataFrame:
        """Return the late-arriving samples that were excluded from the aggregates."""
        return self.spark.read.schema(self._late.schema).parquet(f"{self.path}/late")

    def _writers(self) -> dict[str, DataStreamWriter]:
        late_writer = self._late.writeStream.format("parquet").option(
            "path", f"{self.path}/late"
        )
        return {**super()._writers(), "late": late_writer}


class InterpolatedPower(StreamJob):
    """Maintains the gap-filled target. A sample, however late, updates its bin and adjacent gaps."""

    def __init__(self, samples: DataFrame, path: str):
        super().__init__(samples.select(*SERIES, "ut_ms", TARGET), path)
        self.history = History(self.spark, path)
        self.bins = KeyedTable(self.spark, f"{path}/bins", _BIN_KEYS)

    def apply(self, batch: DataFrame, label: str) -> None:
        addition = self.history.add(label, {"power": power_totals(batch)})
        self.bins.upsert(label, lambda: self._changes(addition))

    def result(self) -> DataFrame:
        return self.bins.read().selectExpr(
            *SERIES, BIN_START, "n_samples > 0 AS measured", TARGET
        )

    def _keyed_tables(self) -> list[KeyedTable]:
        return [self.history.totals, self.history.index, self.bins]

    def _changes(self, addition: Addition) -> DataFrame:
        if not self.bins.exists():
            return power_grid(addition.own_totals()["power"])
        recomputed = power_grid(addition.totals_for(addition.stretches())["power"])
        return self.bins.differing(filter_to_revised_ranges(recomputed, "bin"))
