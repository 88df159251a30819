"""Incrementally compute received energy and predicted power from a stream of solar angles."""

from pyspark.sql import DataFrame

from orbitherm.features.blocks import angle_means, orbit_grid, with_energies
from orbitherm.features.layout import ENERGIES
from orbitherm.features.totals import angle_totals, orbit_totals
from orbitherm.functions.time import BIN_START
from orbitherm.models.baselines import PREDICTOR
from orbitherm.plans.training import SavedModels
from orbitherm.sources.feeds import SERIES, TEST
from orbitherm.sources.keyed import KeyedTable, TotalsTable, build_range_filter
from orbitherm.sources.storage import materialize
from orbitherm.streaming.job import StreamJob

_BIN_KEYS = [*SERIES, "bin"]


class _AngleJob(StreamJob):
    """Maintains running angle totals. Orbit data is resampled to the bin grid once, at startup."""

    def __init__(self, saaf: DataFrame, ltdata: DataFrame, path: str):
        super().__init__(saaf.drop("received_at"), path)
        self.totals = TotalsTable(self.spark, f"{path}/totals", _BIN_KEYS)
        self._orbit = materialize(
            orbit_grid(orbit_totals(ltdata)).select(*_BIN_KEYS, "sunmars_km")
        )

    def _revised_energies(self, batch: DataFrame, label: str) -> DataFrame:
        """Add a batch to the running totals and recompute the energies of the affected bins."""
        updated_totals = self.totals.add(label, angle_totals(batch))
        return with_energies(
            angle_means(updated_totals),
            self._orbit.filter(build_range_filter(updated_totals, "bin")),
        )


class EnergyReceived(_AngleJob):
    """Maintains the four energy features for every bin with angle data, however late it arrives."""

    def __init__(self, saaf: DataFrame, ltdata: DataFrame, path: str):
        super().__init__(saaf, ltdata, path)
        self.bins = KeyedTable(self.spark, f"{path}/bins", _BIN_KEYS)

    def apply(self, batch: DataFrame, label: str) -> None:
        energies = self._revised_energies(batch, label)
        self.bins.upsert(
            label, lambda: energies.select(*_BIN_KEYS, "n_rows", *ENERGIES)
        )

    def result(self) -> DataFrame:
        return self.bins.read().selectExpr(*SERIES, BIN_START, "n_rows", *ENERGIES)


class PredictedPower(_AngleJob):
    """Predicts power with the saved closed-form models for every test bin with non-null energy."""

    def __init__(
        self, saaf: DataFrame, ltdata: DataFrame, models: SavedModels, path: str
    ):
        test_filter = f"split = '{TEST}'"
        super().__init__(saaf.filter(test_filter), ltdata.filter(test_filter), path)
        self._models = models
        self.predictions = KeyedTable(
            self.spark, f"{path}/predictions", ["craft_id", "bin_start"]
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        energies = self._revised_energies(batch, label).filter(
            f"{PREDICTOR} IS NOT NULL"
        )
        bins = energies.selectExpr("craft_id", BIN_START, PREDICTOR)
        self.predictions.upsert(label, lambda: self._models.predict(bins))

    def result(self) -> DataFrame:
        return self.predictions.read().drop("model_name")
