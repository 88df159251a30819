"""Ingest CSV files as they appear in the catalogue."""

from pyspark.sql import DataFrame

from orbitherm.sources.delivery import Delivery
from orbitherm.sources.staging import StagedTables, stage_delivery
from orbitherm.sources.storage import VersionedFolder
from orbitherm.streaming.job import StreamJob


class CsvIngestionJob(StreamJob):
    """Appends each arriving file to its staged table exactly once, and quarantines bad lines."""

    def __init__(self, catalogue: DataFrame, path: str):
        super().__init__(catalogue, path)
        self._batches = VersionedFolder(self.spark, f"{path}/staged")

    def apply(self, batch: DataFrame, label: str) -> None:
        if self._batches.find(label) is None:
            with self._batches.new_version(label) as version:
                stage_delivery(Delivery.from_bodies(batch), version)

    def tables(self) -> StagedTables:
        """Return the staged tables of all completed batches."""
        return StagedTables(list(self._batches.completed()))

    def result(self) -> DataFrame:
        """Return each file's loaded and rejected row counts and its time range."""
        summary = self.tables().summary("file_id")
        return summary.select(
            "file_id", "rows_loaded", "rows_rejected", "first_ms", "last_ms"
        )
