"""Source reader and base class for streaming jobs, with checkpointing and batch labelling."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orbitherm.sources.feeds import TABLE_SCHEMAS
from orbitherm.sources.keyed import KeyedTable
from orbitherm.sources.storage import scratch_of

# By default, Spark would skip a new file whose timestamp is a week older than the newest seen.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, data_dir: str, table: str, max_batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read an input table as a stream of Parquet files, oldest first."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    # Use a glob so that the table can be either a single file or a directory.
    return reader.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{{{table}.parquet}}"
    )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under `path`.

    On restart, Spark replays the uncommitted batch with the same batch ID. Every write is labelled
    with that ID and is idempotent per label, so no row is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, path: str):
        self.spark = stream.sparkSession
        self.path = path
        self._stream = stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Trigger a batch every `interval` (e.g. '1 minute'); if omitted, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.path}/checkpoints/{name}"
            )
            for name, writer in self._writers().items()
        ]

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def compact(self) -> None:
        """Compact each keyed table into one version, so that older versions can be expired.

        Stop the job first. Batches stay cheap without this, as tables merge their deltas automatically.
        """
        for table in self._keyed_tables():
            table.compact()

    def _keyed_tables(self) -> list[KeyedTable]:
        return [value for value in vars(self).values() if isinstance(value, KeyedTable)]

    def _writers(self) -> dict[str, DataStreamWriter]:
        writer = self._stream.writeStream.outputMode(self.output_mode)
        return {"main": writer.foreachBatch(self._take_batch)}

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        job_name = f"{type(self).__name__}-{self.path.rstrip('/').rpartition('/')[2]}"
        with scratch_of(f"{job_name}/batch-{batch_id}"):
            self.apply(batch, f"batch-{batch_id}")
