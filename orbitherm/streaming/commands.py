"""Deduplicate and count commands from a stream with at-least-once delivery."""

from pyspark.sql import DataFrame

from orbitherm.features.totals import with_bin
from orbitherm.functions.commands import command_group
from orbitherm.functions.sql import aliased_columns
from orbitherm.functions.time import BIN_START
from orbitherm.sources.feeds import SERIES
from orbitherm.sources.keyed import KeyedTable, TotalsTable
from orbitherm.streaming.job import StreamJob

_COMMAND_KEYS = [*SERIES, "subsystem", "ut_ms"]


class DistinctCommandCounts(StreamJob):
    """Counts distinct commands per group and bin, regardless of how late duplicates arrive.

    A watermark cannot bound this deduplication state, so seen commands are kept in a table instead
    of the state store. Each batch reads only the part of the table that covers its time range.
    """

    def __init__(self, dmop: DataFrame, path: str):
        super().__init__(dmop.select(*_COMMAND_KEYS).dropna(), path)
        self.seen = KeyedTable(self.spark, f"{path}/seen", _COMMAND_KEYS)
        self.counts = TotalsTable(
            self.spark, f"{path}/counts", [*SERIES, "command_group", "bin"]
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        new_commands = self.seen.upsert(
            label, lambda: self.seen.differing(batch.distinct())
        )
        binned = with_bin(new_commands).selectExpr(
            "*", f"{command_group('subsystem')} AS command_group"
        )
        counts = binned.groupBy(*self.counts.keys).agg(
            *aliased_columns(n_commands="count(*)")
        )
        self.counts.add(label, counts)

    def result(self) -> DataFrame:
        return self.counts.read().selectExpr(
            *SERIES, BIN_START, "command_group", "n_commands"
        )
