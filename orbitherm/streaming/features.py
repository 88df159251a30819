"""Incrementally update the test feature table from its five streaming feeds."""

from pyspark.sql import DataFrame

from orbitherm.features.store import FeatureStore
from orbitherm.features.table import select_split
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.feeds import (
    CONTEXT_FEEDS,
    FEEDS,
    TARGET,
    TEST,
    Feeds,
    filter_splits,
)
from orbitherm.sources.keyed import KeyedTable
from orbitherm.streaming.job import StreamJob


class LiveTestFeatures(StreamJob):
    """Maintains the test feature table, which matches a full rebuild after each micro-batch."""

    def __init__(self, feeds: Feeds, path: str):
        test_feeds = filter_splits(feeds, TEST)
        combined = union_by_name(
            test_feeds[name].selectExpr("*", f"'{name}' AS feed")
            for name in CONTEXT_FEEDS
        )
        super().__init__(combined.selectExpr("*", f"double(NULL) AS {TARGET}"), path)
        self.store = FeatureStore(self.spark, path)

    def apply(self, batch: DataFrame, label: str) -> None:
        batch.persist()
        try:
            self.store.add(
                label, {name: batch.filter(f"feed = '{name}'") for name in FEEDS}
            )
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        return select_split(self.store.read(), TEST)

    def _keyed_tables(self) -> list[KeyedTable]:
        return [
            self.store.history.totals,
            self.store.history.index,
            self.store.features,
        ]
