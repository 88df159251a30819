"""SparkSession setup, with configuration tuned for the jobs."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect results; the library works with any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The feature plan alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, query planning and code generation cost more than execution.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("orbitherm").config(map=SETTINGS)
    if master:
        builder.master(master).config(map=LOCAL_SETTINGS if is_local(master) else {})
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not explicitly set on the session."""
    unset_keys = [key for key in settings if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(master: str) -> bool:
    """Return whether the master URL selects local mode, where all tasks run in a single JVM."""
    return master == "local" or master.startswith("local[")
