"""Preprocessing stage: build the training and test feature tables from the staged feeds."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from orbitherm.concurrency import meanwhile
from orbitherm.features.layout import FEATURES, EXTRA_FEATURES, TABLE_SCHEMA
from orbitherm.features.table import build_features, select_split
from orbitherm.notices import report_warning_rows
from orbitherm.plans import ingestion
from orbitherm.plans.workspace import Stage, Workspace, read_settings
from orbitherm.sources.feeds import (
    SPLITS,
    TARGET,
    filter_splits,
    find_out_of_range_times,
)
from orbitherm.sources.storage import Version

_FEATURE_NAMES = "_FEATURE_NAMES"


def preprocess(
    workspace: Workspace,
    splits: Sequence[str] = SPLITS,
    carry_commands: bool = True,
    all_columns: bool = False,
) -> Version:
    """Rebuild the feature tables for the given splits in a single query plan.

    With `all_columns`, every extra numeric column in the angle, pointing and orbit files also
    becomes a feature. Splits may be built in separate calls with the same settings; the stage is
    marked complete once both are written. Read in filename order, each table is sorted by craft
    and time.
    """
    settings = {"carry_commands": carry_commands, "all_columns": all_columns}
    version = workspace.unfinished(Stage.PREPROCESSING, **settings)
    if version is None or not _is_missing_only(version, splits):
        version = workspace.begin(Stage.PREPROCESSING, **settings)
    for split in splits:
        version.write_text(f"_BEGUN_{split}", "")

    ingestion.check_required_columns(workspace, splits)
    if all_columns:
        feeds, extra_features = ingestion.read_feeds_with_extra_features(workspace)
    else:
        feeds, extra_features = ingestion.read_staged_feeds(workspace), []
    if not version.has(_FEATURE_NAMES):
        version.write_text(
            _FEATURE_NAMES, json.dumps([*FEATURES, *map(".".join, extra_features)])
        )

    feeds = filter_splits(feeds, *splits)
    message = f"Rows of {' and '.join(splits)} outside the years 1 to 9999"
    with meanwhile(
        workspace.spark,
        lambda: report_warning_rows(find_out_of_range_times(feeds), message, version),
    ):
        sort_cols = ["split", "craft_id", "bin_start"]
        features = build_features(feeds, carry_commands)
        sorted_df = features.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        sorted_df.write.mode("append").partitionBy("split").parquet(
            f"{version.path}/features"
        )

    for split in splits:
        version.write_text(f"_WRITTEN_{split}", "")
    if _is_missing_only(version, ()):
        version.mark_complete()
    return version


def read_latest_features(workspace: Workspace, split: str) -> DataFrame:
    """Read a split's feature table from the latest completed preprocessing version."""
    return read_features(workspace.output(Stage.PREPROCESSING), split)


def feature_names(workspace: Workspace) -> list[str]:
    """Return the latest feature names in order. Extra features are named `<feed>.<header name>`."""
    return json.loads(workspace.output(Stage.PREPROCESSING).read_text(_FEATURE_NAMES))


def read_features(version: Version, split: str) -> DataFrame:
    """Read a split's feature table from a version written by `preprocess`."""
    extra_field_ddl = (
        f"{EXTRA_FEATURES} array<double>, "
        if read_settings(version).get("all_columns")
        else ""
    )
    schema = TABLE_SCHEMA.replace(TARGET, extra_field_ddl + TARGET)
    return select_split(
        version.spark.read.schema(schema).parquet(f"{version.path}/features"), split
    )


def _is_missing_only(version: Version, splits: Sequence[str]) -> bool:
    """Return whether none of `splits` has been started and all other splits are written."""
    return all(
        (
            not version.has(f"_BEGUN_{split}")
            if split in splits
            else version.has(f"_WRITTEN_{split}")
        )
        for split in SPLITS
    )
