"""Ingestion stage: load a CSV delivery into twelve staged tables, one per feed and split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orbitherm.concurrency import map_concurrently
from orbitherm.features.layout import extra_column_name
from orbitherm.functions.sql import aliased_columns, string_array
from orbitherm.notices import report_warning_rows
from orbitherm.plans.workspace import Stage, Workspace
from orbitherm.sources.delivery import HAS_KNOWN_FEED_AND_SPLIT, Delivery
from orbitherm.sources.delivery_folder import DeliveryFolder
from orbitherm.sources.feeds import (
    FEEDS,
    TARGET,
    TRAIN,
    Feeds,
    MissingColumnError,
    check_feed_tables,
    read_feeds,
)
from orbitherm.sources.staging import StagedTables, stage_delivery
from orbitherm.sources.typed_tables import ExtraFeature, TypedTables, write_typed_tables

_ADOPTED_FOLDER = "_ADOPTED_FOLDER"


def ingest(
    workspace: Workspace, delivery: Delivery | DeliveryFolder, all_columns: bool = False
) -> StagedTables:
    """Replace all staged tables atomically. With `all_columns`, also write typed tables.

    Malformed lines are quarantined. Missing files and files with an unknown feed or split are
    skipped and reported. Craft whose files lack a required column are also reported.
    """
    with workspace.attempt(Stage.INGESTION, all_columns=all_columns) as version:
        for part in delivery.parts():
            stage_delivery(part, version)
        staged = StagedTables([version])
        files = staged.files()
        tables = files.groupBy("feed", "split").agg(
            *aliased_columns(absent="every(absent)")
        )
        warning_dfs = {
            "Absent files": files.filter("absent").select("file_path"),
            "Unplaced files": files.filter(f"NOT {HAS_KNOWN_FEED_AND_SPLIT}").select(
                "file_path", "feed", "split"
            ),
            "Tables whose files are all absent": tables.filter("absent").drop("absent"),
            "Craft that lack required columns": _find_missing_columns(
                files, "craft_id", "feed", "split"
            ),
        }
        map_concurrently(
            version.spark,
            lambda message: report_warning_rows(warning_dfs[message], message, version),
            warning_dfs,
        )
        if all_columns:
            write_typed_tables(version)
    return staged


def adopt(workspace: Workspace, data_dir: str) -> None:
    """Complete ingestion by registering existing Parquet feed tables, without copying them."""
    with workspace.attempt(Stage.INGESTION, all_columns=False) as version:
        version.write_text(_ADOPTED_FOLDER, data_dir)


def check_required_columns(workspace: Workspace, splits: Sequence[str]) -> None:
    """Raise if a staged table is missing a required column, which would otherwise be read as null.

    For CSV input, a column is missing if the table has headers and none of them includes it.
    """
    version = workspace.output(Stage.INGESTION)
    if version.has(_ADOPTED_FOLDER):
        check_feed_tables(workspace.spark, version.read_text(_ADOPTED_FOLDER))
        return
    files = (
        StagedTables([version])
        .files()
        .filter(f"array_contains({string_array(splits)}, split)")
    )
    errors = [
        f"{feed} ({split}) lacks the required columns {', '.join(missing_cols)}"
        for feed, split, missing_cols in sorted(
            _find_missing_columns(files, "feed", "split").collect()
        )
    ]
    if errors:
        raise MissingColumnError("; ".join(errors))


def read_staged_feeds(workspace: Workspace) -> Feeds:
    """Read the six feeds from the latest completed ingestion."""
    version = workspace.output(Stage.INGESTION)
    if version.has(_ADOPTED_FOLDER):
        return read_feeds(workspace.spark, version.read_text(_ADOPTED_FOLDER))
    return StagedTables([version]).feeds()


def load_typed_tables(workspace: Workspace) -> TypedTables:
    """Load typed tables from the latest completed ingestion, which must have used `all_columns`."""
    return TypedTables(workspace.output(Stage.INGESTION))


def read_feeds_with_extra_features(
    workspace: Workspace,
) -> tuple[Feeds, list[ExtraFeature]]:
    """Return the six typed feeds with their extra features, and the list of those features."""
    tables = load_typed_tables(workspace)
    extra_features = tables.further_features()
    columns_by_feed = {feed: {} for feed in FEEDS}
    for index, (feed, name) in enumerate(extra_features):
        columns_by_feed[feed][extra_column_name(index)] = name
    return {
        feed: tables.feed(feed, columns_by_feed[feed]) for feed in FEEDS
    }, extra_features


def find_craft_with_target(workspace: Workspace) -> DataFrame | None:
    """Return the craft whose training data has the target column; None means all craft."""
    version = workspace.output(Stage.INGESTION)
    if version.has(_ADOPTED_FOLDER):
        return None
    has_target = (
        f"feed = 'power' AND split = '{TRAIN}' AND array_contains(header, '{TARGET}')"
    )
    return (
        StagedTables([version]).files().filter(has_target).select("craft_id").distinct()
    )


def _find_missing_columns(files: DataFrame, *keys: str) -> DataFrame:
    """Find file groups with required columns missing from every header, listed in `lacking`."""
    cases = (
        f"WHEN '{name}' THEN {string_array(feed.required)}"
        for name, feed in FEEDS.items()
    )
    required_sql = f"CASE feed {' '.join(cases)} END"
    present_sql = f"flatten(collect_set(array_intersect({required_sql}, header)))"
    return (
        files.filter(f"{HAS_KNOWN_FEED_AND_SPLIT} AND header IS NOT NULL")
        .filter(f"feed != 'power' OR split = '{TRAIN}'")
        .groupBy(*keys)
        .agg(*aliased_columns(lacking=f"array_except({required_sql}, {present_sql})"))
        .filter("size(lacking) > 0")
    )
