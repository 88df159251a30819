"""Schemas and readers for the six telemetry feeds and the other input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orbitherm.concurrency import map_concurrently
from orbitherm.functions.sql import quoted
from orbitherm.functions.time import is_late, is_valid_epoch_ms
from orbitherm.operators.stack import union_by_name

TRAIN, TEST = "train", "test"
SPLITS = (TRAIN, TEST)

CRAFT = ("craft_id",)

# A series is all the telemetry from one craft for one split.
SERIES = ("craft_id", "split")

ANGLES = ("sa", "sx", "sy", "sz")
ORBIT_COLUMNS = ("sunmars_km", "earth_range_km", "sun_earth_deg", "eclipse_min")
POWER_LINES = ("npwd2372", "npwd9104", "npwd9230", "npwd9517")
TARGET = "npwd2372"

Feeds = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Feed:
    """A feed's table name, column types (time column first) and required columns."""

    table: str
    columns: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def time(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


FEEDS = {
    "saaf": Feed(
        "saaf",
        {"ut_ms": "bigint", **dict.fromkeys(ANGLES, "double")},
        ("ut_ms", *ANGLES),
    ),
    "dmop": Feed(
        "dmop",
        {"ut_ms": "bigint", "subsystem": "string"},
        ("ut_ms", "subsystem"),
    ),
    "ftl": Feed(
        "ftl",
        {
            "utb_ms": "bigint",
            "ute_ms": "bigint",
            "point_type": "string",
            "flagcomms": "boolean",
        },
        ("utb_ms", "ute_ms", "point_type", "flagcomms"),
    ),
    "evtf": Feed(
        "evtf",
        {"ut_ms": "bigint", "description": "string"},
        ("ut_ms", "description"),
    ),
    "ltdata": Feed(
        "ltdata",
        {"ut_ms": "bigint", **dict.fromkeys(ORBIT_COLUMNS, "double")},
        ("ut_ms", "sunmars_km"),
    ),
    "power": Feed(
        "power_samples",
        {"ut_ms": "bigint", **dict.fromkeys(POWER_LINES, "double")},
        ("ut_ms", TARGET),
    ),
}

# The feeds used to build features; the sixth feed holds the target.
CONTEXT_FEEDS = ("saaf", "dmop", "ftl", "evtf", "ltdata")

TABLE_SCHEMAS = {
    **{
        feed.table: f"craft_id bigint, split string, {feed.ddl}, received_at timestamp_ntz"
        for feed in FEEDS.values()
    },
    "csv_files": (
        "file_id bigint, craft_id bigint, feed string, split string, file_path string,"
        " body string, received_at timestamp_ntz"
    ),
    "prior_metadata": "craft_id bigint, body string",
    "prior_predictions": "craft_id bigint, time_text string, predicted_value double",
    "view_requests": (
        "request_id bigint, craft_id bigint, start_date date, end_date date, angle string"
    ),
}


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Fail fast with `MissingColumnError` if `df` is missing any of `columns`."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnError(
            f"{table} lacks the required columns {', '.join(missing_columns)}"
        )


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_feed(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    """Read all rows of one feed."""
    return read_table(spark, data_dir, FEEDS[feed_name].table)


def read_feeds(
    spark: SparkSession, data_dir: str, feed_names: Iterable[str] = tuple(FEEDS)
) -> Feeds:
    """Read the given feeds into a mapping keyed by feed name."""
    return {name: read_feed(spark, data_dir, name) for name in feed_names}


def check_feed_tables(spark: SparkSession, data_dir: str) -> None:
    """Raise if a feed table lacks a required column, which its declared schema would read as null."""

    def validate_feed(feed: Feed) -> None:
        stored_df = spark.read.parquet(table_path(data_dir, feed.table))
        require_columns(stored_df, (*SERIES, *feed.required), feed.table)

    map_concurrently(spark, validate_feed, FEEDS.values())


def filter_splits(feeds: Feeds, *splits: str) -> Feeds:
    """Filter each feed to the given splits."""
    split_filter = f"split IN ({', '.join(map(quoted, splits))})"
    return {name: df.filter(split_filter) for name, df in feeds.items()}


def find_out_of_range_times(feeds: Feeds) -> DataFrame:
    """Return `feed`, series keys and `time_ms` for rows whose year is out of range for binning."""
    return union_by_name(
        df.selectExpr(f"'{name}' AS feed", *SERIES, f"{FEEDS[name].time} AS time_ms")
        for name, df in feeds.items()
    ).filter(f"NOT {is_valid_epoch_ms('time_ms')}")


def split_by_lateness(feeds: Feeds) -> tuple[Feeds, Feeds]:
    """Split the feeds into on-time rows (received within a day of event time) and late rows."""
    late_filters = {name: is_late(FEEDS[name].time) for name in feeds}
    return (
        {name: df.filter(f"NOT {late_filters[name]}") for name, df in feeds.items()},
        {name: df.filter(late_filters[name]) for name, df in feeds.items()},
    )
