"""Read and write run metadata: one JSON array per craft, with an entry for each model run."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.concurrency import num_partitions_for_table
from orbitherm.functions.numeric import finite_or_null
from orbitherm.functions.sql import over
from orbitherm.functions.time import format_time, parse_time
from orbitherm.sources.craft_files import (
    limit_listing_parallelism,
    coalesce_scan,
    write_by_craft,
)
from orbitherm.sources.feeds import CRAFT

_ENTRY_DDL = "struct<model_name string, file_path string, start_time string, end_time string, rmse double>"


def write_metadata(runs_df: DataFrame, path: str) -> None:
    """Write each craft's runs, in order, as a JSON array in the partition `craft_id=<id>`.

    Entries are written line by line, so a full document is never held in memory.
    """
    entry_expr = (
        f"to_json(struct(model_name, file_path, {format_time('start_time')} AS start_time,"
        f" {format_time('end_time')} AS end_time, rmse))"
    )
    prefix_expr = f"nvl2(lag(run_no) {over(CRAFT, 'run_no')}, '', '[\\n')"
    suffix_expr = f"nvl2(lead(run_no) {over(CRAFT, 'run_no')}, ',', '\\n]')"
    lines_df = (
        runs_df.repartition(num_partitions_for_table(runs_df), "craft_id")
        .selectExpr(
            "craft_id",
            "run_no",
            f"concat({prefix_expr}, '    ', {entry_expr}, {suffix_expr}) AS line",
        )
        .sortWithinPartitions("craft_id", "run_no")
        .drop("run_no")
    )
    write_by_craft(lines_df, path, "text")


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents written by `write_metadata` as `craft_id` and `body` columns."""
    craft_id_expr = (
        "bigint(regexp_extract(_metadata.file_path, 'craft_id=([^/]+)/[^/]+$', 1))"
    )
    with limit_listing_parallelism(spark):
        # Use binaryFile because the text reader takes several times as long to open a file.
        documents_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return coalesce_scan(
        documents_df.selectExpr(
            f"{craft_id_expr} AS craft_id", "string(content) AS body"
        )
    )


def with_entries(documents_df: DataFrame) -> DataFrame:
    """Parse `body` into `entries`, or null unless it is one complete JSON array of objects.

    Within an entry, invalid timestamps and a non-finite `rmse` become null.
    """
    # On its own, `from_json` would accept a bare object or text after the closing bracket. Append
    # the body's hash as a sentinel, which the body cannot contain, and check that it is parsed next.
    wrapped_expr = """concat('[', body, ', [{"file_path": "', seal, '"}]]')"""
    parsed_expr = f"from_json({wrapped_expr}, 'array<array<{_ENTRY_DDL}>>', map('allowSingleQuotes', 'false'))"
    is_well_formed = (
        "get(get(parsed, 1), 0).file_path = seal"
        " AND forall(get(parsed, 0), entry -> entry IS NOT NULL)"
    )
    clean_entry_expr = (
        "struct(entry.model_name AS model_name, entry.file_path AS file_path,"
        f" {parse_time('entry.start_time')} AS start_time,"
        f" {parse_time('entry.end_time')} AS end_time, {finite_or_null('entry.rmse')} AS rmse)"
    )
    hashed_df = documents_df.selectExpr("*", "sha2(body, 256) AS seal")
    return hashed_df.selectExpr(
        "craft_id", "seal", f"{parsed_expr} AS parsed"
    ).selectExpr(
        "craft_id",
        f"if({is_well_formed}, transform(parsed[0], entry -> {clean_entry_expr}), NULL) AS entries",
    )


def parse_runs(documents_df: DataFrame) -> DataFrame:
    """Return one row per entry with a valid `start_time`; `entry_no` numbers all entries from 1."""
    return (
        with_entries(documents_df)
        .selectExpr("craft_id", "posexplode_outer(entries) AS (index, entry)")
        .selectExpr("craft_id", "index + 1 AS entry_no", "entry.*")
        .filter("start_time IS NOT NULL")
    )


def find_unreadable_documents(documents_df: DataFrame) -> DataFrame:
    """Return the `craft_id` of each malformed document."""
    return with_entries(documents_df).filter("entries IS NULL").select("craft_id")
