"""Warning reports for data that a job skips."""

import logging
import re

from pyspark.sql import DataFrame

from orbitherm.sources.storage import Folder, scratch_dir

log = logging.getLogger("orbitherm")

_NOTICES_DIR = "_notices"


def report_warning_rows(
    df: DataFrame, description: str, output: Folder | None = None
) -> None:
    """If `df` has rows, save them and log their count, the minimum row as an example, and the path.

    Rows are written alongside the job's `output` if given, or to a scratch directory otherwise.
    """
    count, example = df.selectExpr("count(*)", "to_json(min(struct(*)))").first()
    if count:
        spark = df.sparkSession
        name = re.sub(r"\W+", "_", description.lower())
        path = (
            f"{output.path}/{_NOTICES_DIR}/{name}"
            if output
            else scratch_dir(spark, name)
        )
        df.write.parquet(path)
        log.warning(
            "%s: %d, such as %s; all are in %s", description, count, example, path
        )


def read_notices(output: Folder) -> dict[str, DataFrame]:
    """Read the tables that `report_warning_rows` wrote alongside `output`, keyed by name."""
    folder = Folder(output.spark, f"{output.path}/{_NOTICES_DIR}")
    return {
        name: output.spark.read.parquet(f"{folder.path}/{name}")
        for name in folder.names()
    }
