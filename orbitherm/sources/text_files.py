"""Read text files as lines, with line numbers and each file's header.

Spark reads a large file in splits, and a split has no access to the file's header or the number of
preceding lines. The first scan aggregates each split to one summary row, and the second scan
broadcast-joins these summaries to the lines. The lines are never persisted or shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from orbitherm.concurrency import limit_split_size
from orbitherm.functions.sql import PRECEDING_ROWS, aliased_columns, over, quoted
from orbitherm.session import unless_set
from orbitherm.sources.craft_files import limit_listing_parallelism
from orbitherm.sources.storage import Folder

_SPLIT_KEYS = ["uri", "offset", "length"]
_SCHEME_AND_HOST = quoted("^[^:/]+:(//[^/]*)?")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_IS_EMPTY = r"text IN ('', '\r')"
_FINAL_CR = quoted(r"\r\z")
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SPLIT_BYTES = 32 << 20


def relative_path_sql(folder: Folder, uri: str) -> str:
    """Return SQL that converts a `uri` from Spark's file metadata to a path relative to `folder`."""
    path = f"url_decode(replace(regexp_replace({uri}, {_SCHEME_AND_HOST}, ''), '+', '%2B'))"
    return f"substring({path}, {len(folder.absolute_path()) + 2})"


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep split boundaries the same for all scans in the block, even if executors scale."""
    min_partitions_conf = {_MIN_PARTITIONS_KEY: spark.sparkContext.defaultParallelism}
    with unless_set(spark, min_partitions_conf), limit_split_size(spark, _SPLIT_BYTES):
        yield


class TextFiles:
    """Reads text files in a folder. Their split summaries must be small enough to broadcast."""

    def __init__(self, folder: Folder, names: Sequence[str]):
        self._folder = folder
        paths = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", f"{folder.path}/{name}") for name in names
        ]
        with limit_listing_parallelism(folder.spark):
            lines = folder.spark.read.text(paths, lineSep="\n")
        self._lines = lines.selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS offset",
            "_metadata.file_block_length AS length",
            "_metadata.file_size AS file_size",
            "monotonically_increasing_id() AS line_id",
            "value AS text",
        )

    def splits(self) -> DataFrame:
        """Return one summary row per file split that contains at least one line.

        Each row has the file's `name`, non-empty line count (`n_nonempty`) and first non-empty line
        (`head`), and the line count of earlier splits (`n_before`). `lines_of` uses the other columns.
        """
        file_window = over(["uri"])
        lacks_final_newline = f"sum(n_bytes) {file_window} > file_size"
        summaries = self._lines.groupBy(*_SPLIT_KEYS).agg(
            *aliased_columns(
                # collect_set makes Spark use hash aggregation, which avoids sorting the lines.
                file_size="collect_set(file_size)[0]",
                first_id="min(line_id)",
                last_id="max(line_id)",
                n_lines="count(*)",
                n_empty=f"count_if({_IS_EMPTY})",
                n_bytes="sum(octet_length(text) + 1)",
                own_top=f"min(if({_IS_EMPTY}, NULL, struct(offset, line_id, text)))",
            )
        )
        return summaries.selectExpr(
            "*",
            f"min(own_top) {file_window} AS top",
            f"if({lacks_final_newline}, max_by(last_id, offset) {file_window}, NULL) AS unended_id",
        ).selectExpr(
            f"{relative_path_sql(self._folder, 'uri')} AS name",
            f"{_strip_line_ending_sql('top.text', 'top.line_id')} AS head",
            f"coalesce(sum(n_lines) {over(['uri'], 'offset', PRECEDING_ROWS)}, 0) AS n_before",
            f"sum(n_lines - n_empty) {file_window} AS n_nonempty",
            *_SPLIT_KEYS,
            "first_id",
            "last_id",
            "unended_id",
            "top.line_id AS head_id",
        )

    def lines_of(self, splits: DataFrame) -> DataFrame:
        """Return each split's lines as `line_no` (1-based) and `raw_line`, excluding the header.

        The job fails if a line falls outside the range recorded for its split by the first scan.
        """
        file_changed_error = "raise_error(uri || ' changed, or was split otherwise, while it was being read')"
        return (
            self._lines.join(broadcast(splits), _SPLIT_KEYS, "left")
            .filter(
                f"if(line_id BETWEEN first_id AND last_id, line_id != head_id, {file_changed_error})"
            )
            .selectExpr(
                *splits.columns,
                "n_before + line_id - first_id + 1 AS line_no",
                f"{_strip_line_ending_sql('text', 'line_id')} AS raw_line",
            )
        )


def _strip_line_ending_sql(text: str, line_id: str) -> str:
    """Return SQL that strips a trailing CR only if it is part of a CRLF line ending."""
    ends_with_crlf = (
        f"endswith({text}, '\\r') AND {line_id} IS DISTINCT FROM unended_id"
    )
    return f"if({ends_with_crlf}, regexp_replace({text}, {_FINAL_CR}, ''), {text})"
