"""Hopping windows with inclusive bounds, anchored at the first bin of each series.

Spark's built-in sliding windows are half-open and share a single anchor. Here each row's windows
are computed arithmetically from its bin, which avoids a range join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orbitherm.operators.chunks import CHUNK_BINS, explode_chunks_sql


@dataclass(frozen=True)
class HoppingWindow:
    """Windows that start every `step` bins and end `length` bins after their start.

    Windows that would extend past the last bin of their series are omitted. Each window belongs
    to the `chunk` in which it starts, and `window_no` is its zero-based index within the series.
    """

    length: int
    step: int

    def windows(self, series_spans: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per window in the given spans, including empty windows."""
        anchors = _anchors(series_spans).repartition(*keys, "chunk")
        return self._starting_between(anchors, "first_bin", "last_bin")

    def assign(
        self,
        df: DataFrame,
        series_spans: DataFrame,
        keys: Sequence[str],
        lookahead: int = 0,
    ) -> DataFrame:
        """Assign each row to every window that contains it or ends up to `lookahead` bins earlier.

        The leading rows of each chunk are replicated to the previous chunk. Every window then fits
        in a single join partition, so per-window operations need no additional shuffle.
        """
        min_start = f"bin - {self.length + lookahead}"
        anchored_df = df.selectExpr("*", explode_chunks_sql(min_start, "bin")).join(
            _anchors(series_spans), [*keys, "chunk"]
        )
        return self._starting_between(anchored_df, min_start, "bin")

    def _starting_between(
        self, anchored_df: DataFrame, min_start: str, max_start: str
    ) -> DataFrame:
        min_start = f"greatest({min_start}, first_bin, chunk * {CHUNK_BINS})"
        max_start = f"least({max_start}, last_bin - {self.length}, (chunk + 1) * {CHUNK_BINS} - 1)"
        first_no = f"int(ceil(({min_start} - first_bin) / {self.step}))"
        last_no = f"int(floor(({max_start} - first_bin) / {self.step}))"
        window_numbers = (
            f"if({first_no} <= {last_no}, sequence({first_no}, {last_no}), NULL)"
        )
        return (
            anchored_df.selectExpr("*", f"explode({window_numbers}) AS window_no")
            .selectExpr("*", f"first_bin + window_no * {self.step}L AS start_bin")
            .drop("first_bin", "last_bin")
        )


def _anchors(series_spans: DataFrame) -> DataFrame:
    return series_spans.selectExpr("*", explode_chunks_sql("first_bin", "last_bin"))
