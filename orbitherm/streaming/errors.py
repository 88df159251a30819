"""Compute daily errors from prediction and measurement streams that may arrive in any order."""

from pyspark.sql import DataFrame

from orbitherm.features.totals import mean_of, sum_and_count, with_bin
from orbitherm.functions.numeric import root_mean_square
from orbitherm.functions.sql import aliased_columns
from orbitherm.functions.time import BINS_PER_DAY, timestamp_to_bin
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.feeds import TARGET, TEST
from orbitherm.sources.keyed import KeyedTable, TotalsTable
from orbitherm.sources.predictions import get_valid_predictions
from orbitherm.streaming.job import StreamJob

_DAY_KEYS = ["craft_id", "day"]


class PredictionErrors(StreamJob):
    """Computes daily errors per craft, over bins that have both a prediction and a measurement.

    The streams are unioned and aggregated to one totals row per bin, which avoids buffering them
    for a stream-stream join. Each batch recomputes only the affected days.
    """

    def __init__(self, prediction_lines: DataFrame, samples: DataFrame, path: str):
        predicted = get_valid_predictions(prediction_lines).selectExpr(
            "craft_id", f"{timestamp_to_bin('predicted_at')} AS bin", "predicted_value"
        )
        measured = with_bin(samples.filter(f"split = '{TEST}'")).select(
            "craft_id", "bin", TARGET
        )
        combined = union_by_name([predicted, measured]).selectExpr(
            "*", f"floor(bin / {BINS_PER_DAY}) AS day"
        )
        super().__init__(combined, path)
        self.totals = TotalsTable(self.spark, f"{path}/totals", [*_DAY_KEYS, "bin"])
        self.days = KeyedTable(self.spark, f"{path}/days", _DAY_KEYS)

    def apply(self, batch: DataFrame, label: str) -> None:
        aggregations = aliased_columns(**sum_and_count("predicted_value", TARGET))
        updated_totals = self.totals.add(
            label, batch.groupBy(*self.totals.keys).agg(*aggregations)
        )
        self.days.upsert(
            label,
            lambda: _compute_daily_errors(
                self.totals.lookup(updated_totals, _DAY_KEYS)
            ),
        )

    def result(self) -> DataFrame:
        bin_date = "date_from_unix_date(int(day)) AS bin_date"
        return self.days.read().selectExpr(
            "craft_id", bin_date, "n_bins", "rmse", "max_abs_error"
        )


def _compute_daily_errors(totals: DataFrame) -> DataFrame:
    return (
        totals.selectExpr(
            *_DAY_KEYS, f"{mean_of('predicted_value')} - {mean_of(TARGET)} AS error"
        )
        .filter("error IS NOT NULL")
        .groupBy(*_DAY_KEYS)
        .agg(
            *aliased_columns(
                n_bins="count(*)",
                rmse=root_mean_square("error"),
                max_abs_error="max(abs(error))",
            )
        )
    )
