"""Anomaly detection on the residuals between measured and predicted heater current."""

from pyspark.sql import DataFrame

from orbitherm.functions.numeric import TOLERANCE
from orbitherm.functions.sql import aliased_columns
from orbitherm.functions.time import BIN, bin_to_timestamp
from orbitherm.operators.chunks import repartition_by_chunk
from orbitherm.operators.medians import compute_medians
from orbitherm.operators.numbering import with_row_numbers
from orbitherm.operators.salting import salted_join
from orbitherm.sources.feeds import CRAFT
from orbitherm.sources.storage import materialize

# Converts the median absolute deviation (MAD) to a standard deviation for normally distributed data.
MAD_SCALE_FACTOR = 1.4826


def detect_episodes(predictions_df: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Return one row per craft and run of consecutive anomalous bins, all 'high' or all 'low'.

    `predictions_df` must have `predicted_value` and `actual`; a null `actual` ends an episode. A
    bin is anomalous if its residual is more than `z_threshold` scaled MADs from its craft's median
    residual. The MAD is robust to outliers, so the anomalies themselves do not inflate the cutoff.
    """
    errors_df = predictions_df.selectExpr(
        *CRAFT, BIN, "actual - predicted_value AS residual"
    )
    residuals_df = materialize(errors_df.filter("residual IS NOT NULL"))
    with_median_df = salted_join(
        residuals_df,
        compute_medians(residuals_df, CRAFT, "residual", "usual"),
        CRAFT,
        "bin",
    )
    deviations_df = materialize(
        with_median_df.selectExpr("*", "residual - usual AS deviation")
    )
    anomalies_df = (
        salted_join(
            deviations_df,
            compute_medians(deviations_df, CRAFT, "abs(deviation)", "mad"),
            CRAFT,
            "bin",
        )
        .filter(
            f"abs(deviation) > {z_threshold} * ({MAD_SCALE_FACTOR} * mad) + {TOLERANCE}"
        )
        .selectExpr("*", "if(deviation > 0, 'high', 'low') AS direction")
    )
    keys = [*CRAFT, "direction"]
    time_exprs = {
        "start_time": bin_to_timestamp("min(bin)"),
        "end_time": bin_to_timestamp("max(bin) + 1"),
    }
    metric_exprs = {
        "n_bins": "count(*)",
        "mean_residual": "avg(residual)",
        "peak_deviation": "max(abs(deviation))",
    }
    return (
        with_row_numbers(
            repartition_by_chunk(materialize(anomalies_df), keys), keys, "bin"
        )
        .groupBy(*keys, *aliased_columns(episode="bin - row_no"))
        .agg(*aliased_columns(**time_exprs, **metric_exprs))
        .select(*CRAFT, *time_exprs, "direction", *metric_exprs)
    )
