"""Runs: sequences of a craft's consecutive windows that share the same best model type."""

from pyspark.sql import DataFrame

from orbitherm.functions.sql import aliased_columns
from orbitherm.functions.time import bin_to_timestamp
from orbitherm.models.windows import WINDOWS
from orbitherm.operators.chunks import repartition_by_chunk
from orbitherm.operators.numbering import with_run_numbers
from orbitherm.sources.feeds import CRAFT


def group_into_runs(best_models: DataFrame) -> DataFrame:
    """Return one row per run, with the `window_no` and `rmse` of its first (saved) model.

    `ref_rmse` is the RMSE of the window that ended the run: the next run's first window or, for a
    craft's final run, its own last window.
    """
    errors = best_models.select(
        "craft_id", "window_no", "start_bin", "model_name", "rmse"
    )
    # Also emit each window under the previous run, which takes `ref_rmse` from the earliest one.
    current_and_previous_run = (
        "stack(2, run_no, true, run_no - 1, false) AS (run_no, own)"
    )
    runs = (
        with_run_numbers(
            repartition_by_chunk(errors, CRAFT, "window_no"),
            CRAFT,
            "window_no",
            "model_name",
        )
        .selectExpr("* EXCEPT (run_no)", current_and_previous_run)
        .filter("run_no > 0")
        .groupBy("craft_id", "run_no")
    )
    return runs.agg(
        *aliased_columns(
            model_name="min_by(model_name, window_no)",
            start_time=bin_to_timestamp("min(start_bin)"),
            end_time=bin_to_timestamp(
                f"max(start_bin) FILTER (WHERE own) + {WINDOWS.length}"
            ),
            n_windows="count_if(own)",
            rmse="min_by(rmse, window_no)",
            ref_rmse=(
                "coalesce(min_by(rmse, window_no) FILTER (WHERE NOT own), max_by(rmse, window_no))"
            ),
            window_no="min(window_no)",
        )
    )
