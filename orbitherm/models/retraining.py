"""Storage for each window's best model, retrained incrementally as the feature table changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orbitherm.functions.sql import over
from orbitherm.functions.time import BIN
from orbitherm.models import baselines
from orbitherm.models.windows import START_TIME, WINDOW_KEYS, WINDOWS
from orbitherm.operators.chunks import explode_chunks_sql
from orbitherm.operators.resample import spans
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.feeds import CRAFT, TARGET
from orbitherm.sources.keyed import TOMBSTONE_COLUMN, KeyedTable
from orbitherm.sources.storage import materialize

# Key by start bin, because late-arriving rows can shift a craft's first bin and renumber windows.
_KEYS = ["craft_id", "start_bin"]
_INPUT_COLUMNS = ("craft_id", BIN, baselines.PREDICTOR, TARGET)

# Reads the training rows for a materialized table of (`craft_id`, `chunk`) keys.
ChunkReader = Callable[[DataFrame], DataFrame]


class BestModelStore:
    """Stores each window's best closed-form model and the craft spans that define window bounds."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/winners", _KEYS)
        self.spans = KeyedTable(spark, f"{path}/spans", CRAFT)

    def read(self) -> DataFrame:
        """Return a snapshot of the current best models, unaffected by later updates."""
        return self.table.read().selectExpr(
            "craft_id", START_TIME, "model_name", "rmse", "model"
        )

    def update(
        self, label: str, changed_rows: DataFrame, read_chunks: ChunkReader
    ) -> DataFrame:
        """Retrain and return the windows affected by inserted or updated training rows.

        Only chunks near those rows are read, unless all of a craft's windows have shifted.
        """
        bins = changed_rows.selectExpr(*_INPUT_COLUMNS)
        updated_spans = self.spans.upsert(label, lambda: self._grown_spans(bins))
        return self.table.upsert(
            label, lambda: self._changes(bins, updated_spans, read_chunks)
        )

    def _grown_spans(self, bins: DataFrame) -> DataFrame:
        """Return each affected craft's updated span, with its previous span in `former`."""
        incoming_spans = materialize(spans(bins, CRAFT))
        stored_spans = (
            self.spans.lookup(incoming_spans, CRAFT)
            if self.spans.exists()
            else incoming_spans
        )
        previous_spans = stored_spans.selectExpr(
            "craft_id", "struct(first_bin, last_bin) AS former"
        )
        return incoming_spans.join(previous_spans, "craft_id", "left").selectExpr(
            "craft_id",
            "least(first_bin, former.first_bin) AS first_bin",
            "greatest(last_bin, former.last_bin) AS last_bin",
            "former",
        )

    def _changes(
        self, bins: DataFrame, updated_spans: DataFrame, read_chunks: ChunkReader
    ) -> DataFrame:
        craft_spans = updated_spans.drop("former")
        if not self.table.exists():
            return baselines.winners(WINDOWS.assign(bins, craft_spans, CRAFT))

        # A window at a previous span boundary can become complete even if its rows are unchanged.
        old_bounds = (
            "nullif(former.first_bin, first_bin), nullif(former.last_bin, last_bin)"
        )
        boundary_bins = updated_spans.selectExpr(
            "craft_id", f"explode(array({old_bounds})) AS bin"
        )
        nearby_chunks_sql = explode_chunks_sql(
            f"bin - {WINDOWS.length}", f"bin + {WINDOWS.length}"
        )
        nearby_chunks = union_by_name([bins, boundary_bins]).selectExpr(
            "craft_id", nearby_chunks_sql
        )
        shifted_spans = updated_spans.filter(
            f"(former.first_bin - first_bin) % {WINDOWS.step} != 0"
        )
        shifted_chunks = shifted_spans.selectExpr(
            "craft_id", explode_chunks_sql("first_bin", "last_bin")
        )
        previous_spans = updated_spans.select("craft_id", "former")
        chunks = materialize(
            union_by_name([nearby_chunks, shifted_chunks])
            .distinct()
            .join(previous_spans, "craft_id")
        )

        change_flags = bins.selectExpr("craft_id", "bin", "true AS is_changed")
        training_rows = (
            read_chunks(chunks)
            .selectExpr(*_INPUT_COLUMNS)
            .join(change_flags, ["craft_id", "bin"], "left")
        )
        is_existing_window = (
            f"start_bin BETWEEN former.first_bin AND former.last_bin - {WINDOWS.length}"
            f" AND (start_bin - former.first_bin) % {WINDOWS.step} = 0"
        )
        rows_to_refit = (
            WINDOWS.assign(training_rows, craft_spans, CRAFT)
            .join(chunks, ["craft_id", "chunk"])
            .selectExpr("*", f"bool_or(is_changed) {over(WINDOW_KEYS)} AS has_changed")
            .filter(f"has_changed OR NOT ({is_existing_window})")
        )
        return union_by_name(
            [
                baselines.winners(rows_to_refit).selectExpr(
                    "*", f"false AS {TOMBSTONE_COLUMN}"
                ),
                self.table.lookup(shifted_spans, CRAFT).selectExpr(
                    "*", f"true AS {TOMBSTONE_COLUMN}"
                ),
            ]
        )


def compare_best_models(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each window in either snapshot as 'added', 'removed', 'switched' or 'kept'."""
    join_keys = ["craft_id", "start_time"]
    before = old.selectExpr(*join_keys, "model_name AS old_model", "rmse AS old_rmse")
    after = new.selectExpr(*join_keys, "model_name AS new_model", "rmse AS new_rmse")
    change_kind = """CASE
        WHEN old_model IS NULL THEN 'added'
        WHEN new_model IS NULL THEN 'removed'
        WHEN old_model != new_model THEN 'switched'
        ELSE 'kept'
    END AS change_kind"""
    return before.join(after, join_keys, "full").selectExpr(
        *join_keys, change_kind, "old_model", "old_rmse", "new_model", "new_rmse"
    )
