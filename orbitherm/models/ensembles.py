"""Per-window training of three tree ensembles, and inference with the saved best models."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orbitherm.functions.numeric import round_for_comparison, root_mean_square
from orbitherm.functions.sql import aliased_columns, over, string_array
from orbitherm.functions.time import timestamp_to_bin
from orbitherm.models.batches import (
    WindowBatch,
    to_list_array,
    map_windows,
    register_pickle_by_value,
    standardise,
)
from orbitherm.models.routing import route_to_runs
from orbitherm.models.trees import EnsembleTrainer, Settings, TreeEnsemble
from orbitherm.models.windows import (
    SEED,
    WINDOW_KEYS,
    WINDOWS,
    feature_vector_sql,
    with_holdout,
)
from orbitherm.operators.chunks import explode_chunks_sql, with_time_chunk
from orbitherm.operators.salting import salted_join
from orbitherm.sources.feeds import TARGET

Learners = Mapping[str, Settings]

# Default candidates, in tie-break order. Larger ensembles are no more accurate on 23 rows.
CANDIDATES = {
    "forest": Settings(n_trees=32, depth=3),
    "boost_a": Settings(n_trees=12, depth=3, learning_rate=0.3, leaf_penalty=1),
    "boost_b": Settings(
        n_trees=24,
        depth=2,
        learning_rate=0.25,
        leaf_penalty=3,
        one_split_per_level=True,
    ),
}

_RUN_KEYS = ["craft_id", "run_no"]

# Saved model schema: scaler statistics, followed by the trees as flattened arrays.
_MODEL_DDL = (
    "struct<mean array<double>, scale array<double>,"
    " feature array<bigint>, threshold array<double>, leaf array<double>>"
)


def winners(window_rows: DataFrame, learners: Learners = CANDIDATES) -> DataFrame:
    """Return the `model_name`, holdout `rmse` and `model` of each window's best candidate.

    Only a run's first model is saved, so `model` is null for windows known to continue a run.
    """
    schema = f"model_name string, rmse double, model {_MODEL_DDL}"
    return map_windows(window_rows, lambda batch: _winners(batch, learners), schema)


def predict_holdout(
    window_rows: DataFrame, learners: Learners = CANDIDATES
) -> DataFrame:
    """Return the predictions behind model selection, one per window, candidate and holdout bin."""
    row_ddl = (
        "struct<bin_start timestamp_ntz, actual double, predictions array<double>>"
    )
    schema = f"winner bigint, held_out array<{row_ddl}>"
    return (
        map_windows(
            window_rows, lambda batch: _predict_holdout_batch(batch, learners), schema
        )
        .selectExpr("*", "inline(held_out)")
        .selectExpr("*", "posexplode(predictions) AS (model_no, predicted)")
        .selectExpr(
            "craft_id",
            "window_no",
            f"{string_array(learners)}[model_no] AS model_name",
            "bin_start",
            "actual",
            "predicted",
            "model_no = winner AS is_winner",
        )
    )


def predict(features: DataFrame, runs: DataFrame, models: DataFrame) -> DataFrame:
    """Route each bin to a run by calendar time and predict with that run's saved model."""
    routed = route_to_runs(
        features, "bin_start", runs.select(*_RUN_KEYS, "start_time"), "run_no"
    )
    chunked = with_time_chunk(routed.filter("run_no IS NOT NULL"))
    return _apply_models(chunked, models, "bin_start").select(
        "craft_id", "bin_start", "run_no", "model_name", "predicted_value"
    )


def score_windows(
    window_rows: DataFrame, runs: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute each window's holdout RMSE for its run's saved model and a training-mean baseline."""
    run_ranges = runs.selectExpr(
        *_RUN_KEYS,
        f"{timestamp_to_bin('start_time')} AS first_start",
        f"{timestamp_to_bin('end_time')} - {WINDOWS.length} AS last_start",
    ).selectExpr("*", explode_chunks_sql("first_start", "last_start"))
    holdout_rows = (
        with_holdout(window_rows)
        .selectExpr(
            "*", f"avg(if(is_holdout, NULL, {TARGET})) {over(WINDOW_KEYS)} AS fit_mean"
        )
        .filter("is_holdout")
        .join(run_ranges, ["craft_id", "chunk"])
        .filter("start_bin BETWEEN first_start AND last_start")
        .selectExpr("*", "start_bin = first_start AS is_first")
    )
    named_models = models.select(*_RUN_KEYS, "model_name", "file_path", "model")
    return (
        _apply_models(
            holdout_rows, named_models, "window_no", "is_first", "fit_mean", TARGET
        )
        .groupBy(
            "craft_id", "window_no", "run_no", "model_name", "file_path", "is_first"
        )
        .agg(
            *aliased_columns(
                n_holdout="int(count(*))",
                rmse=root_mean_square(f"predicted_value - {TARGET}"),
                baseline_rmse=round_for_comparison(
                    root_mean_square(f"fit_mean - {TARGET}")
                ),
            )
        )
    )


def _apply_models(df: DataFrame, models: DataFrame, *kept: str) -> DataFrame:
    """Return the model metadata, `kept` columns and `predicted_value` for each feature row.

    Rows are grouped by run and `chunk` first, so a model is joined once per group, not per row.
    """
    sample_struct = f"struct({', '.join(kept)}, x)"
    vectors = df.selectExpr(*_RUN_KEYS, "chunk", *kept, feature_vector_sql(df))
    grouped = vectors.groupBy(*_RUN_KEYS, "chunk").agg(
        *aliased_columns(samples=f"collect_list({sample_struct})")
    )
    joined = salted_join(grouped, models, _RUN_KEYS, "chunk").drop("chunk")
    register_pickle_by_value(__name__)
    schema_template = joined.selectExpr("*", "inline(samples)", "0D AS predicted_value")
    return joined.mapInArrow(
        _apply_saved, schema_template.drop("samples", "model", "x").schema
    )


def _fit_candidates(
    batch: WindowBatch, learners: Learners
) -> tuple[list[TreeEnsemble], np.ndarray]:
    """Fit each candidate and return the ensembles and their predictions."""
    trainer = EnsembleTrainer(batch.x, batch.y, batch.fit, SEED)
    fitted = [trainer.fit(params) for params in learners.values()]
    return fitted, np.array([ensemble.predict(batch.x) for ensemble in fitted])


def _winners(batch: WindowBatch, learners: Learners) -> dict:
    fitted, predictions = _fit_candidates(batch, learners)
    errors = batch.rmse(predictions, batch.holdout)
    best = errors.argmin(axis=0)
    model_fields = {"mean": batch.mean, "scale": batch.scale}
    for name in TreeEnsemble._fields:
        model_fields[name] = [
            getattr(fitted[model_idx], name)[window]
            for window, model_idx in enumerate(best)
        ]
    columns = [
        to_list_array(
            np.concatenate(field, axis=None), [values.size for values in field]
        )
        for field in model_fields.values()
    ]
    continues_run = pa.array(batch.follows & (best == np.roll(best, 1)))
    return {
        "model_name": pa.array(list(learners)).take(best),
        "rmse": errors.min(axis=0),
        "model": pa.StructArray.from_arrays(
            columns, list(model_fields), mask=continues_run
        ),
    }


def _predict_holdout_batch(batch: WindowBatch, learners: Learners) -> dict:
    _, predictions = _fit_candidates(batch, learners)
    row_predictions = predictions[:, batch.holdout].T
    columns = {
        "bin_start": batch.bin_start[batch.holdout],
        "actual": batch.y[batch.holdout],
        "predictions": to_list_array(
            row_predictions.ravel(), np.full(len(row_predictions), len(learners))
        ),
    }
    holdout_rows = pa.record_batch(columns).to_struct_array()
    return {
        "winner": batch.rmse(predictions, batch.holdout).argmin(axis=0),
        "held_out": to_list_array(holdout_rows, batch.holdout.sum(axis=1)),
    }


def _apply_saved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        predictions = [
            _predict_samples(model, samples.values)
            for model, samples in zip(batch["model"], batch["samples"])
        ]
        parent_indices = np.repeat(
            np.arange(len(batch)), [len(values) for values in predictions]
        )
        model_metadata = batch.drop_columns(["samples", "model"]).take(parent_indices)
        sample_data = pa.RecordBatch.from_struct_array(
            batch["samples"].flatten()
        ).drop_columns("x")
        yield pa.record_batch(
            [
                *model_metadata.columns,
                *sample_data.columns,
                np.concatenate(predictions),
            ],
            names=[
                *model_metadata.schema.names,
                *sample_data.schema.names,
                "predicted_value",
            ],
        )


def _predict_samples(model: pa.StructScalar, samples: pa.StructArray) -> np.ndarray:
    model_fields = {name: values.values.to_numpy() for name, values in model.items()}
    n_trees = len(model_fields["leaf"]) - len(model_fields["feature"])
    ensemble = TreeEnsemble(
        *(model_fields[name].reshape(1, n_trees, -1) for name in TreeEnsemble._fields)
    )
    x = samples.field("x").flatten().to_numpy().reshape(1, len(samples), -1)
    return ensemble.predict(
        standardise(x, model_fields["mean"], model_fields["scale"])
    )[0]
