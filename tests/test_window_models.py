"""Test per-window models against brute-force references and check their holdout accuracy."""

import math
import random
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle

from orbitherm.features.layout import FEATURE_COLUMNS
from orbitherm.models import ensembles
from orbitherm.models.batches import register_pickle_by_value
from orbitherm.models.trees import EnsembleTrainer, Settings
from orbitherm.models.windows import MAX_ROWS, SEED, holdout_positions, explode_windows
from orbitherm.plans import testing
from orbitherm.plans.preprocessing import read_latest_features
from orbitherm.plans.training import score_saved_models, load_saved_models
from orbitherm.queries.inputs import create_trained_workspace
from orbitherm.queries.stages import score_test_predictions, train_window_ensembles
from orbitherm.queries.windows import window_ensemble_holdout, window_ridge_scores
from orbitherm.sources.feeds import TARGET, TEST, TRAIN
from tests.support import assert_same_rows, to_matrix, rmse, run_reference_query

WINDOW_KEYS = ["craft_id", "window_no"]
CANDIDATE_NAMES = list(ensembles.CANDIDATES)


def test_standard_window_has_six_fixed_holdout_positions():
    assert holdout_positions(29) == [8, 9, 12, 16, 22, 27]


@pytest.mark.parametrize("n_rows", range(2, MAX_ROWS + 1))
def test_holdout_split_matches_seeded_mersenne_twister_shuffle(n_rows):
    state = [SEED]
    for index in range(1, 624):
        state.append((1812433253 * (state[-1] ^ state[-1] >> 30) + index) % 2**32)
    rng = random.Random()
    rng.setstate((3, (*state, 624), None))
    positions = list(range(n_rows))
    for i in range(n_rows - 1, 0, -1):
        while (j := rng.getrandbits(32) % 2 ** i.bit_length()) > i:
            pass
        positions[i], positions[j] = positions[j], positions[i]
    assert holdout_positions(n_rows) == sorted(positions[: math.ceil(n_rows / 5)])


@pytest.fixture(scope="module")
def random_windows():
    rng = np.random.default_rng(0)
    x = np.concatenate(
        [rng.normal(size=(12, 29, 3)), rng.integers(0, 2, (12, 29, 3))], axis=2
    )
    y = np.sin(x[:, :, 0]) + x[:, :, 3] + rng.normal(0, 0.1, (12, 29))
    train_mask = rng.random((12, 29)) < 0.8
    x[0], y[1], train_mask[2] = 1, 0.3, np.arange(29) == 4
    return x, y, train_mask


def test_tree_selects_best_split_at_every_node(random_windows):
    def brute_force_sse(x, y, depth):
        split_masks = [
            column <= threshold
            for column in x.T
            for threshold in np.unique(column)[:-1]
        ]
        if not depth or not split_masks:
            return y.var() * len(y)
        left_mask = min(
            split_masks, key=lambda m: y[m].var() * m.sum() + y[~m].var() * (~m).sum()
        )
        return sum(
            brute_force_sse(x[mask], y[mask], depth - 1)
            for mask in (left_mask, ~left_mask)
        )

    x, y, train_mask = random_windows
    predictions = (
        EnsembleTrainer(x, y, train_mask, SEED)
        .fit(Settings(1, 3, learning_rate=1))
        .predict(x)
    )
    expected = [
        brute_force_sse(x[w, train_mask[w]], y[w, train_mask[w]], 3)
        for w in range(len(x))
    ]
    assert np.sum((predictions - y) ** 2, axis=1, where=train_mask) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("name", CANDIDATE_NAMES)
def test_trees_depend_only_on_training_rows_of_their_window(random_windows, name):
    x, y, train_mask = random_windows
    batched_predictions = (
        EnsembleTrainer(x, y, train_mask, SEED)
        .fit(ensembles.CANDIDATES[name])
        .predict(x)
    )
    for w in range(len(x)):
        window = slice(w, w + 1)
        perturbed = np.where(train_mask[window, :, None], x[window], 99), np.where(
            train_mask[window], y[window], -99
        )
        single_model = EnsembleTrainer(*perturbed, train_mask[window], SEED).fit(
            ensembles.CANDIDATES[name]
        )
        assert (single_model.predict(x[window]) == batched_predictions[window]).all()


def test_task_functions_unpickle_without_package_installed(tmp_path):
    register_pickle_by_value(ensembles.__name__)
    code = "import pickle, sys; sys.modules['orbitherm'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps([ensembles._winners, ensembles._apply_saved])
    subprocess.run(
        [sys.executable, "-c", code], input=payload, cwd=tmp_path, check=True
    )


def test_ridge_matches_primal_solution(spark, either_dir):
    expected = []
    for key, window_pdf in run_reference_query(
        "window_scaled_features", either_dir
    ).groupby(WINDOW_KEYS):
        x = np.column_stack(
            [np.ones(len(window_pdf)), to_matrix(window_pdf, FEATURE_COLUMNS)]
        )
        y = window_pdf[TARGET].to_numpy()
        train = ~window_pdf.is_holdout.to_numpy()
        weights = np.linalg.solve(
            x[train].T @ x[train] + np.diag([0] + [1] * 88), x[train].T @ y[train]
        )
        residuals = x @ weights - y
        expected.append(
            (*key, train.sum(), rmse(residuals[train]), rmse(residuals[~train]))
        )
    actual = window_ridge_scores(spark, either_dir).toPandas().sort_values(WINDOW_KEYS)
    np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-8)


@pytest.fixture(scope="module")
def members(either_dir) -> pd.DataFrame:
    features = run_reference_query("preprocess_train_features", either_dir)
    return run_reference_query("window_holdout_split", either_dir).merge(features)


@pytest.fixture(scope="module")
def held_out(spark, either_dir) -> pd.DataFrame:
    return window_ensemble_holdout(spark, either_dir).toPandas()


@pytest.fixture(scope="module")
def errors(held_out) -> pd.DataFrame:
    residuals = held_out.assign(miss=held_out.predicted - held_out.actual)
    return residuals.pivot_table("miss", WINDOW_KEYS, "model_name", aggfunc=rmse)[
        CANDIDATE_NAMES
    ]


@pytest.fixture(scope="module")
def workspace(spark, either_dir):
    return create_trained_workspace(spark, either_dir, "ensembles")


def test_models_predict_all_holdout_bins_and_forest_stays_in_training_range(
    members, held_out
):
    target_ranges = (
        members[~members.is_holdout].groupby(WINDOW_KEYS)[TARGET].agg(["min", "max"])
    )
    joined = held_out.merge(members[members.is_holdout]).join(
        target_ranges, WINDOW_KEYS
    )
    assert (
        len(joined) == len(held_out) == len(CANDIDATE_NAMES) * members.is_holdout.sum()
    )
    np.testing.assert_allclose(joined.actual, joined[TARGET])
    forest_rows = joined[joined.model_name == "forest"]
    assert forest_rows.predicted.between(
        forest_rows["min"] - 1e-12, forest_rows["max"] + 1e-12
    ).all()


def test_selects_model_with_lowest_rmse(held_out, errors):
    best_models = held_out[held_out.is_winner].groupby(WINDOW_KEYS).model_name.agg(set)
    assert best_models.tolist() == [{name} for name in errors.idxmin(axis=1)]


def test_runs_group_consecutive_windows_with_same_best_model(spark, either_dir, errors):
    windows = (
        run_reference_query("training_windows", either_dir)
        .set_index(WINDOW_KEYS)
        .loc[errors.index]
    )
    windows = windows.assign(name=errors.idxmin(axis=1), rmse=errors.min(axis=1))
    expected = []
    for craft_id, craft_pdf in windows.groupby("craft_id"):
        runs = [
            run
            for _, run in craft_pdf.groupby(
                (craft_pdf.name != craft_pdf.name.shift()).cumsum()
            )
        ]
        ref_rmses = [run.rmse.iloc[0] for run in runs[1:]] + [craft_pdf.rmse.iloc[-1]]
        for run_no, (run, ref_rmse) in enumerate(zip(runs, ref_rmses), 1):
            first = run.iloc[0]
            time_range = (run.start_time.min(), run.end_time.max())
            expected.append(
                (
                    craft_id,
                    run_no,
                    first["name"],
                    *time_range,
                    len(run),
                    first.rmse,
                    ref_rmse,
                )
            )
    actual_df = train_window_ensembles(spark, either_dir)
    assert_same_rows(
        actual_df, spark.createDataFrame(pd.DataFrame(expected), actual_df.schema)
    )


def test_predictions_are_independent_of_partitioning(workspace, held_out):
    repartitioned_df = explode_windows(
        read_latest_features(workspace, TRAIN)
    ).repartition(5, "craft_id", "window_no")
    predictions = ensembles.predict_holdout(repartitioned_df).toPandas()
    assert len(predictions.merge(held_out)) == len(held_out)


def test_saved_model_reproduces_holdout_predictions(workspace, held_out):
    saved_models = load_saved_models(workspace)
    runs = saved_models.models().select(*WINDOW_KEYS, "run_no", "model_name").toPandas()
    predictions = saved_models.predict(
        read_latest_features(workspace, TRAIN)
    ).toPandas()
    joined = predictions.merge(runs).merge(held_out)
    assert len(joined) >= len(runs)
    np.testing.assert_allclose(joined.predicted_value, joined.predicted)


def test_saved_models_are_scored_in_every_window_of_their_runs(workspace, either_dir):
    scores = score_saved_models(workspace).toPandas()
    baseline_scores = run_reference_query("window_baseline_scores", either_dir).query(
        "model_name == 'mean'"
    )
    joined = scores.merge(
        baseline_scores[[*WINDOW_KEYS, "rmse"]],
        on=WINDOW_KEYS,
        suffixes=("", "_of_mean"),
    )
    assert len(joined) == len(scores) == len(baseline_scores)
    np.testing.assert_allclose(joined.baseline_rmse, joined.rmse_of_mean, atol=2e-9)
    runs = (
        load_saved_models(workspace)
        .models()
        .drop("model")
        .toPandas()
        .set_index("file_path")
    )
    assert scores.groupby("file_path").size().to_dict() == runs.n_windows.to_dict()
    first_window_scores = scores[scores.is_first].set_index("file_path").loc[runs.index]
    assert first_window_scores.window_no.equals(runs.window_no)
    np.testing.assert_allclose(first_window_scores.rmse, runs.rmse, atol=1e-12)


def test_bins_are_assigned_to_runs_by_time_of_year(workspace):
    runs = (
        load_saved_models(workspace)
        .models()
        .select("craft_id", "run_no", "start_time")
        .toPandas()
    )
    pairs = (
        read_latest_features(workspace, TEST)
        .select("craft_id", "bin_start")
        .toPandas()
        .merge(runs)
    )
    pairs["start"] = pairs.start_time.dt.strftime("%m%d%H%M")
    pairs["begun"] = pairs.start <= pairs.bin_start.dt.strftime("%m%d%H%M")
    keys = ["craft_id", "bin_start"]
    expected = (
        pairs.sort_values(["begun", "start", "run_no"]).groupby(keys).run_no.last()
    )
    predictions = testing.predict(workspace).toPandas().set_index(keys).sort_index()
    pd.testing.assert_series_equal(predictions.run_no, expected)
    assert np.isfinite(predictions.predicted_value).all()


def test_each_ensemble_outperforms_window_mean_baseline(spark, shared_dir):
    predictions = window_ensemble_holdout(spark, shared_dir).toPandas()
    baselines = run_reference_query("baseline_fits", shared_dir).query(
        "model_name == 'mean'"
    )
    for _, model_pdf in predictions.merge(
        baselines[[*WINDOW_KEYS, "intercept"]]
    ).groupby("model_name"):
        assert rmse(model_pdf.predicted - model_pdf.actual) <= 0.9 * rmse(
            model_pdf.intercept - model_pdf.actual
        )


def test_rmse_on_test_split_is_within_tolerance_of_training_mean_baseline(
    spark, shared_dir
):
    scores = score_test_predictions(spark, shared_dir).toPandas()
    train_means = (
        run_reference_query("preprocess_train_features", shared_dir)
        .groupby("craft_id")[TARGET]
        .mean()
    )
    bins = run_reference_query("preprocess_test_features", shared_dir).merge(
        scores.craft_id
    )
    actuals = run_reference_query("power_bin_means", shared_dir).query(
        "split == 'test' and n_samples > 0"
    )
    actuals = actuals.merge(bins).join(train_means, "craft_id")
    assert scores.n_scored.sum() == len(actuals)
    pooled_rmse = math.sqrt((scores.rmse**2 * scores.n_scored).sum() / len(actuals))
    assert pooled_rmse <= 1.5 * rmse(actuals["mean"] - actuals[TARGET])
