"""Training stage: select the best model per window, group into runs, and save with metadata."""

import json
from collections.abc import Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from orbitherm.features.layout import FEATURES
from orbitherm.models import baselines, ensembles
from orbitherm.models.runs import group_into_runs
from orbitherm.models.trees import Settings
from orbitherm.models.windows import explode_windows
from orbitherm.plans.ingestion import find_craft_with_target
from orbitherm.plans.preprocessing import feature_names, read_latest_features
from orbitherm.plans.workspace import Stage, Workspace
from orbitherm.sources.feeds import TARGET, TRAIN, require_columns
from orbitherm.sources.metadata import read_metadata, parse_runs, write_metadata
from orbitherm.sources.storage import Folder, materialize, save

# Each model family module implements `winners` and `predict`.
MODEL_FAMILIES: dict[str, ModuleType] = {"ensembles": ensembles, "baselines": baselines}

_FAMILY = "_FAMILY"
_FEATURE_NAMES = "_FEATURE_NAMES"


class SavedModels:
    """Training artifacts stored in one folder: `windows`, `models` and `metadata`."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def windows(self) -> DataFrame:
        """Return one row per trained window, with its best model."""
        return self._folder.spark.read.parquet(f"{self._folder.path}/windows")

    def models(self) -> DataFrame:
        """Return one row per run, with its first window's `model`, keyed by `file_path`."""
        return self._folder.spark.read.parquet(f"{self._folder.path}/models")

    def metadata(self) -> DataFrame:
        """Return each craft's JSON metadata document as `craft_id` and `body`."""
        return read_metadata(self._folder.spark, f"{self._folder.path}/metadata")

    def entries(self) -> DataFrame:
        """Return the runs recorded in the metadata."""
        return parse_runs(self.metadata()).withColumnRenamed("entry_no", "run_no")

    def feature_names(self) -> list[str]:
        """Return the feature names that the models expect, in order."""
        return json.loads(self._folder.read_text(_FEATURE_NAMES))

    def load(self, entries: DataFrame) -> DataFrame:
        """Join each entry to its `model` on `file_path`. The job fails if a model is missing."""
        raise_error_sql = (
            "raise_error(concat_ws(' ', 'No saved model has the file_path', file_path))"
        )
        joined_df = entries.join(
            self.models().select("file_path", "model"), "file_path", "left"
        )
        return joined_df.filter(f"nvl2(model, true, {raise_error_sql})")

    def predict(self, features: DataFrame) -> DataFrame:
        """Return the run and `predicted_value` for each row of every craft that has a model."""
        entries = materialize(self.entries())
        runs = entries.select("craft_id", "run_no", "start_time")
        models = self.load(entries).select("craft_id", "run_no", "model_name", "model")
        return MODEL_FAMILIES[self._folder.read_text(_FAMILY)].predict(
            features, runs, models
        )


def train(
    workspace: Workspace,
    family: str = "ensembles",
    learners: Mapping[str, Settings] = ensembles.CANDIDATES,
) -> SavedModels:
    """Train models for every craft that has the target column, and then mark the stage complete.

    `learners` are the candidates for the `ensembles` family, in tie-breaking order.
    """
    with workspace.attempt(Stage.TRAINING, family=family, learners=learners) as version:
        features = read_latest_features(workspace, TRAIN)
        names = feature_names(workspace)
        craft_ids = find_craft_with_target(workspace)
        return train_and_save(features, family, version, craft_ids, learners, names)


def load_saved_models(workspace: Workspace) -> SavedModels:
    """Load the models from the latest completed training version."""
    return SavedModels(workspace.output(Stage.TRAINING))


def score_saved_models(workspace: Workspace) -> DataFrame:
    """Compute the error of each saved ensemble on every window of its run."""
    saved_models = load_saved_models(workspace)
    windowed_df = explode_windows(read_latest_features(workspace, TRAIN))
    entries = materialize(saved_models.entries())
    return ensembles.score_windows(windowed_df, entries, saved_models.load(entries))


def train_and_save(
    features: DataFrame,
    family: str,
    folder: Folder,
    craft_ids: DataFrame | None = None,
    learners: Mapping[str, Settings] = ensembles.CANDIDATES,
    names: Sequence[str] = FEATURES,
) -> SavedModels:
    """Train and save a model family from a persisted training table, for all or the given craft."""
    require_columns(features, [TARGET], "The training table")
    options = {"learners": learners} if MODEL_FAMILIES[family] is ensembles else {}
    fitted_models = MODEL_FAMILIES[family].winners(
        explode_windows(features, craft_ids), **options
    )
    best_models = save(fitted_models, f"{folder.path}/windows")
    first_models = best_models.select("craft_id", "window_no", "model").filter(
        "model IS NOT NULL"
    )
    file_path_sql = (
        "printf('craft_%d/model_%s_run_%d', craft_id, model_name, run_no) AS file_path"
    )
    runs = group_into_runs(best_models).join(
        first_models.hint("merge"), ["craft_id", "window_no"]
    )
    models = save(runs.selectExpr("*", file_path_sql), f"{folder.path}/models")
    write_metadata(models, f"{folder.path}/metadata")
    folder.write_text(_FEATURE_NAMES, json.dumps(names))
    folder.write_text(_FAMILY, family)
    return SavedModels(folder)
