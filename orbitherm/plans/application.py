"""The end-to-end pipeline: ingestion, preprocessing, training and testing, run in sequence."""

from functools import partial

from pyspark.sql import DataFrame

from orbitherm.functions.sql import aliased_columns
from orbitherm.models.ensembles import CANDIDATES, Learners
from orbitherm.notices import log
from orbitherm.operators.stack import union_by_name
from orbitherm.plans import ingestion, preprocessing, testing, training
from orbitherm.plans.workspace import Stage, Workspace
from orbitherm.sources.delivery import Delivery
from orbitherm.sources.delivery_folder import DeliveryFolder
from orbitherm.sources.feeds import TEST, TRAIN
from orbitherm.sources.staging import StagedTables


def run(
    workspace: Workspace,
    delivery: Delivery | DeliveryFolder,
    family: str = "ensembles",
    resume: bool = False,
    carry_commands: bool = True,
    all_columns: bool = False,
    learners: Learners = CANDIDATES,
) -> list[Stage]:
    """Run the pipeline from CSV files to predictions and return the executed stages.

    Stops at the first error. With `resume`, skips stages already completed with the same settings.
    """
    jobs = {
        Stage.INGESTION: partial(
            ingestion.ingest, workspace, delivery, all_columns=all_columns
        ),
        Stage.PREPROCESSING: partial(
            preprocessing.preprocess,
            workspace,
            carry_commands=carry_commands,
            all_columns=all_columns,
        ),
        Stage.TRAINING: partial(
            training.train, workspace, family=family, learners=learners
        ),
        Stage.TESTING: partial(testing.predict, workspace),
    }
    executed_stages = []
    for stage, job in jobs.items():
        if not (resume and workspace.is_complete(stage, **job.keywords)):
            log.info("Starting %s", stage.name.lower())
            job()
            executed_stages.append(stage)
    return executed_stages


def summary(workspace: Workspace) -> DataFrame:
    """Return the output row counts of every stage for each craft in the delivery."""
    staged = StagedTables([workspace.output(Stage.INGESTION)])
    saved_models = training.load_saved_models(workspace)
    tables_to_count = {
        "train_bins": preprocessing.read_latest_features(workspace, TRAIN),
        "test_bins": preprocessing.read_latest_features(workspace, TEST),
        "n_windows": saved_models.windows(),
        "n_runs": saved_models.models(),
        "n_predictions": testing.read_prediction_lines(workspace),
    }
    dfs = [
        staged.files().select("craft_id"),
        ingestion.find_craft_with_target(workspace).selectExpr(
            "craft_id", "true AS has_target"
        ),
        staged.summary("craft_id").select("craft_id", "rows_loaded"),
        *(
            df.selectExpr("craft_id", f"1L AS {name}")
            for name, df in tables_to_count.items()
        ),
    ]
    totals = {
        name: f"coalesce(sum({name}), 0)" for name in ("rows_loaded", *tables_to_count)
    }
    return (
        union_by_name(dfs)
        .groupBy("craft_id")
        .agg(*aliased_columns(has_target="count(has_target) > 0", **totals))
    )
