"""Testing stage: run batch inference on the test period with the saved models."""

from pyspark.sql import DataFrame

from orbitherm.concurrency import meanwhile
from orbitherm.notices import report_warning_rows
from orbitherm.plans.ingestion import read_staged_feeds
from orbitherm.plans.preprocessing import feature_names, read_latest_features
from orbitherm.plans.training import load_saved_models
from orbitherm.plans.workspace import Stage, Workspace
from orbitherm.reports.releases import with_actuals
from orbitherm.sources.feeds import TEST
from orbitherm.sources.predictions import (
    parse_predictions,
    read_predictions,
    write_predictions,
)
from orbitherm.sources.storage import save


def predict(workspace: Workspace) -> DataFrame:
    """Predict every test bin, write one CSV per craft, and then mark the stage complete.

    Returns each prediction with the model run that produced it. Craft without a model are skipped.
    """
    with workspace.attempt(Stage.TESTING) as version:
        features = read_latest_features(workspace, TEST)
        saved_models = load_saved_models(workspace)
        if saved_models.feature_names() != feature_names(workspace):
            raise ValueError("The saved models were trained on other features")

        def report_missing_models() -> None:
            craft_ids = features.select("craft_id").distinct()
            craft_without_model = craft_ids.join(
                saved_models.models().filter("run_no = 1"), "craft_id", "left_anti"
            )
            report_warning_rows(craft_without_model, "Craft without a model", version)

        with meanwhile(workspace.spark, report_missing_models):
            predictions = save(saved_models.predict(features), f"{version.path}/routed")
            write_predictions(predictions, f"{version.path}/predictions")
        return predictions


def read_prediction_lines(workspace: Workspace) -> DataFrame:
    """Read the prediction file lines from the latest completed testing version."""
    return read_predictions(
        workspace.spark, f"{workspace.output(Stage.TESTING).path}/predictions"
    )


def read_enriched_predictions(workspace: Workspace) -> DataFrame:
    """Read the latest predictions with their model run, feature count and `actual` current."""
    runs = workspace.spark.read.parquet(
        f"{workspace.output(Stage.TESTING).path}/routed"
    )
    parsed_df = parse_predictions(read_prediction_lines(workspace))
    predictions = runs.selectExpr(
        "* EXCEPT (predicted_value)", f"{len(feature_names(workspace))} AS n_features"
    ).join(
        parsed_df.withColumnRenamed("predicted_at", "bin_start"),
        ["craft_id", "bin_start"],
    )
    return with_actuals(predictions, read_staged_feeds(workspace)["power"])
