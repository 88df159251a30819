"""The command line: each stage on its own, all of them in order, the charts, or a query."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from orbitherm.models.ensembles import CANDIDATES, Learners
from orbitherm.notices import log
from orbitherm.plans import (
    application,
    charts,
    ingestion,
    preprocessing,
    testing,
    training,
)
from orbitherm.plans.workspace import Stage, Workspace, read_settings
from orbitherm.queries.listing import discover_queries
from orbitherm.reports.dashboard import DEFAULT_ANGLE
from orbitherm.session import build_session
from orbitherm.sources.delivery import Delivery, read_catalogue
from orbitherm.sources.delivery_folder import DeliveryFolder, build_catalogue
from orbitherm.sources.feeds import ANGLES, SPLITS

Arguments = argparse.Namespace


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a delivery of CSV files into the staged tables."""
    ingestion.ingest(
        Workspace(spark, args.workspace), _load_delivery(spark, args), args.all_columns
    )


def adopt(spark: SparkSession, args: Arguments) -> None:
    """Take feeds that are Parquet tables already as the staged tables."""
    ingestion.adopt(Workspace(spark, args.workspace), args.data_dir)


def preprocess(spark: SparkSession, args: Arguments) -> None:
    """Build the training and test feature tables, from all columns that were ingested."""
    workspace = Workspace(spark, args.workspace)
    all_columns = read_settings(workspace.output(Stage.INGESTION)).get(
        "all_columns", False
    )
    preprocessing.preprocess(workspace, args.splits, args.carry_commands, all_columns)


def train(spark: SparkSession, args: Arguments) -> None:
    """Choose and save a model for every run of windows."""
    training.train(
        Workspace(spark, args.workspace), args.family, _configure_learners(args)
    )


def predict(spark: SparkSession, args: Arguments) -> None:
    """Predict the test period with the saved models."""
    testing.predict(Workspace(spark, args.workspace))


def run(spark: SparkSession, args: Arguments) -> None:
    """Run ingestion, preprocessing, training and testing."""
    application.run(
        Workspace(spark, args.workspace),
        _load_delivery(spark, args),
        args.family,
        args.resume,
        args.carry_commands,
        args.all_columns,
        _configure_learners(args),
    )


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the data of every chart as a Parquet table."""
    filters = charts.Filters(args.angle, tuple(args.telemetry), tuple(args.predictions))
    for name, rows in charts.build_chart_tables(
        Workspace(spark, args.workspace), filters
    ).items():
        rows.write.parquet(f"{args.output}/{name}")


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query, and write its result or show its first rows."""
    rows = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show()


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.command is None:
        for name, function in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(function)}")
        return
    args.command(SparkSession.getActiveSession() or build_session(args.master), args)


def _load_delivery(spark: SparkSession, args: Arguments) -> Delivery | DeliveryFolder:
    renames = dict(args.rename)
    if args.files and not args.catalogue:
        return DeliveryFolder(args.files, build_catalogue(spark, args.files), renames)
    catalogue = read_catalogue(spark, args.catalogue) if args.catalogue else None
    if args.files:
        return DeliveryFolder(args.files, catalogue, renames)
    if catalogue is not None and "body" in catalogue.columns:
        return Delivery.from_bodies(catalogue, renames)
    raise SystemExit(
        "Give --files, or a --catalogue that holds each file's text in `body`"
    )


def _configure_learners(args: Arguments) -> Learners:
    sizes = zip(CANDIDATES.items(), args.trees, args.depths)
    return {
        name: base._replace(n_trees=n, depth=depth) for (name, base), n, depth in sizes
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orbitherm")
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parsers = {}
    for command in (run, ingest, adopt, preprocess, train, predict, dashboard, query):
        parsers[command] = subparsers.add_parser(
            command.__name__, help=inspect.getdoc(command)
        )
        parsers[command].set_defaults(command=command)
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def option(commands, name: str, **details) -> None:
        for command in commands:
            parsers[command].add_argument(name, **details)

    dates = {
        "nargs": 2,
        "type": date.fromisoformat,
        "default": (None, None),
        "metavar": "DATE",
    }
    option(
        set(parsers) - {query},
        "--workspace",
        required=True,
        help="the stages' output folder",
    )
    option([run, ingest], "--catalogue", help="a list of the files, as CSV or Parquet")
    option(
        [run, ingest],
        "--files",
        help="the folder of the files, unless the list holds them",
    )
    option(
        [run, ingest],
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("HEADER", "COLUMN"),
        help="read a header name as one of the feeds' columns",
    )
    option(
        [run, ingest],
        "--fixed-features",
        dest="all_columns",
        action="store_false",
        help="use only the 88 fixed features, and no further numeric columns",
    )
    for name, size in (("--trees", "n_trees"), ("--depths", "depth")):
        default = [getattr(learner, size) for learner in CANDIDATES.values()]
        option(
            [run, train],
            name,
            nargs=3,
            type=int,
            default=default,
            metavar=tuple(CANDIDATES),
        )
    option([preprocess], "--splits", nargs="+", choices=SPLITS, default=SPLITS)
    option(
        [run, train], "--family", choices=training.MODEL_FAMILIES, default="ensembles"
    )
    option(
        [run], "--resume", action="store_true", help="skip the stages that are complete"
    )
    option(
        [run, preprocess],
        "--zero-empty-commands",
        dest="carry_commands",
        action="store_false",
        help="count zero in bins without commands, instead of the counts before",
    )
    option([dashboard], "--angle", choices=ANGLES, default=DEFAULT_ANGLE)
    option(
        [dashboard], "--telemetry", help="first and last date of the telemetry", **dates
    )
    option(
        [dashboard],
        "--predictions",
        help="first and last date of the predictions",
        **dates,
    )
    option([dashboard], "--output", required=True, help="a new folder")
    option([query], "name", choices=sorted(discover_queries()), metavar="NAME")
    option(
        [adopt, query],
        "--data-dir",
        required=True,
        help="the folder of the input tables",
    )
    option([query], "--output", help="a new folder")
    return parser
