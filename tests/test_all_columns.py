"""End-to-end tests for extra columns in a delivery, from type inference to model features."""

import pytest

from orbitherm import cli
from orbitherm.features.layout import FEATURES, EXTRA_FEATURES
from orbitherm.notices import read_notices
from orbitherm.plans import application, ingestion, preprocessing, testing, training
from orbitherm.plans.workspace import Stage, Workspace
from orbitherm.sources.delivery_folder import DeliveryFolder, build_catalogue
from orbitherm.sources.feeds import TEST, TRAIN, MissingColumnError
from tests.support import ms, collect_sorted_tuples

N_BINS = 60


def get_heater_state(bin_index: int) -> int:
    return bin_index * 7 % 5 // 3


def write_files(base_dir, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text("\n".join(lines))
    return str(base_dir)


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    """Run the pipeline on synthetic files in which only an extra column predicts the target."""
    saaf_lines = [f"{ms(15 * n)},1,2,3,4,{get_heater_state(n)}" for n in range(N_BINS)]
    power_lines = [
        "ut_ms,NPWD2372",
        *(f"{ms(15 * n)},{2 * get_heater_state(n)}" for n in range(N_BINS)),
    ]
    files = {
        "training/saaf.csv": ["ut_ms,sa,sx,sy,sz,valve.pos", *saaf_lines],
        "testing/saaf.csv": [
            "ut_ms,sa,sx,sy,sz,valve.pos",
            *saaf_lines,
            f"{ms(16)},1,2,3,4,stuck",
        ],
        "training/power.csv": power_lines,
        "testing/power.csv": power_lines,
        "training/ftl.csv": [
            "utb_ms,ute_ms,type,flagcomms,n slews,ok,note,N SLEWS,craft_id",
            f"{ms(15)},,SLEW,True,2,true,é𝕊,,x",
            f"{ms(20)},,SLEW,True,3,FALSE,,,x",
            f"{ms(45)},,SLEW,True,7,True,1,1e999,x",
        ],
        "training/ltdata.csv": [
            "ut_ms,sunmars_km,phase",
            f"{ms(10)},2e8,0.5",
            f"{ms(10)},2e8,1.5",
            f"{ms(40)},2e8,NaN",
            f"{ms(60)},2e8,4",
        ],
        "training/dmop.csv": ["ut_ms,subsystem,priority"],
        "readme.txt": ["Not telemetry."],
    }
    input_dir = write_files(tmp_path_factory.mktemp("files"), files)
    workspace_dir = str(tmp_path_factory.mktemp("workspace"))
    cli.main(
        [
            "run",
            "--files",
            input_dir,
            "--workspace",
            workspace_dir,
            "--trees",
            "4",
            "30",
            "5",
        ]
    )
    return Workspace(spark, workspace_dir)


def test_extra_columns_are_stored_with_inferred_types(workspace):
    stats_df = ingestion.load_typed_tables(workspace).description()
    column_stats = {row[:3]: row[3:] for row in collect_sorted_tuples(stats_df)}
    assert column_stats["ftl", TRAIN, "n slews"] == ("bigint", 3, 0, 2, 4, 7)
    assert column_stats["ftl", TRAIN, "N SLEWS"] == ("double", 3, 2, None, None, None)
    assert column_stats["ftl", TRAIN, "ok"] == ("boolean", 3, 0, 0, 2 / 3, 1)
    assert column_stats["ftl", TRAIN, "note"] == ("string", 3, 1, 1, 1.5, 2)
    assert column_stats["ftl", TRAIN, "craft_id"] == ("string", 3, 0, 1, 1, 1)
    assert column_stats["ftl", TRAIN, "point_type"] == ("string", 3, 0, 4, 4, 4)
    assert column_stats["dmop", TRAIN, "priority"] == ("string", 0, 0, None, None, None)
    assert [column_stats["saaf", split, "valve.pos"][0] for split in (TRAIN, TEST)] == [
        "bigint",
        "string",
    ]
    assert not [key for key in column_stats if key[0] == "evtf"]


def test_extra_features_use_fill_rules_of_their_feed(workspace):
    extra_feature_names = [
        "saaf.valve.pos",
        "ftl.N SLEWS",
        "ftl.n slews",
        "ltdata.phase",
    ]
    assert training.load_saved_models(workspace).feature_names() == [
        *FEATURES,
        *extra_feature_names,
    ]
    feature_dfs = [
        preprocessing.read_latest_features(workspace, split) for split in (TRAIN, TEST)
    ]
    train, test = (
        [row[1] for row in collect_sorted_tuples(df, "bin_start", EXTRA_FEATURES)]
        for df in feature_dfs
    )
    slews = [0, 5, 0, 7, 7, 7]
    phases = [0, 1.5, 1.5, 1.5, 4, 4]
    assert train[:6] == [
        [get_heater_state(n), 0, slews[n], phases[n]] for n in range(6)
    ]
    assert test == [[get_heater_state(n), 0, 0, 0] for n in range(N_BINS)]


def test_models_use_configured_tree_counts_and_learn_from_extra_feature(workspace):
    predictions = testing.read_enriched_predictions(workspace).collect()
    assert [row.n_features for row in predictions] == [92] * N_BINS
    assert all(
        row.predicted_value == pytest.approx(row.actual, abs=0.01)
        for row in predictions
    )
    n_trees_expr = "size(model.leaf) - size(model.feature)"
    tree_counts = collect_sorted_tuples(
        training.load_saved_models(workspace).models(), "model_name", n_trees_expr
    )
    assert set(tree_counts) <= {("forest", 4), ("boost_a", 30), ("boost_b", 5)}


def test_unrecognized_files_are_reported(workspace):
    unrecognized_df = read_notices(workspace.output(Stage.INGESTION))["unplaced_files"]
    assert collect_sorted_tuples(unrecognized_df, "file_path") == [("readme.txt",)]


def test_run_fails_when_table_is_missing_required_column(spark, tmp_path):
    files = {
        "craft_1/training/saaf.csv": ["ut_ms,sa,sy,sz", "0,1,2,3"],
        "craft_2/training/saaf.csv": ["ut_ms,sa,sy", "0,1,2"],
        "craft_1/testing/power.csv": ["ut_ms", "0"],
    }
    input_dir = write_files(tmp_path / "files", files)
    workspace = Workspace(spark, f"{tmp_path}/out")
    with pytest.raises(
        MissingColumnError, match=r"^saaf \(train\) lacks the required columns sx$"
    ):
        application.run(
            workspace, DeliveryFolder(input_dir, build_catalogue(spark, input_dir))
        )
    assert list(map(workspace.is_complete, Stage)) == [True, False, False, False]
    missing_columns_df = read_notices(workspace.output(Stage.INGESTION))[
        "craft_that_lack_required_columns"
    ]
    assert collect_sorted_tuples(missing_columns_df, "craft_id", "lacking") == [
        (1, ["sx"]),
        (2, ["sx", "sz"]),
    ]


def test_scoring_saved_models_does_not_reread_metadata_files(workspace):
    scores_df = training.score_saved_models(workspace)
    assert scores_df.count() == 2
    assert not [name for name in scores_df.inputFiles() if "/metadata/" in name]


def test_predict_does_not_reread_metadata_files(workspace):
    features_df = preprocessing.read_latest_features(workspace, TEST)
    predictions_df = training.load_saved_models(workspace).predict(features_df)
    assert predictions_df.count() == N_BINS
    assert not [name for name in predictions_df.inputFiles() if "/metadata/" in name]
