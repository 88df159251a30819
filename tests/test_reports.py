"""Test reports on small inputs against hand-calculated results."""

import logging
from datetime import date

import pytest

from orbitherm.operators.medians import compute_medians
from orbitherm.queries import dashboard, features, releases, telemetry
from orbitherm.reports import anomalies, commands
from orbitherm.sources.literal import create_literal_df
from tests.awkward import NAN, write_tables
from tests.support import at, ms, collect_sorted_tuples

MAX_LONG = 2**63 - 1


def sample(ut_ms: int, value: float) -> tuple:
    return (1, "train", ut_ms, value, None, None, None, at(0))


def make_interval_row(
    begin_ms: int, end_ms: int | None, point_type: str | None
) -> tuple:
    return (1, "train", begin_ms, end_ms, point_type, False, at(0))


def make_timed_text_row(minutes: float, text: str) -> tuple:
    return (1, "train", ms(minutes), text, at(0))


def test_power_by_pointing_matches_samples_only_to_latest_interval(spark, tmp_path):
    ftl = [
        make_interval_row(10, 100, "SLEW"),
        make_interval_row(20, 30, "SPOT"),
        make_interval_row(20, 30, "NADIR"),
        make_interval_row(20, 25, "EARTH"),
        make_interval_row(22, 22, "WARMUP"),
        make_interval_row(23, 99, None),
        make_interval_row(200, MAX_LONG, "EARTH"),
    ]
    power_by_time = {
        5: 1.0,
        10: 2.0,
        20: 3.0,
        29: 5.0,
        30: 7.0,
        300: 8.0,
        MAX_LONG - 1: 9.0,
        301: NAN,
    }
    data_dir = write_tables(
        tmp_path,
        ftl=ftl,
        power_samples=[sample(*item) for item in power_by_time.items()],
    )
    result_df = telemetry.power_by_pointing(spark, data_dir).drop("craft_id", "split")
    assert collect_sorted_tuples(result_df) == [
        ("(none)", 2, 4.0, 7.0),
        ("EARTH", 2, 8.5, 9.0),
        ("NADIR", 2, 4.0, 5.0),
        ("SLEW", 1, 2.0, 2.0),
    ]


def test_pointing_durations_skip_and_report_unbounded_intervals(
    spark, tmp_path, caplog
):
    ftl = [
        make_interval_row(ms(10), ms(20), "SLEW"),
        make_interval_row(ms(12), ms(16), "SLEW"),
    ]
    data_dir = write_tables(
        tmp_path, ftl=[*ftl, make_interval_row(0, MAX_LONG, "EARTH")]
    )
    with caplog.at_level(logging.WARNING, "orbitherm"):
        actual = collect_sorted_tuples(
            telemetry.ftl_pointing_durations(spark, data_dir), "bin_start", "covered_ms"
        )
    assert actual == [(at(0), 300_000), (at(15), 300_000)]
    assert collect_sorted_tuples(
        spark.read.parquet(caplog.messages[0].split()[-1]), "end_ms"
    ) == [(MAX_LONG,)]


def test_eclipse_spans_last_start_event_to_first_end_event(spark, tmp_path):
    events = {
        0: "END",
        1: "START",
        2: "START",
        4: "END",
        5: "END",
        6: "START",
        7: "END",
        8: "START",
    }
    evtf = [
        make_timed_text_row(minute, f"MAR_UMBRA_{event}")
        for minute, event in events.items()
    ]
    power = [sample(ms(minute), float(minute)) for minute in (1, 2, 3, 4, 9)]
    result_df = telemetry.eclipse_power(
        spark, write_tables(tmp_path, evtf=evtf, power_samples=power)
    )
    expected = [(at(2), at(4), 2, 2.5), (at(6), at(7), 0, None)]
    assert collect_sorted_tuples(result_df.drop("craft_id", "split")) == expected


def test_request_range_ends_at_start_of_end_date_inclusive(spark, tmp_path):
    dmop = [
        make_timed_text_row(0, "ATTT1"),
        make_timed_text_row(1, "ATTT2"),
        make_timed_text_row(1440, "AXXX"),
    ]
    first_day = date(2010, 1, 1)
    second_day = date(2010, 1, 2)
    data_dir = write_tables(
        tmp_path,
        dmop=[*dmop, make_timed_text_row(1455, "AAAA")],
        view_requests=[
            (1, 1, first_day, second_day, None),
            (2, 1, second_day, date(2010, 1, 3), None),
        ],
    )
    result_df = dashboard.requests_top_commands(spark, data_dir).filter("total > 0")
    assert collect_sorted_tuples(
        result_df, "request_id", "place", "command", "total"
    ) == [
        (1, 1, "cmd_attt", 2),
        (1, 2, "cmd_axxx", 1),
        (2, 1, "cmd_aaaa", 1),
        (2, 2, "cmd_axxx", 1),
    ]


def test_energy_summary_uses_requested_angle(spark, tmp_path):
    saaf = [
        (1, "train", ms(t), sa, 0.0, 0.0, 0.0, at(0))
        for t, sa in ((1410, 0.0), (1440, 60.0))
    ]
    ltdata = [(1, "train", ms(t), 1e8, None, None, None, at(0)) for t in (1410, 1455)]
    requests = [
        (1, 1, None, None, None),
        (2, 1, None, None, "SA"),
        (3, 2, None, None, "sx"),
    ]
    data_dir = write_tables(tmp_path, saaf=saaf, ltdata=ltdata, view_requests=requests)
    assert collect_sorted_tuples(
        dashboard.requests_energy_summary(spark, data_dir)
    ) == [
        pytest.approx((1, "ok", 3, 10, 50 / 3, 20)),
        (2, "bad_angle", 0, None, None, None),
        (3, "empty", 0, None, None, None),
    ]


def test_fill_audit_distinguishes_observed_forward_filled_and_zero_filled_values(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        power_samples=[sample(ms(0), NAN), sample(ms(15), 1.0), sample(ms(60), 2.0)],
        dmop=[make_timed_text_row(30, "ATTT"), make_timed_text_row(600, "AXXX")],
        evtf=[make_timed_text_row(0, "LOS"), make_timed_text_row(30, "AOS")],
    )
    audit_by_feature = {
        row[1]: row[2:]
        for row in collect_sorted_tuples(features.feature_fill_audit(spark, data_dir))
    }
    assert audit_by_feature["npwd2372"] == (4, 1, 1, 1)
    assert audit_by_feature["cmd_attt"] == (2, 2, 2, 2)
    assert audit_by_feature["evt_los"] == (3, 3, 0, 3)
    assert audit_by_feature["sa"] == (0, 0, 6, 0)


def test_command_pairs_are_counted_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commands, "_BLOCK_GROUPS", 2)
    bins = ["ABCDE", "ABE", "AE", "CD"]
    dmop = [
        make_timed_text_row(15 * n, 4 * letter)
        for n, letters in enumerate(bins)
        for letter in letters
    ]
    ranking_df = telemetry.command_pair_ranking(
        spark, write_tables(tmp_path, dmop=dmop)
    )
    pairs = collect_sorted_tuples(
        ranking_df, "place", "left(group_a, 1) || left(group_b, 1)", "n_bins"
    )
    assert pairs == [
        (1, "AE", 3),
        (2, "AB", 2),
        (3, "BE", 2),
        (4, "CD", 2),
        (5, "AC", 1),
    ]


def test_metadata_audit_rejects_json_with_trailing_content(spark, tmp_path):
    # Synthetic documents; all but the first are deliberately malformed.
    documents = [
        '[{"rmse": 1}]',
        '[{"rmse": 1}],[]] junk',
        '[], [{"file_path": "x"}]]',
        "[], []",
    ]
    data_dir = write_tables(tmp_path, prior_metadata=list(enumerate(documents)))
    assert collect_sorted_tuples(
        releases.metadata_audit(spark, data_dir).filter("readable"), "craft_id"
    ) == [(0,)]


def test_medians_are_exact(spark):
    groups = {
        1: [5.0],
        2: [-1e300, -2.0, 0.0, 1e-320],
        3: [1.0001, 1.0002, 1.0002, 7.0, -3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = compute_medians(
        create_literal_df(spark, rows, "key int, v double"), ["key"], "v", "middle"
    )
    assert collect_sorted_tuples(medians_df) == [(1, 5.0), (2, -1.0), (3, 1.0002)]


def test_anomaly_episode_ends_on_direction_change_or_missing_measurement(spark):
    actuals = [2, 3, 1, 2, 3, 1, 2, 12, 14, None, 20, -9, -7, 1]
    rows = [
        (1, at(15 * n), 1.0, value and float(value)) for n, value in enumerate(actuals)
    ]
    schema = "craft_id bigint, bin_start timestamp_ntz, predicted_value double, actual double"
    assert collect_sorted_tuples(
        anomalies.detect_episodes(
            create_literal_df(spark, [*rows, (2, at(0), 0.0, 99.0)], schema)
        )
    ) == [
        (1, at(105), at(135), "high", 2, 12.0, 12.0),
        (1, at(150), at(165), "high", 1, 19.0, 18.0),
        (1, at(165), at(195), "low", 2, -9.0, 11.0),
    ]
