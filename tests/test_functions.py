import csv
import itertools
from datetime import datetime

import pytest

from orbitherm.functions import time
from orbitherm.functions.commands import command_group, command_name
from orbitherm.functions.csv import split_fields, try_cast_strict
from orbitherm.functions.numeric import finite_or_null
from orbitherm.functions.solar import energy_received
from orbitherm.functions.sql import quoted
from tests.awkward import INF, NAN
from tests.support import at, ms


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: str, data_type: str, values) -> list:
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


def test_bins_are_left_closed_before_and_after_epoch(evaluate):
    times = [0, 899_999, 900_000, -1, -900_000, -900_001, None]
    assert evaluate(time.millis_to_bin("x"), "bigint", times) == [
        0,
        0,
        1,
        -1,
        -1,
        -2,
        None,
    ]


def test_millis_to_timestamp_returns_null_outside_years_1_to_9999(evaluate):
    times = [
        time.MIN_EPOCH_MS - 1,
        time.MIN_EPOCH_MS,
        time.MAX_EPOCH_MS,
        time.MAX_EPOCH_MS + 1,
        2**63 - 1,
    ]
    assert evaluate(f"string({time.millis_to_timestamp('x')})", "bigint", times) == [
        None,
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59.999",
        None,
        None,
    ]


def test_bins_round_trip_through_timestamps_for_a_full_year(spark):
    bins_df = spark.range(ms(0) // time.BIN_MS, ms(0, "2011-01-01") // time.BIN_MS)
    bin_start_sql = time.bin_to_timestamp("id")
    assert bins_df.filter(f"{time.timestamp_to_bin(bin_start_sql)} != id").count() == 0
    without_year = [
        f"right(string({expr}), 14)"
        for expr in (bin_start_sql, time.calendar_time(bin_start_sql))
    ]
    assert bins_df.filter(" != ".join(without_year)).count() == 0


def test_calendar_time_preserves_month_day_and_time(evaluate):
    times = [
        datetime(2012, 2, 29, 1, 2),
        datetime(2013, 2, 28),
        datetime(1999, 3, 1, 23, 59, 59),
    ]
    expected = [timestamp.replace(year=2000) for timestamp in times]
    assert evaluate(time.calendar_time("x"), "timestamp_ntz", times) == expected


def test_parse_time_requires_exact_format_and_valid_date(evaluate):
    texts = [
        "2010-01-01 00:15:00",
        "2010-1-01 00:15:00",
        "2010-02-30 00:00:00",
        "2010-01-01",
    ]
    assert evaluate(time.parse_time("x"), "string", texts) == [at(15), None, None, None]


def test_row_is_late_when_delay_exceeds_one_day(spark):
    arrival_times = [at(1440), at(1440).replace(microsecond=1)]
    rows = [(ms(0), received_at) for received_at in arrival_times] + [(None, at(9999))]
    df = spark.createDataFrame(rows, "ut_ms bigint, received_at timestamp_ntz")
    late_flags = [row[0] for row in df.selectExpr(time.is_late("ut_ms")).collect()]
    assert late_flags == [False, True, False]


def test_non_finite_values_become_null(evaluate):
    values = [1.5, -1.7e308, NAN, INF, -INF, None]
    assert evaluate(finite_or_null("x"), "double", values) == [
        1.5,
        -1.7e308,
        None,
        None,
        None,
        None,
    ]


def test_commands_split_after_four_code_points(evaluate):
    parts_sql = f"array({command_group('x')}, {command_name('x')})"
    assert evaluate(parts_sql, "string", ["ABCDEF", "AB", "AP𝕊F01", None]) == [
        ["ABCD", "EF"],
        ["AB", ""],
        ["AP𝕊F", "01"],
        [None, None],
    ]


def test_energy_received_follows_inverse_square_law(evaluate):
    energies = evaluate(energy_received("60D", "x"), "double", [1e8, 2e8, 0.0])
    assert energies == [pytest.approx(10), pytest.approx(2.5), None]


def test_quoted_escapes_quotes_and_backslashes(evaluate):
    text = 'it\'s a \\n "test" \\'
    assert evaluate(quoted(text), "int", [0]) == [text]


def test_split_fields_matches_csv_module_on_short_lines(evaluate):
    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('a ,"', repeat=n)
    ]
    assert evaluate(split_fields("x"), "string", lines) == [
        next(csv.reader([x])) for x in lines
    ]


def test_split_fields_preserves_very_long_quoted_field(evaluate):
    text = 'a,"b' * 100_000
    line = '1,"' + text.replace('"', '""') + '",2'
    assert evaluate(split_fields("x"), "string", [line]) == [["1", text, "2"]]


@pytest.mark.parametrize(
    ("kind", "fitting", "others"),
    [
        (
            "bigint",
            {"+5": 5, "-007": -7, str(-(2**63)): -(2**63)},
            ["1.0", " 1", "1\n", str(2**63), "٣"],
        ),
        (
            "double",
            {".5": 0.5, "5.": 5.0, "-1E-3": -0.001},
            ["inf", "nan", "1d", "0x1p3", ".", "1e"],
        ),
        ("boolean", {"tRUE": True, "False": False}, ["yes", "1", "t", "true "]),
    ],
)
def test_try_cast_strict_accepts_only_valid_literals(evaluate, kind, fitting, others):
    values = evaluate(try_cast_strict("x", kind), "string", [*fitting, *others])
    assert values == [*fitting.values(), *[None] * len(others)]
