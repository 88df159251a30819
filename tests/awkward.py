"""Generate small input tables covering the edge cases that the jobs must handle.

All data is synthetic, including the malformed CSV and JSON.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orbitherm.functions.time import BIN_MS, DAY_MS, HOUR_MS
from orbitherm.operators.chunks import CHUNK_BINS
from orbitherm.sources.feeds import FEEDS, TABLE_SCHEMAS
from tests.support import ms

NAN, INF = float("nan"), float("inf")
CHUNK_DURATION_MS = CHUNK_BINS * BIN_MS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_COMMANDS = [
    "ATTT305",
    "AMMMF01",
    "APSF28",
    "AAAAF6",
    "ASSSF0",
    "Trigger",
    "TRIG1",
    "ZCAL9",
]
_COMMANDS += ["attt", " AMM", "AT", "", "AP𝕊F01", None]
_EVENTS = [
    "MRB_LOS_05",
    "NNO_AOS_10",
    "CLOSED",
    "MAR_UMBRA_START",
    "MAR_UMBRA_END",
    "los",
    "",
]
_EVENTS += ["MAR_UMBRA_END/MAR_UMBRA_START", "MARxUMBRA_START", 'say "LOS, LOS"', None]
_POINTINGS = ["EARTH", "EARTH", "SLEW", "NADIR", "NADIR ", "earth", "LIMB", "", None]

# Maps each craft ID to its feeds and the start offsets of its row bursts, in hours.
_CRAFT_CONFIGS = {
    1: (tuple(FEEDS), [0, 9, 30, 600]),
    2: (tuple(FEEDS), [0, 8]),
    3: (("saaf", "dmop", "evtf"), [0, 10]),
    4: (("dmop",), [0, 40]),
    5: (("power", "ltdata"), [0, 300]),
    6: (("ftl",), [0]),
}


def build_arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `rows`, using the schema of the named input table."""
    fields = [column.split() for column in TABLE_SCHEMAS[table].split(",")]
    schema = pa.schema(
        [(name, _ARROW_TYPES[column_type]) for name, column_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables; those that are not given are empty."""
    for table in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    feeds = generate_feed_rows(rng)
    write_tables(
        folder,
        **{FEEDS[name].table: rows for name, rows in feeds.items()},
        csv_files=_generate_csv_files(rng, feeds),
        prior_metadata=_metadata(),
        prior_predictions=_generate_predictions(rng, feeds["power"]),
        view_requests=_generate_requests(rng, feeds["dmop"]),
    )


def generate_feed_rows(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate series that span chunk boundaries, year ends and leap days, with multi-week gaps."""
    chunk_boundary = ms(0, "2011-12-30") // CHUNK_DURATION_MS * CHUNK_DURATION_MS
    starts = {"train": chunk_boundary - 5 * HOUR_MS, "test": ms(0, "2014-12-20")}
    feeds = {name: [] for name in FEEDS}
    for craft_id, (feed_names, burst_hours) in _CRAFT_CONFIGS.items():
        for split, start in starts.items():
            if craft_id == 2:
                start = ms(1200, "2012-02-28" if split == "train" else "2016-02-28")
            for name in feed_names:
                for hour in burst_hours[
                    : len(burst_hours) - (craft_id == 1 and name in ("evtf", "ltdata"))
                ]:
                    feeds[name] += generate_burst_rows(
                        rng, name, craft_id, split, start + hour * HOUR_MS
                    )
    # Craft 7's feeds are days apart, and all its power values are NaN.
    for name, hour in (("saaf", 0), ("evtf", 50), ("ltdata", 100)):
        feeds[name] += generate_burst_rows(
            rng, name, 7, "train", starts["train"] + hour * HOUR_MS
        )
    for hour in (1, 3):
        feeds["power"].append(
            _row(rng, 7, "train", starts["train"] + hour * HOUR_MS, [NAN] * 4)
        )
    feeds["saaf"].append((8, "train", None, 1.0, 2.0, 3.0, 4.0, datetime(2012, 1, 1)))
    for rows in feeds.values():
        rng.shuffle(rows)
    # Craft 1's test period has a spike and then a dip, far beyond what any model predicts.
    for bin_index, value in enumerate([1e4, 1e4, -1e4]):
        time_ms = starts["test"] + bin_index * BIN_MS + 2
        feeds["power"].append(
            (1, "test", time_ms, value, None, None, None, _ms_to_datetime(time_ms))
        )
    return feeds


def generate_burst_rows(
    rng: random.Random, feed: str, craft_id: int, split: str, start: int
) -> list[tuple]:
    """Generate about ten hours of feed rows, with duplicates, corrections and null timestamps."""
    count = {"ltdata": 4, "ftl": 14}.get(feed, 45)
    offsets = [0, 0, 1, 400_000, BIN_MS - 1]
    timestamps = {
        start + rng.randrange(40) * BIN_MS + rng.choice(offsets) for _ in range(count)
    }
    rows = []
    for time_ms in sorted(timestamps):
        value_rng = random.Random(time_ms) if feed == "ltdata" else rng
        rows.append(
            _row(
                rng,
                craft_id,
                split,
                time_ms,
                _generate_feed_values(value_rng, feed, time_ms),
            )
        )
        if rng.random() < 0.15:
            rows.append(rows[-1])
        if feed != "ltdata" and rng.random() < 0.15:
            correction_ms = rng.choice([time_ms, time_ms, None])
            rows.append(
                (
                    craft_id,
                    split,
                    correction_ms,
                    *_generate_feed_values(rng, feed, time_ms),
                    rows[-1][-1],
                )
            )
    return rows


def _row(
    rng: random.Random, craft_id: int, split: str, time_ms: int, values: list
) -> tuple:
    delay = rng.choice([HOUR_MS] * 6 + [DAY_MS, DAY_MS + 1, 9 * DAY_MS])
    return (craft_id, split, time_ms, *values, _ms_to_datetime(time_ms + delay))


def _ms_to_datetime(time_ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=time_ms)


def _generate_feed_values(rng: random.Random, feed: str, time_ms: int) -> list:
    def sample_value(low: float, high: float, *edge_values: float) -> float | None:
        if rng.random() < 0.2:
            return rng.choice([None, NAN, INF, -INF, *edge_values])
        return round(rng.uniform(low, high), 4)

    match feed:
        case "saaf":
            return [sample_value(0, 180) for _ in range(4)]
        case "power":
            return [sample_value(0, 2) for _ in range(4)]
        case "ltdata":
            return [
                sample_value(2.1e8, 2.1001e8, 0.0),
                sample_value(6e7, 7e7),
                sample_value(0, 40),
                sample_value(0, 30),
            ]
        case "dmop":
            return [rng.choice(_COMMANDS)]
        case "evtf":
            return [rng.choice(_EVENTS)]
    end_times = [None, time_ms, time_ms - 5, time_ms + 1, time_ms + 30 * HOUR_MS] + [
        time_ms + 3 * BIN_MS
    ] * 4
    return [
        rng.choice(end_times),
        rng.choice(_POINTINGS),
        rng.choice([True, False, None]),
    ]


# Synthetic test files, each intentionally malformed.
_MALFORMED_FILES = [
    ("power", None),
    ("power", ""),
    ("power", "\n\r\n"),
    ("power", "npwd9104,ut_ms"),
    (
        "power",
        '\n\r\nz,ut_ms,a,ut_ms,sa\r\n1,+5,"",x,NaN\r\n\r\n"q,r",6,b,7,oops\nz,ut_ms,a,ut_ms,sa\n',
    ),
    (
        "power",
        "npwd9230,ut_ms\nx,y\n1e999,1\n.5,2\n5.,3\n-1E-3,4\n 1,5\n1,6.0\ninf,7\n1d,8\n1\n1,2,3",
    ),
    (
        "dmop",
        'ut_ms,subsystem\n9223372036854775808,A\n,\n1,"open, quote\n2,a"b\n3,"a"b\n4,"NaN"\n5,x\r',
    ),
    ("evtf", '"description",ut_ms\n"a ""b"", c",1\n  é𝕊  ,2\n"""",3\nnan,-1'),
    (
        "ftl",
        "utb_ms,flagcomms,n,x,ok,none\n1,TRUE,1,1.5,True,\n2,fAlSe,2,,False,\n3,yes,3,2,true,",
    ),
    ("ftl", "n,utb_ms,t\n7,2000000,a\n1e999,5,1\n4,,2"),
    ("notes", "a,b,c\n1,True,x\n2,False,"),
]


def _generate_csv_files(
    rng: random.Random, feeds: dict[str, list[tuple]]
) -> list[tuple]:
    def format_field(value) -> str:
        text = {"None": "", "nan": "NaN"}.get(str(value), str(value))
        return '"' + text.replace('"', '""') + '"' if "," in text else text

    files = [(9, feed, "train", body) for feed, body in _MALFORMED_FILES]
    files += [(10, "saaf", "test", None), (11, "notes", "test", "a\n1")]
    for craft_id in (1, 2):
        for split in ("train", "test"):
            for name, feed in FEEDS.items():
                columns = list(enumerate(feed.columns, 2))
                rng.shuffle(columns)
                columns = [
                    pair for pair in columns if (craft_id, pair[1]) != (1, "npwd2372")
                ]
                rows = [row for row in feeds[name] if row[:2] == (craft_id, split)]
                if name == "ltdata":
                    rows += [(*row[:4], 1.0, None, 2.0) for row in rows[:3]]
                lines = [[column for _, column in columns]]
                lines += [
                    [format_field(row[index]) for index, _ in columns] for row in rows
                ]
                files.append((craft_id, name, split, "\n".join(map(",".join, lines))))
    return [
        (
            file_id,
            craft_id,
            feed,
            split,
            f"{split}/drop {file_id}+é.csv",
            body,
            _ms_to_datetime(file_id),
        )
        for file_id, (craft_id, feed, split, body) in enumerate(files)
    ]


def _metadata() -> list[tuple]:
    def make_run(name, start, end="2003-01-01 07:00:00", rmse=0.25) -> dict:
        return dict(
            rmse=rmse, model_name=name, file_path="m", start_time=start, end_time=end
        )

    runs = [
        make_run("A", "2002-12-20 06:00:00", "2002-12-20 13:00:00"),
        make_run("A", "2002-12-20 12:00:00", "2002-12-21 00:00:00"),
        make_run("B", "2001-12-20 12:00:00"),
        make_run("a ", "2002-12-21 09:07:01", rmse=3),
        make_run(None, "2002-12-21 09:07:01", rmse="0.5"),
        make_run("C", "2003-02-29 00:00:00"),
        make_run("C", "2003-1-14 03:00:00", rmse=None),
        make_run("B", "2004-01-14 03:00:00", "NaT", rmse=NAN),
        {},
    ]
    bodies = [
        json.dumps(runs, indent=4),
        json.dumps([make_run("B", "2004-02-29 02:00:00")]),
    ]
    bodies += [
        "[]",
        json.dumps(runs)[:-9],
        json.dumps(runs[0]),
        json.dumps([runs[0], None]),
    ]
    bodies += [
        json.dumps([runs[0], 1]),
        json.dumps(runs) + " x",
        "null",
        "",
        "[{'rmse': 1}]",
    ]
    return list(enumerate(bodies, 1))


def _generate_predictions(rng: random.Random, power_rows: list[tuple]) -> list[tuple]:
    rows = [
        (
            craft_id,
            f"{_ms_to_datetime(time_ms + rng.choice([0, HOUR_MS])):%Y-%m-%d %H:%M:%S}",
            value,
        )
        for craft_id, split, time_ms, *_ in power_rows
        for value in [
            rng.choice([None, NAN, INF, 0.25, 0.5, rng.random(), rng.random()])
        ]
        if split == "test" and time_ms is not None
    ]
    invalid_times = [
        None,
        "",
        "NaT",
        "2015-02-29 00:00:00",
        "2014-12-20 24:00:00",
        "2014-12-20",
    ]
    invalid_times += [
        "2014-12-20 01:00:60",
        " 2014-12-20 01:00:00",
        "2014-12-20 01:00:00\n",
    ]
    invalid_times += ["2014-12-20T01:00:00", "0000-12-20 01:00:00"]
    return rows + [
        (craft_id, text, 1.0) for craft_id in (1, 99) for text in invalid_times
    ]


def _generate_requests(rng: random.Random, dmop_rows: list[tuple]) -> list[tuple]:
    days = sorted(
        {
            _ms_to_datetime(row[2]).date()
            for row in dmop_rows
            if row[1] == "train" and row[2]
        }
    )
    days += [None, None, None, date(1, 1, 1), date(9999, 12, 31)]
    craft_ids = [1, 1, 1, 2, 4, 7, 99]
    angles = [None, "sa", "sx", "sy", "sz", "SX", ""]
    return [
        (
            request_id,
            rng.choice(craft_ids),
            rng.choice(days),
            rng.choice(days),
            rng.choice(angles),
        )
        for request_id in range(150)
    ]
