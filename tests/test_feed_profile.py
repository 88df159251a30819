"""Tests for profiling feeds whose distinct timestamps do not fit in a single task's memory."""

import re

from orbitherm.reports.feeds import profile
from tests.support import at, get_executed_plan, ms, collect_sorted_tuples


def test_profile_scales_shuffle_partitions_with_row_count(spark):
    timestamps = [*map(ms, range(300)), ms(7), ms(7), None, None]
    rows = [(1, "train", timestamp, at(i)) for i, timestamp in enumerate(timestamps)]
    schema = "craft_id bigint, split string, ut_ms bigint, received_at timestamp_ntz"
    profile_df = profile({"saaf": spark.createDataFrame(rows, schema)}, rows_per_task=8)
    assert collect_sorted_tuples(profile_df) == [
        ("saaf", 1, "train", 304, 2, 300, 0, at(0), at(299), 20, 20)
    ]
    first_shuffle = get_executed_plan(profile_df).rpartition("Exchange")[2]
    assert "Aggregate" not in first_shuffle
    assert int(re.search(r", (\d+)\)", first_shuffle)[1]) >= 304 / 8
