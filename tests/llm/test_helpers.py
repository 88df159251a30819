from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from orbitherm.llm import files
from orbitherm.llm.arrays import batch_slices
from orbitherm.llm.joins import find_hot_keys, lookup, salted_join
from orbitherm.llm.ordering import with_global_row_number
from orbitherm.llm.tasks import map_texts
from orbitherm.llm.words import (
    ALPHANUMERIC_LOWER_TABLE,
    WHITESPACE_TABLE,
    WHITESPACE_LOWER_TABLE,
    Words,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, alphanumeric_words, spaced_words
from tests.support import get_executed_plan, collect_sorted_tuples

EDGE_CASE_BYTES = [(text or "").encode() for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "rule, expected",
    [
        (WHITESPACE_TABLE, spaced_words),
        (WHITESPACE_LOWER_TABLE, lambda text: spaced_words(text, lower=True)),
        (ALPHANUMERIC_LOWER_TABLE, alphanumeric_words),
    ],
    ids=["by space", "lowered", "alphanumeric"],
)
def test_tokenization_matches_reference_regexes(rule, expected):
    words = Words.of(EDGE_CASE_BYTES, rule)
    tokens = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == list(
        map(expected, EDGE_CASE_TEXTS)
    )


def test_ngram_hashes_are_order_sensitive_and_batch_independent():
    hashes, counts = Words.of(
        [b"a b c d", b"", b"c b a", b"a b"], WHITESPACE_TABLE
    ).gram_hashes(3, True)
    assert counts.tolist() == [2, 0, 1, 1]
    assert len(set(hashes)) == 4
    assert Words.of([b"x", b"b c d"], WHITESPACE_TABLE).gram_hashes(3)[0].tolist() == [
        hashes[1]
    ]


def test_batch_slices_cover_each_item_once():
    sizes = np.array([3, 3, 20, 0, 0, 0, 0, 6])
    assert list(batch_slices(sizes, 6, 3)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 8),
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    df = spark.sql("SELECT string(X'61FF62') AS text")
    decoded_df = map_texts(
        df, lambda texts: [[text.decode() for text in texts]], "seen string"
    )
    assert collect_sorted_tuples(decoded_df) == [("a�b",)]


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id < 20000, 0, id) AS key")
    counts_df = df.groupBy("key").count().toDF("key", "n_rows")
    assert collect_sorted_tuples(find_hot_keys(counts_df, "key")) == [(0, 6)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = salted_join(
            df, counts_df, "key", find_hot_keys(counts_df, "key"), "id"
        )
        rows = joined_df.selectExpr("key", "spark_partition_id() AS task").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == 30_000
    assert len(Counter(partition_id for key, partition_id in rows if key == 0)) > 2


def test_lookup_broadcasts_only_small_tables(spark, request):
    df = spark.range(10).selectExpr("id", "id % 3 AS key")
    counts_df = spark.range(2).selectExpr("id AS key", "4 AS n_rows")
    broadcast_join_df = lookup(df, counts_df, "key", "id", "left")
    request.getfixturevalue("no_broadcast")
    shuffle_join_df = lookup(df, counts_df, "key", "id", "left")
    assert "SortMergeJoin" not in get_executed_plan(broadcast_join_df)
    assert "SortMergeJoin" in get_executed_plan(shuffle_join_df)
    assert collect_sorted_tuples(broadcast_join_df) == collect_sorted_tuples(
        shuffle_join_df
    )


def test_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(0, 400_000, 1, 5).selectExpr(
        "id * 7919 % 400000", "sha1(string(id))"
    )
    assert (
        with_global_row_number(df.toDF("place", "load"), "place")
        .filter("number != place")
        .isEmpty()
    )


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    uri = f"file:{tmp_path}/a file.bin"
    with pytest.raises(InterruptedError), files.new_file(uri) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "a file.bin").exists()
    for _ in range(2):
        with files.new_file(uri) as stream:
            stream.write(b"whole")
    visible_contents = [
        file.read_bytes()
        for file in tmp_path.iterdir()
        if not file.name.startswith("_")
    ]
    assert visible_contents == [b"whole"]
