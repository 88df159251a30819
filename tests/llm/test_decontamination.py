import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orbitherm.llm import queries, statements
from orbitherm.llm.decontamination import (
    SearchConfig,
    find_contamination,
    drop_contaminated,
    summarize_leaked_items,
)
from orbitherm.llm.suffix_array import SuffixArray
from orbitherm.sources.literal import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    index_by_id,
    documents,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def reference_matches(text, items, window: int) -> list[tuple]:
    words, matches = alphanumeric_words(text), set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        for start, item_start in np.ndindex(len(words), len(item_words)):
            pairs = list(
                zip(words[start : start + len(item_words)], item_words[item_start:])
            )
            length = next((n for n, (a, b) in enumerate(pairs) if a != b), len(pairs))
            extends_left = (
                start and item_start and words[start - 1] == item_words[item_start - 1]
            )
            if length >= min(window, len(item_words)) and not extends_left:
                matches.add((start, length, str(item_id), item_start))
    return sorted(matches)


@given(st.lists(st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=5))
def test_suffix_array_is_sorted(texts):
    index = SuffixArray(
        np.array(sum(texts, []), int), np.array([len(text) for text in texts])
    )
    symbols = index.symbols.tolist()
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 70_000]), max_size=30), min_size=1, max_size=4
    ),
    st.lists(
        st.lists(st.sampled_from([0, 1, 70_000, 80_000]), min_size=1, max_size=6),
        max_size=8,
    ),
)
def test_search_finds_all_pattern_occurrences(texts, patterns):
    index = SuffixArray(
        np.array(sum(texts, []), int), np.array([len(text) for text in texts])
    )
    patterns = patterns + [text[1:] for text in texts if text[1:]]
    lengths = np.array([len(pattern) for pattern in patterns], int)
    bounds = index.search(
        np.array(sum(patterns, []), int), lengths.cumsum() - lengths, lengths
    )
    symbols = index.symbols.tolist()
    for pattern, low, high in zip(patterns, *bounds):
        positions = [
            i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.order[low:high]) == positions


@pytest.mark.parametrize(
    "search",
    [SearchConfig(window=5), SearchConfig(5, shard_bytes=200, slice_bytes=150)],
    ids=["whole", "cut"],
)
def test_contamination_matches_brute_force_search(spark, rng, search):
    def generate_letters(n: int) -> str:
        return " ".join(rng.choices(["a", "B", "é,"], k=n))

    items = [(n, generate_letters(rng.randint(3, 14))) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "words"),
        (23, "a " * 9),
        items[0],
        (1, generate_letters(6)),
    ]
    texts = [
        *(generate_letters(rng.randint(0, 40)) for _ in range(60)),
        "a " * 50,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    results = index_by_id(
        find_contamination(docs_df.union(docs_df), benchmark(spark, items), search)
    )
    for doc_id, text in enumerate(texts):
        row, matches = results[doc_id], reference_matches(text, items, search.window)
        assert [tuple(match.values()) for match in row["matches"]] == matches
        assert row["n_words"] == len(alphanumeric_words(text))
        assert row["n_hit"] == len(
            {start + n for start, length, *_ in matches for n in range(length)}
        )
        assert row["item_ids"] == sorted({match[2] for match in matches})
        assert row["contaminated"] == bool(matches)


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(slice_bytes=60)], ids=["whole", "cut"]
)
def test_drops_only_documents_matching_a_full_window(spark, rng, search):
    item_words = [f"w{n}" for n in range(15)]
    texts = [
        generate_text(rng, 400_000) + " " + ", ".join(item_words[3:13]).upper(),
        "the item without an id",
        " ".join(item_words[:9]),
        " ".join(item_words[9:]),
        None,
    ]
    docs_df = with_clashing_columns(documents(spark, texts)).coalesce(1)
    docs_df = docs_df.replace({2: None}, subset="doc_id")
    benchmark_df = benchmark(
        spark, [(1, " ".join(item_words)), (None, "item without an ID")]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, search)
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        docs_df.filter("doc_id IS NULL OR doc_id > 2")
    )
    contaminated_df = find_contamination(docs_df, benchmark_df, search).filter(
        "contaminated"
    )
    expected = [(0, [400_000], ["1"]), (1, [1], [])]
    assert (
        collect_sorted_tuples(contaminated_df, "doc_id", "matches.start", "item_ids")
        == expected
    )


def test_summary_reports_longest_match_per_item_across_shards(spark):
    benchmark_df = benchmark(
        spark, [(1, "a b c d e f"), (2, "x y z"), (3, "never seen"), (None, "p q")]
    )
    texts = ["a b c", "p q then b c d e f", "b c d e f", "x y z, x y z", None, "x y z"]
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, SearchConfig(window=3, shard_bytes=10)
    )
    assert collect_sorted_tuples(summarize_leaked_items(result_df)) == [
        (None, 1, 2, 1, 0, 0),
        ("1", 3, 5, 1, 3, 1),
        ("2", 2, 3, 3, 0, 0),
    ]
    assert (
        collect_sorted_tuples(
            summarize_leaked_items(result_df.filter("NOT contaminated"))
        )
        == []
    )


def test_empty_tables(spark):
    docs_df = documents(spark, [None, "some words"])
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark(spark, []))
    ) == collect_sorted_tuples(docs_df)
    assert (
        collect_sorted_tuples(
            find_contamination(documents(spark, []), benchmark(spark, [(1, "a")]))
        )
        == []
    )


def test_benchmark_overlap_matches_duckdb(spark, shared_dir):
    expected = run_duckdb_query(statements.BENCHMARK_OVERLAP, shared_dir)
    assert_same_rows(queries.benchmark_overlap(spark, shared_dir), expected)
