from itertools import combinations

import numpy as np
import pytest

from orbitherm.llm import near_duplicates, queries, statements
from orbitherm.llm.components import connected_components
from orbitherm.llm.minhash import MinHash
from orbitherm.llm.near_duplicates import drop_duplicates, find_duplicate_groups
from orbitherm.sources.literal import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    run_duckdb_query,
    spaced_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples

TRIGRAM_MINHASH = MinHash(shingle_words=3, threshold=0.85)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts, minhash: MinHash) -> list[tuple]:
    def get_shingles(text) -> set:
        words = spaced_words(text, lower=True)
        size = minhash.shingle_words
        return {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        n_common = len(a & b)
        threshold_pct = round(100 * minhash.threshold)
        return n_common > 0 and 100 * n_common >= threshold_pct * (
            len(a) + len(b) - n_common
        )

    shingle_sets = list(map(get_shingles, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = reference_connected_components(ids, edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n) for n in ids
    ]


def apply_random_edits(
    rng, words: list[str], n_edits: int, replacement_lengths=(0, 1, 2)
) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = generate_words(
            rng, rng.choice(replacement_lengths)
        )
    return words


def test_duplicate_groups_match_all_pairs_comparison(spark, rng, either_join):
    texts = []
    for n_words in (12, 40, 120):
        base = mutated = generate_words(rng, n_words)
        for _ in range(60):
            mutated = apply_random_edits(rng, mutated, 1, [1])
            truncated = base[: rng.randint(1, n_words)]
            texts += map(
                " ".join,
                [apply_random_edits(rng, base, rng.randint(1, 5)), mutated, truncated],
            )
    at_threshold = [f"w{n}" for n in range(22)]
    texts += [
        " ".join(at_threshold),
        " ".join(at_threshold[:19]),
        "TWO\twords",
        *EDGE_CASE_TEXTS,
        None,
    ]
    rng.shuffle(texts)
    groups_df = find_duplicate_groups(
        with_clashing_columns(documents(spark, texts)), TRIGRAM_MINHASH
    )
    assert collect_sorted_tuples(groups_df) == reference_duplicate_groups(
        texts, TRIGRAM_MINHASH
    )


def test_skewed_groups_generate_few_candidate_pairs(spark, rng, monkeypatch):
    original_confirmed = near_duplicates._confirmed
    candidate_counts = []

    def count_and_confirm(candidates, *args):
        candidate_counts.append(candidates.distinct().count())
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    base = generate_words(rng, 100)
    shared_prefix = generate_text(rng, 60)
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randint(0, 6), [1]))
        for _ in range(900)
    ]
    texts += [f"{shared_prefix} {generate_text(rng, 30)}" for _ in range(500)] + [
        generate_text(rng, 20)
    ] * 300
    assert collect_sorted_tuples(
        find_duplicate_groups(documents(spark, texts))
    ) == reference_duplicate_groups(texts, MinHash())
    assert sum(candidate_counts) < 6 * len(texts)


def test_drop_duplicates_keeps_one_row_per_group(spark, rng):
    long_doc_words = generate_words(rng, 100_000)
    rows = [
        (9, " ".join(long_doc_words)),
        (4, " ".join(apply_random_edits(rng, long_doc_words, 500))),
        (1, None),
        (2, None),
    ]
    rows += [(5, "same row"), (5, "same row"), (6, "Same row"), (None, "same row")]
    docs_df = with_clashing_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string")
    )
    deduped_df = drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(
        docs_df.filter("doc_id IS NULL OR doc_id < 6").distinct()
    )


def test_empty_input(spark):
    assert collect_sorted_tuples(drop_duplicates(documents(spark, []))) == []


def test_near_duplicate_groups_match_duckdb(spark, shared_dir):
    expected = run_duckdb_query(statements.NEAR_DUPLICATE_GROUPS, shared_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, shared_dir), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark, rng):
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((399, n) for n in range(100, 399)),
        (7, 7),
        (100, 399),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    expected = [
        pair
        for pair in reference_connected_components(range(600), edges).items()
        if pair[0] != pair[1]
    ]
    components_df = connected_components(
        create_literal_df(spark, [*edges, (3, None)], "x bigint, y bigint")
    )
    assert collect_sorted_tuples(components_df) == expected


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    texts = [
        b" ".join(b"%d" % n for n in range(start, start + 90))
        for start in range(0, 6000, 10)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(texts))
    agreement_rates = (signatures[1:] == signatures[:-1]).mean(axis=1)
    assert agreement_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement_rates.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 128), rel=0.15)
    assert agreement_rates.min() * 128 >= minhash.min_agreement


def test_lsh_band_size_is_derived_from_threshold():
    assert (MinHash().band_size, TRIGRAM_MINHASH.band_size) == (4, 5)
    with pytest.raises(ValueError, match="too few"):
        MinHash(threshold=0.1, n_hashes=16)
