import re
from collections import Counter

import numpy as np
import pytest

from orbitherm.llm import quality, quantiles, queries
from orbitherm.sources.literal import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_words,
    generate_text,
    spaced_words,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples


def create_documents_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_literal_df(
        spark, rows_with_ids, "doc_id bigint, lang string, source string, text string"
    )


def reference_counts(text: str | None) -> dict:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {start + n for start in starts for n in range(3)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_counts_for_edge_case_texts(spark, rng):
    half_repeated = " ".join(
        [f"a{n % 15}" for n in range(30)] + [f"b{n}" for n in range(30)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        half_repeated,
        generate_text(rng, 150_000),
    ]
    results = index_by_id(
        quality.evaluate_quality(
            create_documents_df(spark, [(None, None, text) for text in texts])
        )
    )
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= results[doc_id].items(), repr(text)[
            :40
        ]
        assert not (results[doc_id]["base_failed"] and results[doc_id]["kept"])
    assert not results[texts.index(half_repeated)]["base_failed"]


def test_quality_results_match_reference_counts_and_labels(spark, shared_dir):
    results = index_by_id(queries.quality_verdicts(spark, shared_dir))
    for row in read_table_rows(shared_dir, "documents"):
        assert reference_counts(row["text"]).items() <= results[row["doc_id"]].items()
    for label in read_table_rows(shared_dir, "labels"):
        result = results[label["doc_id"]]
        assert result["kept"] == (label["quality"] == 1 and not result["base_failed"])


def test_outlier_thresholds_depend_on_language_and_source(spark, rng, either_join):
    def generate_table_text() -> str:
        return " | ".join(generate_words(rng, 60))

    rows = [("en", "news", generate_text(rng, 80)) for _ in range(600)]
    rows += [
        (lang, "sheets", generate_table_text())
        for lang in ("en", None)
        for _ in range(60)
    ]
    groups = [
        ("en", "news"),
        ("en", "sheets"),
        ("en", "rare"),
        (None, None),
        ("rare", "sheets"),
    ]
    probe_text = generate_table_text()
    results = index_by_id(
        quality.evaluate_quality(
            create_documents_df(
                spark, rows + [(*group, probe_text) for group in groups]
            )
        )
    )
    assert all(results[doc_id]["kept"] for doc_id in range(len(rows)))
    probe_results = [results[len(rows) + n] for n in range(len(groups))]
    assert [result["kept"] for result in probe_results] == [
        False,
        True,
        False,
        True,
        False,
    ]
    assert "symbols" in probe_results[0]["outliers"]


def test_filter_returns_passing_rows_unchanged(spark, rng):
    texts = [generate_text(rng, 70) for _ in range(9)] + [
        generate_text(rng, 70).upper(),
        None,
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [("en", None, text) for text in texts])
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 0")).replace(
        {1: None}, subset="doc_id"
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs_df.filter("doc_id IS NULL OR doc_id < 9")
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_input_and_empty_texts(spark, texts):
    result_df = quality.evaluate_quality(
        create_documents_df(spark, [("en", "news", text) for text in texts])
    )
    assert collect_sorted_tuples(result_df, "kept") == [(False,)] * len(texts)


def test_sketch_merge_is_exact_and_quantiles_are_within_error_bound(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 5000), np.zeros(1000))
    df = create_literal_df(
        spark, [(n % 7, v) for n, v in enumerate(values)], "part int, value double"
    )
    merged_df = quantiles.merge(quantiles.build_sketches(df, ["part"]), [])
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        quantiles.build_sketches(df, [])
    )
    n_values, *estimates = quantiles.estimate_quantiles(
        merged_df, [], a=0.1, b=0.5, c=0.99
    ).first()
    expected = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert n_values == len(values)
    np.testing.assert_allclose(estimates, expected, rtol=quantiles.RELATIVE_ERROR)
