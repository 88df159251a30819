import pytest
from hypothesis import given
from hypothesis import strategies as st

from orbitherm.llm import licenses, queries
from orbitherm.llm.license_templates import LICENSE_NOTICES, Template
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    index_by_id,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples

LICENSE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def reference_findings(text: str | None) -> dict:
    words = alphanumeric_words(text)
    matches = [
        (start, label)
        for label, phrase in (
            (label, phrase.split()) for label, phrase in LICENSE_PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=[None])[0],
        "last_word": max(matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def assert_base_findings(spark, data_dir: str) -> dict:
    results = index_by_id(queries.license_findings(spark, data_dir))
    rows = read_table_rows(data_dir, "documents")
    assert len(results) == len(rows)
    for row in rows:
        actual = results[row["doc_id"]]
        assert reference_findings(row["text"]).items() <= actual.items()
        assert set(actual["base_labels"].split(",")) <= {
            "",
            *actual["labels"].split(","),
        }
    return results


def test_finds_all_base_phrase_occurrences(spark, tmp_path, rng, either_join):
    parts = [
        *LICENSE_PHRASES.values(),
        "under the",
        "MIT-License",
        "CC_BY",
        "nc",
        "version 2.0",
        "é",
        "\n",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by nc " * 3000,
        generate_text(rng, 200_000) + " Under the MIT license",
    ]
    with_clashing_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_base_findings(spark, str(tmp_path))


def test_findings_in_shared_documents(spark, shared_dir):
    results = assert_base_findings(spark, shared_dir)
    assert {"", "gpl-3", "all-rights-reserved"} <= {
        row["labels"] for row in results.values()
    }
    assert all(row["score"] == bool(row["labels"]) for row in results.values())


def test_detects_notices_with_insertions_and_deletions(spark, rng):
    texts = []
    for notice in LICENSE_NOTICES:
        words = alphanumeric_words(notice.text)
        words[-5:-4], words[4:4] = [], ["two", "more"]
        texts.append(
            f"{generate_text(rng, 30)} {' '.join(words)} {generate_text(rng, 30)}"
        )
    for doc_id, row in index_by_id(
        licenses.detect_licenses(documents(spark, texts), LICENSE_NOTICES)
    ).items():
        n_words = len(alphanumeric_words(LICENSE_NOTICES[doc_id].text))
        [span] = row["spans"]
        assert (span["template"], span["start"], span["end"]) == (
            doc_id,
            30,
            31 + n_words,
        )
        assert row["labels"] == [LICENSE_NOTICES[doc_id].label]
        assert row["score"] == (n_words - 1) / (n_words + 1)


def test_candidate_matches_must_meet_alignment_threshold(spark, rng):
    words = [f"w{n}" for n in range(40)]
    swapped = [
        word
        for n in range(0, 40, 10)
        for word in words[n + 5 : n + 10] + words[n : n + 5]
    ]
    texts = [
        " ".join(variant) for variant in (swapped, words[:25], words[5:], words + words)
    ]
    result_df = licenses.detect_licenses(
        documents(spark, texts), [Template("t", " ".join(words), 0.8)]
    )
    assert collect_sorted_tuples(result_df, "doc_id", "spans.start", "score") == [
        (0, [], 0),
        (1, [], 0),
        (2, [0], 35 / 40),
        (3, [0, 40], 1),
    ]


def test_overlapping_matches_duplicate_rows_and_null_ids(spark):
    values = "(1L, 'a a a a a'), (1L, 'a a a a a'), (1L, 'b'), (NULL, 'b a a a a')"
    docs_df = spark.sql(f"FROM VALUES {values} AS t(doc_id, text)")
    actual = collect_sorted_tuples(
        licenses.detect_licenses(docs_df, [Template("t", "a a a a")]),
        "doc_id",
        "spans.start",
    )
    assert actual == [(None, [1]), (1, []), (1, [0, 1]), (1, [0, 1])]


def test_empty_input_and_invalid_templates(spark):
    assert collect_sorted_tuples(licenses.detect_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses.detect_licenses(documents(spark, []), [Template("t", "too short")])


@given(st.text("abc", max_size=15), st.text("abc", min_size=1, max_size=15))
def test_lcs_length_matches_dynamic_programming_reference(passage, template):
    row = [0] * (len(template) + 1)
    for word in passage:
        prev_row, row = row, [0]
        for i, template_word in enumerate(template):
            row.append(
                prev_row[i] + 1
                if word == template_word
                else max(row[-1], prev_row[i + 1])
            )
    assert licenses.lcs_length(passage, template) == row[-1]
