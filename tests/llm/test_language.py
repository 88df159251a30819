import random
from collections import Counter

import numpy as np
import pytest

from orbitherm.llm import language, queries
from orbitherm.sources.literal import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta to mi na".split(),
    "bb": "sch ung ver ein lich ür".split(),
    "cc": "да но при ско ве ть".split(),
}


def create_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def lessons():
    rng = random.Random(1)
    return [
        (lang, generate_text(rng, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(6)
    ]


@pytest.fixture(scope="module")
def prototypes(spark, lessons):
    invalid_rows = [(None, "unlabelled words"), ("aa", None), ("dd", "12 34")]
    return language.learn_prototypes(create_labelled_df(spark, lessons + invalid_rows))


def reference_profile(text: str) -> np.ndarray:
    def encode_letter(code_point: int, shift: int) -> np.ndarray:
        packed = np.frombuffer(
            language.letter_bits(code_point, language.DIMENSIONS), np.uint8
        )
        return np.roll(1 - 2 * np.unpackbits(packed).astype(int), 8 * shift)

    letters = [0, *(ord(c.lower()[0]) if c.isalpha() else 0 for c in text), 0]
    counts = Counter(
        trigram for trigram in zip(letters, letters[1:], letters[2:]) if trigram[1]
    )
    return sum(
        round(4 * n**0.5)
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), n in counts.items()
    )


def test_prototypes_aggregate_all_training_texts_per_language(prototypes, lessons):
    assert prototypes.languages == tuple(SYLLABLES)
    for lang, profile in zip(prototypes.languages, prototypes.profiles):
        combined_text = " ".join(text for label, text in lessons if label == lang)
        np.testing.assert_array_equal(profile, reference_profile(combined_text))


def test_predicts_language_with_highest_cosine_similarity(spark, prototypes, rng):
    texts = [
        *(
            generate_text(rng, n, syllables)
            for syllables in SYLLABLES.values()
            for n in (5, 60_000)
        ),
        *EDGE_CASE_TEXTS,
    ]
    results = index_by_id(
        language.identify_languages(
            with_clashing_columns(documents(spark, texts)), prototypes
        )
    )
    assert [results[n]["lang_pred"] for n in range(6)] == [
        "aa",
        "aa",
        "bb",
        "bb",
        "cc",
        "cc",
    ]
    for doc_id, text in enumerate(texts):
        prediction = results[doc_id]["lang_pred"], results[doc_id]["score"]
        if not any(map(str.isalpha, text or "")):
            assert prediction == ("und", 0)
            continue
        profile = reference_profile(text)
        norm_products = np.linalg.norm(prototypes.profiles, axis=1) * np.linalg.norm(
            profile
        )
        similarities = prototypes.profiles @ profile / norm_products
        expected_score = pytest.approx(max(0, similarities.max()), abs=1e-8)
        assert prediction == (
            prototypes.languages[similarities.argmax()],
            expected_score,
        )


def test_filter_drops_documents_matching_no_language(spark, prototypes, rng):
    texts = [generate_text(rng, 60, syllables) for syllables in SYLLABLES.values()] + [
        "ελληνικά γράμματα",
        "12",
        None,
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    docs_df = docs_df.union(docs_df).replace({0: None}, subset="doc_id")
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id < 3")
    assert collect_sorted_tuples(
        language.filter_by_language(docs_df, prototypes)
    ) == collect_sorted_tuples(expected_df)
    single_language_df = language.filter_by_language(
        docs_df, prototypes, languages=["bb"]
    )
    assert collect_sorted_tuples(single_language_df, "doc_id") == [(1,), (1,)]


def test_ties_are_broken_alphabetically(spark):
    tied_prototypes = language.learn_prototypes(
        create_labelled_df(spark, [("y", "same text"), ("x", "same text")])
    )
    assert collect_sorted_tuples(
        language.identify_languages(documents(spark, ["Same text"]), tied_prototypes)
    ) == [(0, "x", 1.0, 8)]


def test_empty_training_set(spark):
    empty_prototypes = language.learn_prototypes(create_labelled_df(spark, []))
    docs_df = documents(spark, ["some words", "12"])
    assert (
        collect_sorted_tuples(
            language.identify_languages(docs_df, empty_prototypes), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_sorted_tuples(
        language.filter_by_language(docs_df, empty_prototypes), "doc_id"
    ) == [(0,)]
    assert (
        collect_sorted_tuples(
            language.identify_languages(documents(spark, []), empty_prototypes)
        )
        == []
    )


def test_held_out_accuracy(spark, shared_dir):
    results = index_by_id(queries.predicted_languages(spark, shared_dir))
    rows = read_table_rows(shared_dir, "documents")
    held_out = [row for row in rows if results[row["doc_id"]]["held_out"]]
    is_correct = [
        results[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ]
    assert 0.15 < len(held_out) / len(results) < 0.25
    assert np.mean(is_correct) > 0.97
