from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from orbitherm.llm import queries
from orbitherm.llm.tables import PIECE_MODEL, tokenizer_path
from orbitherm.llm.token_counts import PieceAutomaton, count_tokens, read_word_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    spaced_words,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples


def count_tokens_greedy(word: str, pieces: set[str]) -> int:
    count, start = 0, 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = [
            e
            for e in range(start + 1, len(word) + 1)
            if prefix + word[start:e] in pieces
        ]
        if not ends:
            return 0
        count, start = count + 1, max(ends)
    return count


def build_word_piece_model(pieces: list[str]) -> WordPiece:
    vocabulary = {
        piece: token_id
        for token_id, piece in enumerate(dict.fromkeys(["[UNK]", *pieces]))
    }
    return WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)


@settings(max_examples=500)
@given(
    st.sets(st.from_regex(r"(##)?[abé]{1,4}", fullmatch=True), max_size=25),
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=20),
)
def test_automaton_counts_match_greedy_tokenization(pieces, words):
    for vocabulary in (pieces, pieces | {"a", "b", "##a", "##b"}):
        automaton = PieceAutomaton(vocabulary)
        for word in words:
            assert automaton.count(word.encode()) == count_tokens_greedy(
                word, vocabulary
            )


def test_counts_match_word_piece_tokenizer(spark, shared_dir):
    model = build_word_piece_model(read_word_pieces(tokenizer_path(PIECE_MODEL)))
    results = index_by_id(queries.word_piece_counts(spark, shared_dir))
    rows = read_table_rows(shared_dir, "documents")
    assert len(results) == len(rows)
    for row in rows:
        expected = sum(len(model.tokenize(word)) for word in spaced_words(row["text"]))
        assert results[row["doc_id"]]["n_tokens"] == expected


def test_edge_case_texts_and_unknown_words(spark, tmp_path):
    path = tmp_path / "vocabulary.json"
    Tokenizer(build_word_piece_model(["w", "##w", "##www", "x", "Two", "##ords"])).save(
        str(path)
    )
    texts = [*EDGE_CASE_TEXTS, "x words " * 300_000]
    results = index_by_id(
        count_tokens(with_clashing_columns(documents(spark, texts)), str(path))
    )
    counts = {texts[doc_id]: tuple(row.values())[1:] for doc_id, row in results.items()}
    assert counts[None] == counts[""] == counts[" "] == (0, 0, 0)
    assert counts["Two words"] == (2, 3, 0)
    assert counts["12 345 !?"] == (3, 3, 3)
    assert counts["w" * 20_000] == (1, 1 + 6666 + 1, 0)
    assert counts[texts[-1]] == (600_000, 900_000, 0)


def test_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    path = tmp_path / "vocabulary.txt"
    path.write_text("a\n##a\n")
    docs_df = spark.sql(
        "FROM VALUES (1L, 'aa'), (1L, 'aa'), (NULL, 'a') AS t(doc_id, text)"
    )
    counts_df = count_tokens(docs_df, str(path))
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert count_tokens(documents(spark, []), str(path)).count() == 0
