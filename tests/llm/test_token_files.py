import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from orbitherm.llm import queries, varbyte, word_cache
from orbitherm.llm.tables import WORD_TOKENIZER, tokenizer_path
from orbitherm.llm.text_encoder import TextEncoder
from orbitherm.llm.token_files import read_token_files, write_token_files
from orbitherm.sources.literal import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path(WORD_TOKENIZER), 2, words_apart=True)


def reference_token_ids(tokenizer, text: str | None, end_id: int = 2) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def test_varbyte_control_and_data_byte_layout():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 255]))
    assert control == bytes([0b11100100, 0])
    assert data == bytes([*range(1, 11), 255, 0, 0, 0])
    with pytest.raises(ValueError, match="control bytes"):
        varbyte.decode(control, data[:-1], 5)


@given(st.lists(st.integers(1, 32).flatmap(lambda n: st.integers(0, 2**n - 1))))
def test_varbyte_round_trip(values):
    encoded = varbyte.encode(np.array(values, np.uint32))
    assert varbyte.decode(*encoded, len(values)).tolist() == values


@settings(max_examples=300)
@given(st.lists(st.text() | st.text("aJSÉ\u030c\u0338'st.,!<1 \n\xa0"), min_size=1))
@example([*EDGE_CASE_TEXTS[1:], "J\u030c", "a <|ENDOFTEXT|>"])
def test_per_word_encoding_matches_reference_tokenizer(encoder, tokenizer, texts):
    packed = encoder.encode([text.encode() for text in texts])
    actual = [np.frombuffer(ids, np.uint16).tolist() for ids in packed]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_full_word_cache_does_not_change_token_ids(tokenizer, monkeypatch, rng):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 10)
    encoder = TextEncoder(tokenizer_path(WORD_TOKENIZER), 2, words_apart=True)
    for text in (generate_text(rng, 900), generate_text(rng, 900)):
        [packed] = encoder.encode([text.encode()])
        assert np.frombuffer(packed, np.uint16).tolist() == reference_token_ids(
            tokenizer, text
        )


def test_token_files_contain_all_documents_in_order(spark, tmp_path, tokenizer, rng):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 150_000),
        *(generate_text(rng, 1500) for _ in range(300)),
    ]
    rows = [(None, "no id"), (3, "twice"), (3, "twice")]
    rows += [(7 * n + 4, text) for n, text in enumerate(texts)]
    shuffled_df = create_literal_df(
        spark, rng.sample(rows, len(rows)), "doc_id bigint, text string"
    )
    encoder = TextEncoder(tokenizer_path(WORD_TOKENIZER), 2, words_apart=True)
    manifest = collect_sorted_tuples(
        write_token_files(with_clashing_columns(shuffled_df), str(tmp_path), encoder)
    )

    expected, offset = [], 0
    for doc_id, text in rows:
        ids = reference_token_ids(tokenizer, text)
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == expected
    assert len(manifest) > 1
    end_offsets = np.cumsum([n_tokens for *_, n_tokens in manifest]).tolist()
    assert [file[1] for file in manifest] + [offset] == [0, *end_offsets]

    token_counts = Counter(token_id for *_, ids in expected for token_id in ids)
    ids_by_rank = np.fromfile(tmp_path / "ranks.u32", "<u4").tolist()
    assert ids_by_rank == sorted(
        range(encoder.n_ids), key=lambda token_id: (-token_counts[token_id], token_id)
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("*.svb")) < 1.6 * offset


def test_whitespace_preserving_tokenizer_with_ids_above_uint16(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="words apart"):
        TextEncoder(path, 70_000, words_apart=True)
    write_token_files(
        documents(spark, EDGE_CASE_TEXTS), str(tmp_path), TextEncoder(path, 70_000)
    )
    actual = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "doc_id", "ids"
    )
    tokenizer = Tokenizer.from_file(path)
    assert [ids for _, ids in actual] == [
        reference_token_ids(tokenizer, text, 70_000) for text in EDGE_CASE_TEXTS
    ]

    # Truncate the file to simulate corruption.
    [file] = tmp_path.glob("*.svb")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged block"):
        read_token_files(spark, str(tmp_path)).collect()


def test_incomplete_output_raises_and_empty_input_round_trips(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    encoder = TextEncoder(tokenizer_path(WORD_TOKENIZER), 2)
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == []


def test_stored_token_ids_query_matches_reference_tokenizer(
    spark, shared_dir, tokenizer
):
    expected, offset = [], 0
    for row in sorted(
        read_table_rows(shared_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(reference_token_ids(tokenizer, row["text"]), "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_tuples(queries.stored_token_ids(spark, shared_dir)) == expected
    )
