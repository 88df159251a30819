import hashlib
from itertools import pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from orbitherm.llm import pieces, queries
from orbitherm.llm.pieces import PieceCodec
from orbitherm.llm.tables import PIECE_MODEL, tokenizer_path
from orbitherm.llm.tasks import read_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples

# Characters that normalization rules compose, decompose, remove or map to spaces.
EDGE_CASE_CHARS = "ae A\t\n\x00\x01̣́ ¨​　▁ﬁ㍿ﷺｶﾞ각①𝒳�"


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field, padding the length varint to four bytes."""
    length_varint = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)] + [
        len(payload) >> 21
    ]
    return bytes([field_number << 3 | 2, *length_varint]) + payload


def piece(text: str, kind: int = 1) -> bytes:
    return field(1, field(1, text.encode()) + bytes([3 << 3, kind]))


def with_normalization_rules(model: bytes, rule_name: str, **flags: bool) -> bytes:
    flags = {"add_dummy_prefix": True, "escape_whitespaces": True} | flags
    normalizer = SentencePieceNormalizer(rule_name=rule_name, **flags)
    return model + field(3, normalizer.serialized_normalizer_spec())


VARIANTS = {
    "as given": lambda model: model,
    "nfkc": lambda model: with_normalization_rules(
        model, "nfkc", remove_extra_whitespaces=False
    ),
    "squeezed": lambda model: with_normalization_rules(
        model, "nmt_nfkc", remove_extra_whitespaces=True
    ),
    "folded, no dummy": lambda model: with_normalization_rules(
        model, "nmt_nfkc_cf", add_dummy_prefix=False
    ),
    "user symbols": lambda model: with_normalization_rules(
        model + piece("ﬁ①", 4) + piece("ﬁ①a", 4), "nfkc"
    ),
    "no byte fallback": lambda _: with_normalization_rules(
        piece("<unk>", 2) + b"".join(map(piece, ["▁", "a", "e", "▁a", "ae"])),
        "nmt_nfkc",
    ),
}


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module", params=VARIANTS)
def codec_and_library(request, model_path):
    model = VARIANTS[request.param](read_model(model_path))
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@settings(max_examples=200)
@given(st.lists(st.text(EDGE_CASE_CHARS) | st.text(), min_size=1, max_size=5))
@example([*EDGE_CASE_TEXTS[1:], "aﬁ①ﬁ①a ﬁ"])
def test_ids_and_offsets_match_sentencepiece(codec_and_library, texts):
    codec, processor = codec_and_library
    for text, encoding in zip(texts, codec.encode([text.encode() for text in texts])):
        expected = processor.encode_as_offset_mapping(text.encode())
        assert encoding.ids.tolist() == expected["ids"]
        assert list(pairwise(encoding.bounds.tolist())) == expected["offsets"]


def test_token_spans_reconstruct_original_text(spark, model_path, rng):
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 100_000)]
    processor = SentencePieceProcessor(model_file=model_path)
    encoded_df = pieces.encode(
        with_clashing_columns(documents(spark, texts)), model_path
    )
    encoded_by_id = index_by_id(encoded_df)
    decoded_by_id = index_by_id(pieces.decode(encoded_df, model_path))
    for doc_id, text in enumerate(texts):
        row, text_bytes = encoded_by_id[doc_id], (text or "").encode()
        assert row["ids"] == processor.encode(text_bytes)
        spans = zip(row["starts"], row["ends"], strict=True)
        assert b"".join(text_bytes[start:end] for start, end in spans) == text_bytes
        assert decoded_by_id[doc_id]["text"] == processor.decode(row["ids"])


def test_duplicate_rows_nulls_and_empty_input(spark, model_path):
    docs_df = spark.sql(
        "FROM VALUES (1L, 'a b'), (1L, 'a b'), (NULL, NULL) AS t(doc_id, text)"
    )
    actual = collect_sorted_tuples(
        pieces.encode(docs_df, model_path, with_decoded=True),
        "doc_id",
        "ends",
        "decoded",
    )
    assert actual == [(None, [], ""), (1, [1, 3], "a b"), (1, [1, 3], "a b")]
    token_ids_df = spark.sql(
        "FROM VALUES (1L, NULL), (NULL, array(264, NULL)) AS t(doc_id, ids)"
    )
    assert collect_sorted_tuples(pieces.decode(token_ids_df, model_path)) == [
        (None, "a"),
        (1, ""),
    ]
    assert collect_sorted_tuples(pieces.encode(documents(spark, []), model_path)) == []


def test_piece_digests_match_sentencepiece(spark, shared_dir, model_path):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    processor = SentencePieceProcessor(model_file=model_path)
    expected = []
    for row in read_table_rows(shared_dir, "documents"):
        ids = processor.encode(row["text"])
        digests = hash_text(",".join(map(str, ids))), hash_text(processor.decode(ids))
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert collect_sorted_tuples(queries.piece_digests(spark, shared_dir)) == sorted(
        expected
    )
