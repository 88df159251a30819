"""SentencePiece encoding that maps every piece to its byte span in the original text.

Spans allow annotations on the raw text, such as masks or labels, to be mapped to tokens. Text is
normalised here to track its alignment, and the library only segments the normalised text. Piece
boundaries are then mapped back to source offsets through the alignment.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from orbitherm.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_bytes_list,
    to_binary_array,
    batch_slices,
)
from orbitherm.llm.normalisation import Normaliser
from orbitherm.llm.piece_model import read_settings, without_normalisation
from orbitherm.llm.tasks import BLOCK_BYTES, map_texts, read_model, ship_package
from orbitherm.llm.word_cache import WordCache
from orbitherm.llm.words import Words

# This byte never occurs in valid UTF-8.
_SPLIT_MARKER = b"\xff"


@dataclass(frozen=True)
class Encoding:
    """An encoded text. Piece `i` has id `ids[i]` and source byte span `bounds[i]:bounds[i + 1]`."""

    ids: np.ndarray
    bounds: np.ndarray


class PieceCodec:
    """Produces the same token ids as SentencePiece, without BOS/EOS tokens or sampling."""

    def __init__(self, model: bytes):
        settings = read_settings(model)
        self._normaliser = Normaliser(settings)
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(
            model_proto=without_normalisation(model)
        )
        pieces = [
            processor.id_to_piece(piece_id).encode()
            for piece_id in range(len(processor))
        ]
        sizes = [
            1 if processor.is_byte(piece_id) else len(piece)
            for piece_id, piece in enumerate(pieces)
        ]
        self._sizes = np.array(sizes)
        # BPE merges stay within words if space is in the vocabulary and only ever prefixes a piece.
        space = self._normaliser.space
        leading_spaces = re.compile(b"(?:%b)*" % space)
        has_inner_space = any(
            space in piece[leading_spaces.match(piece).end() :] for piece in pieces
        )
        self._words_apart = settings.is_bpe and space in pieces and not has_inner_space

    def encode(self, texts: list[bytes]) -> list[Encoding]:
        normalised = [self._normaliser.normalise(text) for text in texts]
        words = Words.of(
            [self._with_cuts(text) for text, _ in normalised], None, _SPLIT_MARKER
        )
        packed_ids = self._cache.encode(words)
        return [
            self._project(ids, source_offsets)
            for ids, (_, source_offsets) in zip(packed_ids, normalised)
        ]

    def decode(self, id_lists: list[np.ndarray]) -> list[str]:
        return [self._library.decode(ids) if len(ids) else "" for ids in id_lists]

    def _with_cuts(self, text: bytes) -> bytes:
        """Insert a split marker before each run of spaces, unless it could change tokenization."""
        if not self._words_apart:
            return text
        space = self._normaliser.space
        return text.replace(space, _SPLIT_MARKER + space).replace(
            space + _SPLIT_MARKER, space
        )

    def _segment(self, words: list[bytes]) -> list[bytes]:
        """Return packed ids per word. Unknown pieces vary in size, so store their negated size."""
        id_lists = self._segmenter.encode(words, num_threads=1)
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        if len(unknown_indices := np.flatnonzero(ids == self._segmenter.unk_id())):
            piece_lists = self._segmenter.encode(words, out_type=bytes, num_threads=1)
            pieces = list(chain.from_iterable(piece_lists))
            ids[unknown_indices] = [-len(pieces[index]) for index in unknown_indices]
        return to_bytes_list(
            to_binary_array(ids, lengths_to_offsets(list(map(len, id_lists))))
        )

    def _project(self, packed_ids: bytes, source_offsets: np.ndarray) -> Encoding:
        ids = np.frombuffer(packed_ids, np.int32)
        is_unknown = ids < 0
        sizes = np.where(is_unknown, -ids, self._sizes.take(ids, mode="clip"))
        return Encoding(
            np.where(is_unknown, self._library.unk_id(), ids),
            source_offsets[lengths_to_offsets(sizes)],
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._segment)


def encode(docs: DataFrame, model_path: str, with_decoded: bool = False) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `ids` and byte spans (`starts`, `ends`).

    Spans are half-open and contiguous. The dummy prefix has an empty span, as do all but the last
    piece of a character split across pieces. `with_decoded` adds the decoded text, which shows what
    is lost in normalisation. Null or empty text produces no pieces.
    """
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(read_model(model_path)))

    def encode_batch(texts: list[bytes]) -> list:
        encodings = codec.value.encode(texts)
        ids = [encoding.ids for encoding in encodings]
        starts = [encoding.bounds[:-1] for encoding in encodings]
        ends = [encoding.bounds[1:] for encoding in encodings]
        offsets = lengths_to_offsets([len(token_ids) for token_ids in ids])
        list_arrays = [
            to_list_array(np.concatenate(arrays), offsets)
            for arrays in (ids, starts, ends)
        ]
        return [
            np.diff(offsets),
            *list_arrays,
            *([codec.value.decode(ids)] if with_decoded else []),
        ]

    schema = "n_tokens bigint, ids array<int>, starts array<int>, ends array<int>"
    return map_texts(
        docs.select("doc_id", "text"),
        encode_batch,
        schema + ", decoded string" * with_decoded,
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    Null ids are skipped and a null array decodes to an empty string. An out-of-range id is an error.
    """
    ship_package(encoded.sparkSession)
    codec = encoded.sparkSession.sparkContext.broadcast(
        PieceCodec(read_model(model_path))
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(
                batch["ids"].value_lengths().to_numpy(), BLOCK_BYTES
            ):
                texts = codec.value.decode(
                    [ids.values.to_numpy() for ids in batch["ids"][row_slice]]
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    ids_df = encoded.selectExpr(
        "doc_id", "coalesce(array_compact(CAST(ids AS array<int>)), array()) AS ids"
    )
    return ids_df.mapInArrow(
        decode_batches, ids_df.selectExpr("doc_id", "'' AS text").schema
    )
