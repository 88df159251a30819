"""Dictionary-encode the words in a block of texts and compute rolling n-gram hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from orbitherm.llm.arrays import (
    lengths_to_offsets,
    to_bytes_list,
    to_binary_array,
    ranges,
)

_SPACE = ord(" ")
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Word-splitting rules, as `bytes.translate` tables that map every separator to a space.
WHITESPACE_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """The concatenated words of several texts, stored as indices into a shared vocabulary."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: list[bytes],
        translation_table: bytes | None,
        separator: bytes = b" ",
    ) -> "Words":
        data = np.frombuffer(
            separator.join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        in_word = data != ord(separator)
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        encoded = to_binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        text_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def gram_hashes(
        self, size: int, short_as_one: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each n-gram of `size` words, and the n-gram count per text.

        A text with fewer than `size` words has no n-grams. If `short_as_one` is set, its words, if
        any, are hashed as a single n-gram instead.
        """
        word_hashes = map(xxhash.xxh3_64_intdigest, to_bytes_list(self.vocabulary))
        padded_offsets = lengths_to_offsets(self.counts + size - 1)
        padded = np.zeros(padded_offsets[-1] + size, np.uint64)
        padded[ranges(padded_offsets[:-1], self.counts)] = np.fromiter(
            word_hashes, np.uint64
        )[self.ids]
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(size):
            rolling_hashes *= _ROLLING_HASH_MULTIPLIER
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        ngram_counts = np.maximum(
            self.counts - size + 1, np.minimum(self.counts, int(short_as_one))
        )
        return rolling_hashes[ranges(padded_offsets[:-1], ngram_counts)], ngram_counts
