"""A wrapper around a `tokenizers` tokenizer that caches word encodings."""

import os
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched

import numpy as np
from tokenizers import Tokenizer

from orbitherm.llm.arrays import to_bytes_list, to_binary_array
from orbitherm.llm.tasks import read_model
from orbitherm.llm.word_cache import WordCache
from orbitherm.llm.words import WHITESPACE_TABLE, Words

_CLOSING_MARKS = b'.,;:!?)"#$%&*'
_IS_CLOSING = bytes(byte in _CLOSING_MARKS for byte in range(256))

# UTF-8 lead bytes of combining accents, which may compose with only one case of a letter.
_ACCENT_LEAD_BYTES = (b"\xcc", b"\xcd")

_PROBE_TEXT = b" One WORD...\n\ttwo  w\xc3\xb6rds 1 2 " + b"".join(
    b"a%cB " % m for m in _CLOSING_MARKS
)
_WORDS_PER_TEXT = 400


class TextEncoder:
    """Encodes texts as packed token IDs, appending `end_id` but adding no other special tokens.

    Set `words_apart` if the tokenizer encodes lowercase words independently: it ignores case, drops
    whitespace, and never merges across whitespace or between a letter and closing punctuation. Each
    distinct word is then encoded only once, which produces the same IDs several times faster.
    """

    def __init__(self, tokenizer_path: str, end_id: int, words_apart: bool = False):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(read_model(tokenizer_path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab = tokenizer.get_vocab()
        self.n_ids = max(end_id, *vocab.values()) + 1
        self.id_type = "H" if self.n_ids <= 1 << 16 else "I"
        self._end = array(self.id_type, [end_id]).tobytes()

        self._words_apart = words_apart
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._delicate = [
            *_ACCENT_LEAD_BYTES,
            *(token.content.encode().lower() for token in added_tokens),
        ]
        self._ends_word = np.zeros(self.n_ids, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [idx for token, idx in vocab.items() if token.endswith(suffix)]
            ] = True
        if words_apart and self._each([_PROBE_TEXT]) != [
            b"".join(self._each(_normalise_text(_PROBE_TEXT).split()))
        ]:
            raise ValueError(f"{tokenizer_path} does not encode words apart")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self._words_apart:
            return [ids + self._end for ids in self._each(texts)]
        normalised = [
            text if self._is_delicate(text) else _normalise_text(text) for text in texts
        ]
        return [
            ids + self._end
            for ids in self._cache.encode(Words.of(normalised, WHITESPACE_TABLE))
        ]

    def _is_delicate(self, text: bytes) -> bool:
        return any(map(text.lower().__contains__, self._delicate))

    def _each(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array(self.id_type, encoding.ids).tobytes() for encoding in encodings]

    def _each_word(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode like `_each`, batching alphabetic words into one text if tokens mark word ends."""
        ids_by_word = {}
        alpha_words = (word for word in words if word.decode().isalpha())
        for batch in (
            batched(alpha_words, _WORDS_PER_TEXT) if self._ends_word.any() else ()
        ):
            ids = np.frombuffer(self._each([b" ".join(batch)])[0], self.id_type)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(batch):
                ids_by_word.update(
                    zip(batch, to_bytes_list(to_binary_array(ids, np.append(0, ends))))
                )
        remaining_words = [word for word in words if word not in ids_by_word]
        ids_by_word.update(zip(remaining_words, self._each(remaining_words)))
        return map(ids_by_word.get, words)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._each_word)


def _normalise_text(text: bytes) -> bytes:
    """Lowercase A-Z and split closing punctuation from letters to reduce distinct words."""
    data = np.frombuffer(b" " + text.lower(), np.uint8)
    punct_idx = np.flatnonzero(np.frombuffer(text.translate(_IS_CLOSING), bool))
    follows_letter = (data[punct_idx] >= ord("a")) & (data[punct_idx] <= ord("z"))
    return np.insert(data[1:], punct_idx[follows_letter], ord(" ")).tobytes()
