"""Per-worker cache of encoded words, for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc

from orbitherm.llm.arrays import to_list_array, to_bytes_list
from orbitherm.llm.words import Words

# These limits cap a cache at about 100 MB. Words that do not fit are re-encoded when they recur.
MAX_WORDS = 690_000
MAX_WORD_BYTES = 24


class WordCache:
    """Cache of packed token ids, keyed by word.

    Entries are never evicted, since the first words seen include the frequent ones.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], Iterable[bytes]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, words: Words) -> list[bytes]:
        """Return the packed token ids for each text."""
        cache = self._known
        vocabulary = to_bytes_list(words.vocabulary)
        packed_ids = list(map(cache.get, vocabulary))
        if miss_indices := [
            index for index, ids in enumerate(packed_ids) if ids is None
        ]:
            uncached_words = [vocabulary[index] for index in miss_indices]
            for index, word, ids in zip(
                miss_indices,
                uncached_words,
                self._encode_words(uncached_words),
                strict=True,
            ):
                packed_ids[index] = ids
                if len(cache) < MAX_WORDS and len(word) <= MAX_WORD_BYTES:
                    cache[word] = ids
        ids_by_text = to_list_array(
            pa.array(packed_ids, pa.binary()).take(words.ids), words.bounds
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()
