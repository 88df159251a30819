"""A word-level suffix array over a shard of texts, with vectorised multi-pattern search."""

import numpy as np

from orbitherm.llm.arrays import lengths_to_offsets, ranges


class SuffixArray:
    """The word positions of a shard, sorted by suffix. Suffixes stop at text boundaries.

    `symbols` holds the word IDs, with a unique negative sentinel after each text. Text `i` starts
    at `text_starts[i]`, and `order` lists the positions of all symbols in suffix order.
    """

    def __init__(self, ids: np.ndarray, word_counts: np.ndarray):
        self.text_starts = lengths_to_offsets(word_counts + 1)
        self.symbols = np.empty(self.text_starts[-1], np.int64)
        self.symbols[ranges(self.text_starts[:-1], word_counts)] = ids
        self.symbols[self.text_starts[1:] - 1] = np.arange(-len(word_counts), 0)
        self.order = _sort_suffixes(self.symbols + len(word_counts))

    def search(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of `order` prefixed by each pattern `words[start:start + length]`.

        An initial binary search compares as many leading words as fit in one integer, usually
        three. The few non-empty ranges are then narrowed together, one word at a time.
        """
        low, high, depth = self._search_heads(words, starts, lengths)
        active = np.flatnonzero((low < high) & (lengths > depth))
        while len(active):
            targets = words[starts[active] + depth]
            low[active] = self._first_reaching(
                targets, low[active], high[active], depth
            )
            high[active] = self._first_reaching(
                targets + 1, low[active], high[active], depth
            )
            depth += 1
            active = active[(low[active] < high[active]) & (lengths[active] > depth)]
        return low, high

    def _search_heads(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the range matching each pattern's prefix, and the number of words compared."""
        min_id = self.symbols.min()
        unknown_id = self.symbols.max() + 1
        bits = int(unknown_id - min_id).bit_length()
        width = min(62 // bits, int(lengths.max(initial=0)))
        prefixes = _pack_symbols(self.symbols - min_id, width, bits)[self.order]
        pad_bits = bits * np.maximum(width - lengths, 0)
        targets = (
            _pack_symbols(np.minimum(words, unknown_id) - min_id, width, bits)[starts]
            >> pad_bits
        )
        low = np.searchsorted(prefixes, targets << pad_bits)
        matched = np.flatnonzero(prefixes.take(low, mode="clip") >> pad_bits == targets)
        high = low.copy()
        high[matched] = np.searchsorted(
            prefixes, (targets[matched] + 1) << pad_bits[matched]
        )
        return low, high, width

    def _first_reaching(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Find the first suffix in each range whose symbol at `depth` is at least the target."""
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
        return low


def _pack_symbols(symbols: np.ndarray, width: int, bits: int) -> np.ndarray:
    """Pack the `width` symbols starting at each position into one order-preserving integer."""
    packed = np.zeros(len(symbols), np.int64)
    for offset in range(width):
        shifted = symbols[offset:]
        packed <<= bits
        packed[: len(shifted)] |= shifted
    return packed


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties. The last symbol must be unique."""
    size = len(symbols)
    order = np.arange(size)
    ranks = lengths_to_offsets(np.bincount(symbols))[symbols]
    tied, prefix_len = np.arange(size), 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * size + ranks.take(suffixes + prefix_len, mode="clip")
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        keys = keys[sort_idx]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_len = 2 * prefix_len
    return order
