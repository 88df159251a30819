"""SentencePiece normalisation that tracks the source offset of every output byte."""

import re

import numpy as np

from orbitherm.llm.arrays import lengths_to_offsets, ranges
from orbitherm.llm.piece_model import ModelSettings

SPACE_MARK = "▁".encode()

_SPACE = ord(" ")
_UNCHANGED = -1

# Bit masks for the fields of a double-array trie unit.
_LABEL = 0x800000FF
_HAS_LEAF = 0x100
_VALUE = 0x7FFFFFFF


class CharacterMap:
    """A model's precompiled rules, stored as trie size, double-array trie and replacements."""

    def __init__(self, compiled: bytes):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._offsets = self._units >> 10 << ((self._units & 0x200) >> 6)
        self.replacements = np.frombuffer(compiled[trie_end:] + b"\0", np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_rules(
        self, source: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte width and replacement offset of the longest match at each character.

        Trie traversal is vectorised across characters, so the number of steps is bounded by the
        longest rule's byte length. A character with no matching rule keeps its original width.
        """
        widths = widths.copy()
        replacement_offsets = np.full(len(starts), _UNCHANGED)
        if not len(self._units):
            return widths, replacement_offsets
        active_indices = np.arange(len(starts))
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(active_indices):
            positions = starts[active_indices] + depth
            labels = source.take(positions, mode="clip")
            nodes = nodes ^ labels
            is_match = (positions < len(source)) & (
                self._units[nodes] & _LABEL == labels
            )
            active_indices = active_indices[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            has_leaf = self._units[nodes] & _HAS_LEAF != 0
            nodes = nodes ^ self._offsets[nodes]
            widths[active_indices[has_leaf]] = depth
            replacement_offsets[active_indices[has_leaf]] = (
                self._units[nodes[has_leaf]] & _VALUE
            )
        return widths, replacement_offsets

    def replacement_sizes(self, offsets: np.ndarray) -> np.ndarray:
        return self._terminators[np.searchsorted(self._terminators, offsets)] - offsets


class Normaliser:
    """Normalises valid UTF-8 by applying longest-match rules, then the whitespace settings."""

    def __init__(self, settings: ModelSettings):
        self._settings = settings
        self._rules = CharacterMap(settings.character_map)
        self.space = SPACE_MARK if settings.escape_spaces else b" "
        longest_first = map(
            re.escape, sorted(settings.user_symbols, key=len, reverse=True)
        )
        self._user_symbol = re.compile(b"(?=(%b))" % b"|".join(longest_first))

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each output byte's offset in `text`, plus an end offset."""
        settings, space = self._settings, self.space
        data, starts, sizes = self._rewrite(text)
        source_offsets = np.repeat(starts, sizes)
        if settings.squeeze_spaces:
            is_single_space = (sizes == 1) & (
                np.append(data, 0)[lengths_to_offsets(sizes)[:-1]] == _SPACE
            )
            starts = starts[~is_single_space]
            data, source_offsets = _collapse_spaces(data, source_offsets)
        if not len(starts):
            return b"", np.zeros(1, np.int32)

        prefix = space * (settings.add_dummy_space and not settings.space_as_suffix)
        suffix = space * (settings.add_dummy_space and settings.space_as_suffix)
        result = prefix + data.tobytes().replace(b" ", space)
        escaped_offsets = np.repeat(
            source_offsets, (data == _SPACE) * (len(space) - 1) + 1
        )
        source_offsets = np.concatenate(
            [starts[:1].repeat(len(prefix)), escaped_offsets, np.int32([len(text)])]
        )
        size = len(result)
        while settings.squeeze_spaces and result.endswith(space, 0, size):
            size -= len(space)
        end_offsets = source_offsets[size].repeat(len(suffix) + 1)
        return result[:size] + suffix, np.append(source_offsets[:size], end_offsets)

    def _rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rewritten bytes, and each match or copied character's start and output size."""
        source = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(source & 0xC0 != 0x80)
        char_widths = np.diff(starts, append=len(source))
        widths, replacement_offsets = self._rules.longest_rules(
            source, starts, char_widths
        )
        if self._settings.user_symbols:
            for symbol in self._user_symbol.finditer(text):
                index = np.searchsorted(starts, symbol.start())
                widths[index], replacement_offsets[index] = len(symbol[1]), _UNCHANGED

        keep_mask = np.ones(len(starts), bool)
        for index in np.flatnonzero(widths > char_widths):
            if keep_mask[index]:
                keep_mask[
                    index + 1 : np.searchsorted(starts, starts[index] + widths[index])
                ] = False
        if not keep_mask.all():
            starts = starts[keep_mask]
            widths = widths[keep_mask]
            replacement_offsets = replacement_offsets[keep_mask]

        is_replaced = replacement_offsets != _UNCHANGED
        if not is_replaced.any():
            return source, starts.astype(np.int32), widths
        sizes = widths.copy()
        sizes[is_replaced] = self._rules.replacement_sizes(
            replacement_offsets[is_replaced]
        )
        byte_indices = ranges(np.where(is_replaced, replacement_offsets, starts), sizes)
        data = source.take(byte_indices, mode="clip")
        from_rule = is_replaced.repeat(sizes)
        data[from_rule] = self._rules.replacements[byte_indices[from_rule]]
        return data, starts.astype(np.int32), sizes


def _collapse_spaces(
    data: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip leading spaces and collapse later runs to the spaces emitted by their first rule."""
    is_non_space = data != _SPACE
    run_starts = np.maximum.accumulate(
        np.where(is_non_space, np.arange(1, len(data) + 1), 0)
    )
    keep_mask = is_non_space | (run_starts > 0) & (
        source_offsets.take(run_starts, mode="clip") == source_offsets
    )
    return data[keep_mask], source_offsets[keep_mask]
