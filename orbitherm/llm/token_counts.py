"""Count greedy WordPiece tokens in linear time without materialising the tokens.

The vocabulary is a trie with failure links (Song et al., "Fast WordPiece Tokenization", 2021).
When no edge matches the next byte, the failure link leads to the node for the suffix that remains
after popping the longest matched pieces. Each node stores only the *number* of pieces popped, and
no byte is read twice.
"""

import json
from collections import deque
from collections.abc import Iterable

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from orbitherm.llm.arrays import to_bytes_list, segment_sums
from orbitherm.llm.tasks import read_model, text_column
from orbitherm.llm.words import WHITESPACE_TABLE, Words

CONTINUATION = "##"

_WORD_MARK = "▁"
_WORD_START, _WORD_REST = 0, 1
_NO_LINK = -1

# Each distinct word is processed once per block, so larger blocks are more efficient.
_BLOCK_BYTES = 6 << 20


class PieceAutomaton:
    """Counts the longest-match-first pieces in a word. Continuation pieces start with ##."""

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces if piece}
        self._links = [_NO_LINK] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                failure = (
                    (_WORD_REST, 1)
                    if node in terminal_nodes
                    else self._failure(parent, byte)
                )
                self._links[node], self._pops[node] = failure
                queue.append(node)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if the vocabulary cannot encode it."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, n_pieces = _WORD_START, 0
        for byte in word:
            while byte not in edges[node]:
                n_pieces += pops[node]
                node = links[node]
                if node == _NO_LINK:
                    return 0
            node = edges[node][byte]
        while node != _WORD_REST:
            n_pieces += pops[node]
            node = links[node]
            if node == _NO_LINK:
                return 0
        return n_pieces

    def _insert(self, piece: str) -> int:
        unprefixed = piece.removeprefix(CONTINUATION) or piece
        node = _WORD_START if unprefixed == piece else _WORD_REST
        for byte in unprefixed.encode():
            if byte not in self._edges[node]:
                self._edges[node][byte] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][byte]
        return node

    def _failure(self, parent: int, byte: int) -> tuple[int, int]:
        """Compute a non-terminal child's failure link and pop count from shallower nodes."""
        node = self._links[parent]
        n_pops = self._pops[parent]
        while node != _NO_LINK:
            if byte in self._edges[node]:
                return self._edges[node][byte], n_pops
            node, n_pops = self._links[node], n_pops + self._pops[node]
        return _NO_LINK, 0


def read_word_pieces(path: str) -> list[str]:
    """Read pieces from a WordPiece `.json`, a SentencePiece `.model` or a line-delimited file.

    SentencePiece marks word starts rather than continuations, so its vocabulary is converted to
    WordPiece notation. Its single-character pieces may appear anywhere in a word.
    """
    content = read_model(path)
    if path.endswith(".json"):
        model = json.loads(content)["model"]
        if model.get("continuing_subword_prefix") != CONTINUATION:
            raise ValueError(f"{path} does not mark continuations with {CONTINUATION}")
        return list(model["vocab"])
    if not path.endswith(".model"):
        return [line.decode() for line in content.split()]
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    normal_pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_byte(piece_id)
            or model.is_unknown(piece_id)
        )
    ]
    word_starts = [piece[1:] for piece in normal_pieces if piece.startswith(_WORD_MARK)]
    continuations = [
        piece for piece in normal_pieces if not piece.startswith(_WORD_MARK)
    ]
    chars = [piece for piece in continuations if len(piece) == 1]
    return [
        *filter(None, word_starts),
        *chars,
        *(CONTINUATION + piece for piece in continuations),
    ]


def count_tokens(docs_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word the vocabulary cannot
    encode counts as one unknown token. Null or empty text yields zeros; duplicate rows are kept.
    """
    spark = docs_df.sparkSession
    automaton = spark.sparkContext.broadcast(
        PieceAutomaton(read_word_pieces(vocabulary_path))
    )

    def count_block(texts: list[bytes]) -> list[np.ndarray]:
        words = Words.of(texts, WHITESPACE_TABLE)
        distinct_piece_counts = map(
            automaton.value.count, to_bytes_list(words.vocabulary)
        )
        n_pieces = np.fromiter(distinct_piece_counts, np.int32)[words.ids]
        n_unknown = segment_sums(n_pieces == 0, words.bounds)
        return [
            words.counts,
            segment_sums(n_pieces, words.bounds) + n_unknown,
            n_unknown,
        ]

    ddl = "n_words bigint, n_tokens bigint, n_unknown bigint"
    counts_col = text_column(spark, count_block, ddl, _BLOCK_BYTES)
    return docs_df.select("doc_id", counts_col.alias("counts")).select(
        "doc_id", "counts.*"
    )
