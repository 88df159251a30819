"""Detect and remove documents that overlap verbatim with benchmark items.

Each task splits its documents into shards and builds a suffix array per shard. The array is then
searched for every n-gram of `window` words in every item. Hits that are consecutive in both the
item and the document are merged into maximal matches. Document text is never shuffled, and words
are compared exactly, not by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from orbitherm.functions.sql import aliased_columns
from orbitherm.llm.arrays import to_list_array, parent_indices, batch_slices, ranges
from orbitherm.llm.suffix_array import SuffixArray
from orbitherm.llm.tasks import text_column, to_utf8_bytes
from orbitherm.llm.words import ALPHANUMERIC_LOWER_TABLE, Words
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.storage import materialize

_MATCH_FIELDS = ("start", "length", "item_id", "item_start")
_MATCHES_DDL = (
    "n_words bigint,"
    " matches array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the contamination search.

    A match needs `window` consecutive words. Shorter items must match in full, and empty items
    never match.

    The size settings only affect how the work is split. Each suffix array covers `shard_bytes` of
    text and needs about 25 times as much memory. Items are broadcast in slices of about
    `slice_bytes`, and each slice requires one pass over the documents.
    """

    window: int = 10
    shard_bytes: int = 2 << 20
    slice_bytes: int = 8 << 20


@dataclass(frozen=True)
class _BenchmarkSlice:
    """The item ids and tokenised texts of one benchmark slice."""

    ids: pa.Array
    words: Words


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the benchmark matches in each document.

    Returns `doc_id`, `n_words`, `matches`, `n_hit`, `item_ids` and `contaminated`.

    `benchmark` has `item_id` and `text` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Each match is maximal and records its `start` and
    `length` in document words, the `item_id` as a string, and its `item_start`. `n_hit` counts the
    words covered by any match. Null texts have no words. Items with a null id can match but are
    excluded from the sorted `item_ids`. Duplicate rows in either input count once.
    """
    slice_results = [
        docs.select(
            "doc_id", xxhash64("text").alias("digest"), match_col.alias("found")
        )
        for match_col in _iter_match_columns(benchmark, config)
    ]
    n_hit_expr = (
        "aggregate(matches, struct(0L AS n, 0L AS end), (seen, next) -> struct("
        " seen.n + greatest(0, next.start + next.length - greatest(next.start, seen.end)) AS n,"
        " greatest(seen.end, next.start + next.length) AS end)).n"
    )
    return (
        union_by_name(slice_results)
        .groupBy("doc_id", "digest", "found.n_words")
        .agg(
            *aliased_columns(
                matches="sort_array(array_distinct(flatten(collect_set(found.matches))))"
            )
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "matches",
            f"{n_hit_expr} AS n_hit",
            "sort_array(array_distinct(array_compact(matches.item_id))) AS item_ids",
            "size(matches) > 0 AS contaminated",
        )
    )


def summarize_leaked_items(contamination_df: DataFrame) -> DataFrame:
    """Return each matched item's longest match in the corpus, given `find_contamination` output.

    The columns are `item_id`, `n_docs` (the number of distinct matching document ids), and the
    match's `length`, `doc_id`, `start` and `item_start`. Ties are broken by lowest `doc_id`, then
    earliest position. Null item ids are grouped as one item, and null document ids as one document.
    """
    longest_match = "min(struct(-length, doc_id, start, item_start, length))"
    return (
        contamination_df.selectExpr("doc_id", "inline(matches)")
        .groupBy("item_id", "doc_id")
        .agg(*aliased_columns(best=longest_match))
        .groupBy("item_id")
        .agg(*aliased_columns(n_docs="count(*)", best="min(best)"))
        .select(
            "item_id",
            "n_docs",
            "best.length",
            "best.doc_id",
            "best.start",
            "best.item_start",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop rows that match a benchmark item.

    Rows without words are kept, and an empty benchmark drops nothing.
    """
    for slice_idx, match_col in enumerate(_iter_match_columns(benchmark, config)):
        # Materialize between passes so that a task never holds more than one slice.
        remaining = materialize(docs) if slice_idx else docs
        with_matches = remaining.select(
            struct("*").alias("original"), match_col.alias("found")
        )
        docs = with_matches.filter("size(found.matches) = 0").select("original.*")
    return docs


def _iter_match_columns(benchmark: DataFrame, config: SearchConfig) -> Iterator[Column]:
    """Yield one column per benchmark slice, containing that slice's matches in `text`."""
    if config.window < 1:
        raise ValueError("A window has at least one word")
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes().alias("text")
    ).distinct()
    n_bytes = (
        items.selectExpr("sum(octet_length(concat_ws('', item_id, text)))").first()[0]
        or 0
    )
    n_slices = n_bytes // config.slice_bytes + 1
    for slice_idx in range(n_slices):
        yield _build_match_column(
            items.filter(f"pmod(xxhash64(item_id, text), {n_slices}) = {slice_idx}"),
            config,
        )


def _build_match_column(benchmark_slice: DataFrame, config: SearchConfig) -> Column:
    spark = benchmark_slice.sparkSession
    table = benchmark_slice.toArrow()
    words = Words.of(table["text"].to_pylist(), ALPHANUMERIC_LOWER_TABLE)
    items_bc = spark.sparkContext.broadcast(
        _BenchmarkSlice(table["item_id"].combine_chunks(), words)
    )

    def find_matches(texts: list[bytes]) -> list:
        shard = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
        return [shard.counts, _longest_matches(shard, items_bc.value, config.window)]

    return text_column(spark, find_matches, _MATCHES_DDL, config.shard_bytes)


def _longest_matches(shard: Words, items: _BenchmarkSlice, window: int) -> pa.ListArray:
    """Return the list of maximal matches for each text in a shard."""
    index = SuffixArray(shard.ids, shard.counts)
    shard_vocab_ids = pc.index_in(items.words.vocabulary, shard.vocabulary)
    word_ids = shard_vocab_ids.fill_null(len(shard.vocabulary)).to_numpy()[
        items.words.ids
    ]

    word_counts = items.words.counts
    n_windows = np.maximum(word_counts - window + 1, np.minimum(word_counts, 1))
    item_idx = parent_indices(n_windows)
    starts = ranges(items.words.bounds[:-1], n_windows)
    item_starts = starts - items.words.bounds[item_idx]
    lengths = np.minimum(word_counts, window)[item_idx]
    low, high = index.search(word_ids, starts, lengths)

    # Keep only the first and last hit of each consecutive run, to bound memory use when an item
    # and a document are highly repetitive.
    first_hits = [np.empty((2, 0), np.int64)]
    last_hits = [np.empty((2, 0), np.int64)]
    for batch in batch_slices(high - low, len(index.order)):
        n_hits = (high - low)[batch]
        window_idx = batch.start + parent_indices(n_hits)
        pos = index.order[ranges(low[batch], n_hits)]
        start = starts[window_idx]
        length = lengths[window_idx]
        same_before = index.symbols[pos - 1] == word_ids[start - 1]
        same_after = index.symbols[pos + length] == word_ids.take(
            start + length, mode="clip"
        )
        is_first = ~same_before | (item_starts[window_idx] == 0)
        is_last = ~same_after | (
            item_starts[window_idx] + length == word_counts[item_idx[window_idx]]
        )
        first_hits.append(np.stack([window_idx[is_first], pos[is_first]]))
        last_hits.append(np.stack([window_idx[is_last], pos[is_last]]))
    (window_idx, pos), (_, last_pos) = (
        _sort_by_diagonal(np.hstack(hits), starts) for hits in (first_hits, last_hits)
    )

    text_idx = np.searchsorted(index.text_starts, pos, "right") - 1
    columns = [
        pos - index.text_starts[text_idx],
        last_pos - pos + lengths[window_idx],
        items.ids.take(item_idx[window_idx]),
        item_starts[window_idx],
    ]
    matches = pa.StructArray.from_arrays(columns, _MATCH_FIELDS).take(np.argsort(pos))
    return to_list_array(matches, np.searchsorted(np.sort(pos), index.text_starts))


def _sort_by_diagonal(hits: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort hits by diagonal, then position, so a run's first and last hit get the same index."""
    window_idx, pos = hits
    return hits[:, np.lexsort([pos, pos - starts[window_idx]])]
