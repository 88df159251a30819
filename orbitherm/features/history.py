"""Store per-bin totals and find the ranges of a series to recompute after a new delivery.

A new row affects nothing before its feed's previous row, and nothing after the next bin in which
the feed populates all its columns. The chunks in between form a *revised range*. Each range is
recomputed as a separate series, from its totals and from every feed's nearest chunk on each side.
"""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.functions.numeric import is_finite
from orbitherm.functions.solar import energy_received
from orbitherm.functions.sql import (
    PRECEDING_ROWS,
    CUMULATIVE_ROWS,
    aliased_columns,
    over,
    string_array,
)
from orbitherm.operators.chunks import CHUNK_BINS, chunk_id_sql
from orbitherm.operators.stack import union_by_name
from orbitherm.sources.feeds import ANGLES, FEEDS, ORBIT_COLUMNS, SERIES, TARGET, Feeds
from orbitherm.sources.keyed import KeyedTable, TotalsTable
from orbitherm.sources.storage import materialize

CHUNK_KEYS = (*SERIES, "chunk")

# Select expressions that key a range as a separate series by packing its chunk bounds into `split`.
RANGE_AS_SERIES = (
    "craft_id",
    "struct(split AS name, first_chunk, last_chunk) AS split",
)

_INDEX_KEYS = ["feed", *CHUNK_KEYS]
_EXPLODE_CHUNKS = "explode(sequence(first_chunk, last_chunk)) AS chunk"

# Predicates for a full bin, one that populates all its feed's columns. Other feeds' bins always do.
_IS_FULL = {
    "power": f"{TARGET}_n > 0",
    "saaf": " AND ".join(f"{angle}_n > 0" for angle in ANGLES),
    "ltdata": " AND ".join(is_finite(f"orbit.{name}") for name in ORBIT_COLUMNS)
    + f" AND {energy_received('0', 'orbit.sunmars_km')} IS NOT NULL",
}


class History:
    """Accumulated totals of all deliveries, with an index of the chunks where each feed has data.

    The index records whether a chunk has a full bin; `full_bins` is a bitmask of its first 64 bins.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.totals = TotalsTable(spark, f"{path}/totals", [*_INDEX_KEYS, "bin"])
        self.index = KeyedTable(spark, f"{path}/index", _INDEX_KEYS)

    def add(self, label: str, totals: Feeds) -> "Addition":
        """Add the totals of one delivery. Idempotent per label."""
        tagged_df = union_by_name(
            df.selectExpr("*", f"'{feed}' AS feed", f"{chunk_id_sql('bin')} AS chunk")
            for feed, df in totals.items()
        )
        updated_df = self.totals.add(label, tagged_df)
        chunks_df = self.index.upsert(
            label, lambda: self._index_rows(updated_df, tuple(totals))
        )
        return Addition(self, tuple(totals), updated_df, chunks_df)

    def _index_rows(self, updated_df: DataFrame, feeds: tuple) -> DataFrame:
        """Build the index entries for the updated chunks.

        Counts only grow, so a full bin stays full and the stored entry still covers the other bins.
        Only an orbit row can be replaced by a less complete one, so that feed's chunks are reread.
        """
        entries_df = _bin_index_entries(updated_df, feeds)
        if self.index.exists():
            chunks_df = materialize(_chunk_index_entries(entries_df))
            is_orbit = "feed = 'ltdata'"
            existing_df = self.index.lookup(chunks_df, _INDEX_KEYS).filter(
                f"NOT {is_orbit}"
            )
            orbit_df = self.totals.lookup(chunks_df, _INDEX_KEYS).filter(is_orbit)
            entries_df = union_by_name(
                [chunks_df, existing_df, _bin_index_entries(orbit_df, feeds)]
            )
        return _chunk_index_entries(entries_df)


class Addition:
    """The incremental update that one delivery made to a `History`."""

    def __init__(
        self, history: History, feeds: tuple, totals: DataFrame, chunks: DataFrame
    ):
        self._history = history
        self._feeds = feeds
        self._totals = totals
        self._chunks = chunks

    def own_totals(self) -> Feeds:
        """Return the totals of the updated bins. For the first delivery, this is every bin."""
        return self._by_feed(self._totals)

    def stretches(self) -> DataFrame:
        """Return the disjoint ranges, `first_chunk` to `last_chunk`, that contain all changes.

        `anchors` holds each feed's nearest chunk on both sides. Other chunks can only contribute
        forward-filled values, as of the end of `seed_chunk`.
        """
        changes_from = ", ".join(
            f"if({f}.touched, {_first_affected_chunk(f)}, NULL)" for f in self._feeds
        )
        changes_to = ", ".join(f"if({f}.touched, {_end(f)}, NULL)" for f in self._feeds)
        bounds_df = self._occupied_chunks().select(
            *CHUNK_KEYS,
            *aliased_columns(
                changes_from=f"least(NULL, {changes_from})",
                changes_to=f"greatest(NULL, {changes_to})",
                seed_chunk=_previous_chunk("true"),
                before=self._anchors(_previous_chunk),
                after=self._anchors(_next_chunk),
            ),
        )
        continues_range = (
            f"max(changes_to) {over(SERIES, 'chunk', PRECEDING_ROWS)} >= chunk"
            f" OR min(changes_from) {over(SERIES, 'chunk DESC', CUMULATIVE_ROWS)} < chunk"
        )
        return materialize(
            bounds_df.selectExpr("*", f"if({continues_range}, 0, 1) AS opens")
            .selectExpr(
                "*",
                f"sum(opens) {over(SERIES, 'chunk', CUMULATIVE_ROWS)} AS stretch_no",
            )
            .groupBy(*SERIES, "stretch_no")
            .agg(
                *aliased_columns(
                    first_chunk="min(changes_from)",
                    last_chunk="max(changes_to)",
                    seed_chunk="min_by(seed_chunk, chunk)",
                    anchors="concat(min_by(before, chunk), max_by(after, chunk))",
                )
            )
            .filter("first_chunk IS NOT NULL")
        )

    def totals_for(self, ranges_df: DataFrame) -> Feeds:
        """Return the totals needed to recompute each range, keyed by `RANGE_AS_SERIES`.

        They are not materialized: each feed's scan reads only its own rows and columns.
        """
        feed_ranges_df = ranges_df.selectExpr(
            "*", f"explode({string_array(self._feeds)}) AS feed"
        )
        required_chunks_df = union_by_name(
            [
                feed_ranges_df.selectExpr("*", _EXPLODE_CHUNKS),
                ranges_df.selectExpr("*", "inline(anchors)"),
            ]
        )
        range_columns = ("first_chunk", "last_chunk")
        lookup_keys_df = materialize(
            required_chunks_df.select(*_INDEX_KEYS, *range_columns)
        )
        totals = self._history.totals.joined(lookup_keys_df, _INDEX_KEYS)
        value_columns = totals.drop(*CHUNK_KEYS, *range_columns).columns
        return self._by_feed(totals.selectExpr(*RANGE_AS_SERIES, *value_columns))

    def _occupied_chunks(self) -> DataFrame:
        """Pivot the updated series' index to one row per chunk, with each feed's entry or null."""
        index_df = self._history.index.read().join(
            self._chunks, list(SERIES), "left_semi"
        )
        updated_df = self._chunks.selectExpr(*_INDEX_KEYS, "true AS touched")
        entry = "struct(touched, has_full_bin, full_bins)"
        agg_exprs = {
            feed: f"max({entry}) FILTER (WHERE feed = '{feed}')" for feed in FEEDS
        }
        return (
            index_df.join(updated_df, _INDEX_KEYS, "left")
            .groupBy(*CHUNK_KEYS)
            .agg(*aliased_columns(**agg_exprs))
        )

    def _anchors(self, nearest_fn) -> str:
        structs = (
            f"struct('{f}' AS feed, {_anchor_chunk(f, nearest_fn)} AS chunk)"
            for f in self._feeds
        )
        return f"array({', '.join(structs)})"

    def _by_feed(self, totals: DataFrame) -> Feeds:
        return {feed: totals.filter(f"feed = '{feed}'") for feed in self._feeds}


def revised_chunks(ranges_df: DataFrame) -> DataFrame:
    """Explode the ranges into one row per series and `chunk`."""
    return ranges_df.selectExpr(*SERIES, _EXPLODE_CHUNKS)


def filter_to_revised_ranges(df: DataFrame, bin_expr: str) -> DataFrame:
    """Filter rows computed from `totals_for` to their range and restore the original series key."""
    # Without the coalesce, Catalyst would infer null checks for only one of the two consumers of
    # the merged rows, which would then be computed twice.
    is_in_range = (
        f"{chunk_id_sql(bin_expr)} BETWEEN split.first_chunk AND split.last_chunk"
    )
    in_range_df = df.filter(f"coalesce({is_in_range}, false)")
    return in_range_df.withColumn("split", in_range_df["split.name"])


def _bin_index_entries(totals: DataFrame, feeds: tuple) -> DataFrame:
    """Build a partial index entry for each bin, as if it were the only bin in its chunk."""
    cases = " ".join(
        f"WHEN '{feed}' THEN {_IS_FULL.get(feed, 'true')}" for feed in feeds
    )
    is_full = f"coalesce(CASE feed {cases} END, false)"
    offset = f"int(pmod(bin, {CHUNK_BINS}))"
    return totals.selectExpr(
        *_INDEX_KEYS,
        f"{is_full} AS has_full_bin",
        f"if({offset} < 64 AND {is_full}, shiftleft(1L, {offset}), 0) AS full_bins",
    )


def _chunk_index_entries(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy(*_INDEX_KEYS).agg(
        *aliased_columns(
            has_full_bin="count_if(has_full_bin) > 0", full_bins="bit_or(full_bins)"
        )
    )


def _previous_chunk(condition: str) -> str:
    return f"max(if({condition}, chunk, NULL)) {over(SERIES, 'chunk', PRECEDING_ROWS)}"


def _next_chunk(condition: str) -> str:
    return f"min(if({condition}, chunk, NULL)) {over(SERIES, 'chunk DESC', PRECEDING_ROWS)}"


def _last_chunk(condition: str) -> str:
    return f"max(if({condition}, chunk, NULL)) {over(SERIES)}"


def _anchor_chunk(feed: str, nearest_fn) -> str:
    """Return SQL for a feed's nearest chunk on one side.

    Power is interpolated, so it prefers a chunk that has a value.
    """
    nearest_non_empty = nearest_fn(f"{feed} IS NOT NULL")
    return (
        f"coalesce({nearest_fn('power.has_full_bin')}, {nearest_non_empty})"
        if feed == "power"
        else nearest_non_empty
    )


def _first_affected_chunk(feed: str) -> str:
    """Return SQL for the first chunk that a feed's new rows in the current `chunk` can affect."""
    if feed == "dmop":
        return "chunk"
    # A series' first orbit row also adds the bin before the one it is assigned to.
    fallback = f"{_previous_chunk('true')}, chunk - 1" if feed == "ltdata" else "chunk"
    return f"coalesce({_anchor_chunk(feed, _previous_chunk)}, {fallback})"


def _end(feed: str) -> str:
    """Return SQL for the last chunk a feed's changes can propagate to, or else the series' last."""
    end_chunk = _next_chunk(f"{feed}.has_full_bin")
    if paired_feed := {"saaf": "ltdata", "ltdata": "saaf"}.get(feed):
        # Energies need both feeds in the same bin, and the last orbit row may never take effect.
        next_both_full = _next_chunk("saaf.full_bins & ltdata.full_bins != 0")
        end_chunk = f"nvl2({_last_chunk(f'{paired_feed} IS NOT NULL')}, {next_both_full}, {end_chunk})"
        end_chunk = (
            f"if({end_chunk} = {_last_chunk('ltdata IS NOT NULL')}, NULL, {end_chunk})"
        )
    return f"coalesce({end_chunk}, {_last_chunk('true')})"
