"""Group exact and near-duplicate documents using MinHash LSH and connected components.

A skewed bucket may hold a third of the corpus, so all-pairs comparison within buckets is avoided:

1. Deduplicate texts with identical shingle sets.
2. Compare each bucket member only with the bucket's *leader*, its most central member. In a cluster
   of variants, this is the text they derive from.
3. Skip buckets whose members now belong to a single component. For the rest, apply an exact prefix
   filter on the rarest shingles to find the remaining candidate pairs.

Every candidate pair is filtered by signature and then verified against the full shingle sets.
"""

from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from orbitherm.functions.sql import aliased_columns
from orbitherm.llm.arrays import to_list_array
from orbitherm.llm.components import connected_components
from orbitherm.llm.joins import find_hot_keys, lookup, salted_join
from orbitherm.llm.minhash import MinHash
from orbitherm.llm.tasks import map_texts
from orbitherm.sources.storage import materialize


def find_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest connected id) and `kept` per row.

    Texts that are null or have no words are never matched. Neither are rows with a null id, which
    are kept with a null component. Rows sharing an id count as one document with all their matches.
    """
    sketches = materialize(_compute_sketches(docs, minhash))
    canonicalised = _with_canonical_ids(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    )
    members = materialize(_bucket_members(canonicalised.filter("doc_id = original")))
    sets = materialize(_shingle_sets(docs, members, minhash))

    initial_components = connected_components(
        _confirmed(_pairs_with_leaders(members), sets, minhash)
    )
    unresolved = materialize(_find_unresolved_members(members, initial_components))
    extra_edges = _confirmed(
        _prefix_filter_pairs(unresolved, sets, minhash), sets, minhash
    )
    components = connected_components(
        initial_components.union(extra_edges).union(
            canonicalised.select("doc_id", "original")
        )
    )

    return (
        sketches.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, with one row per non-null id."""
    groups = find_duplicate_groups(docs, minhash).filter("doc_id IS NOT NULL")
    status_by_id = groups.groupBy("doc_id").agg(
        *aliased_columns(kept="every(kept)", n_rows="count(*)")
    )
    duplicate_ids = materialize(status_by_id.filter("NOT kept OR n_rows > 1"))
    rows = docs.select("doc_id", struct("*").alias("original"))
    deduplicated = lookup(rows, duplicate_ids, "doc_id", "original.text", "anti")
    if not duplicate_ids.filter("kept").isEmpty():
        repeated_id_rows = lookup(
            rows, duplicate_ids.filter("kept"), "doc_id", "original.text"
        )
        min_hash_row = aliased_columns(
            original="min_by(original, xxhash64(to_json(original)))"
        )
        deduplicated = deduplicated.unionByName(
            repeated_id_rows.groupBy("doc_id").agg(*min_hash_row)
        )
    return deduplicated.select("original.*")


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set fingerprint and LSH bucket per band."""

    def sketch_batch(texts: list[bytes]) -> list:
        shingles, offsets = minhash.shingle_sets(texts)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        buckets = minhash.buckets(minhash.signatures(shingles, offsets))
        return [np.diff(offsets), fingerprints, list(buckets.view(np.int64))]

    schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    return map_texts(docs.select("doc_id", "text"), sketch_batch, schema)


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add the lowest id (`original`) and count (`n_copies`) of rows with the same shingle set."""
    groups = sketches.groupBy("fingerprint").agg(
        *aliased_columns(least="min(doc_id)", n_rows="count(*)")
    )
    duplicate_groups = materialize(groups.filter("n_rows > 1"))
    return lookup(
        sketches, duplicate_groups, "fingerprint", "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "buckets",
        "coalesce(least, doc_id) AS original",
        "coalesce(n_rows, 1) AS n_copies",
    )


def _bucket_members(canonical_docs: DataFrame) -> DataFrame:
    """Return documents in shared `buckets`, with the sum of those bucket sizes as `centrality`."""
    entries = canonical_docs.selectExpr(
        "doc_id", "n_copies", "explode(buckets) AS bucket"
    )
    bucket_sizes = entries.groupBy("bucket").agg(*aliased_columns(n_rows="count(*)"))
    aggregations = {"centrality": "sum(n_rows)", "n_copies": "max(n_copies)"}
    return (
        lookup(
            entries, materialize(bucket_sizes.filter("n_rows > 1")), "bucket", "doc_id"
        )
        .groupBy("doc_id")
        .agg(*aliased_columns(**aggregations, buckets="collect_set(bucket)"))
    )


def _shingle_sets(docs: DataFrame, members: DataFrame, minhash: MinHash) -> DataFrame:
    """Recompute signatures and shingle sets for bucket members, to avoid storing every set."""

    def shingle_batch(texts: list[bytes]) -> list:
        shingles, offsets = minhash.shingle_sets(texts)
        signatures = minhash.signatures(shingles, offsets)
        return [
            list(signatures.view(np.int32)),
            to_list_array(shingles.view(np.int64), offsets),
        ]

    member_ids = members.selectExpr("doc_id", "1 AS n_rows")
    texts = lookup(
        docs.select("doc_id", "text"), member_ids, "doc_id", "doc_id", "semi"
    ).distinct()
    return map_texts(
        texts, shingle_batch, "signature array<int>, shingles array<bigint>"
    )


def _pairs_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each member with its buckets' leaders. A per-bucket hash breaks ties for leader."""
    entries = members.selectExpr(
        "doc_id", "centrality", "n_copies", "explode(buckets) AS bucket"
    )
    leader_expr = (
        "max(struct(centrality, n_copies, xxhash64(bucket, doc_id), doc_id)).doc_id"
    )
    leaders = materialize(
        entries.groupBy("bucket").agg(
            *aliased_columns(other=leader_expr, n_rows="count(*)")
        )
    )
    return lookup(entries, leaders, "bucket", "doc_id").select("doc_id", "other")


def _confirmed(candidates: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return pairs that meet the Jaccard threshold. Prefilter by signature to shuffle fewer sets."""
    ordered_pairs = candidates.selectExpr(
        "least(doc_id, other) AS a", "greatest(doc_id, other) AS b"
    )
    pairs = materialize(ordered_pairs.filter("a != b").distinct())
    endpoints = pairs.selectExpr("explode(array(a, b)) AS doc_id")
    degrees = endpoints.groupBy("doc_id").agg(*aliased_columns(n_rows="count(*)"))
    hot_keys = find_hot_keys(materialize(degrees), "doc_id")

    signatures = sets.selectExpr("doc_id AS a", "signature AS minima")
    with_signatures = salted_join(pairs, signatures, "a", hot_keys, "b")
    agreement_expr = (
        "size(filter(signature, (minimum, place) -> minimum = minima[place]))"
    )
    filtered_pairs = (
        salted_join(
            with_signatures, sets.withColumnRenamed("doc_id", "b"), "b", hot_keys, "a"
        )
        .filter(f"{agreement_expr} >= {minhash.min_agreement}")
        .select("a", "b", "shingles")
    )
    ratio = minhash.ratio
    return (
        salted_join(
            filtered_pairs,
            sets.selectExpr("doc_id AS a", "shingles AS others"),
            "a",
            hot_keys,
            "b",
        )
        .filter(
            f"{ratio.numerator + ratio.denominator}L * size(array_intersect(shingles, others))"
            f" >= {ratio.numerator}L * (size(shingles) + size(others))"
        )
        .select("a", "b")
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members' `doc_id` and `component` for buckets with unchecked cross-component pairs."""
    entries = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    entries = materialize(entries).selectExpr(
        "doc_id",
        "coalesce(component, doc_id) AS component",
        "explode(buckets) AS bucket",
    )
    unresolved_buckets = (
        entries.groupBy("bucket")
        .agg(
            *aliased_columns(
                n_rows="count(*)", is_divided="min(component) != max(component)"
            )
        )
        .filter("is_divided AND n_rows > 2")
    )
    unresolved = lookup(entries, materialize(unresolved_buckets), "bucket", "doc_id")
    return unresolved.select("doc_id", "component").distinct()


def _prefix_filter_pairs(
    unresolved: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find all cross-component candidate pairs by prefix filtering (Xiao et al., 2008).

    The smaller set of a similar pair has `reach >= size` at the first shared shingle. These entries
    are grouped into *cells* by shingle, component and size, so members of a large cluster join to
    a few cells instead of to each other.
    """
    entries = materialize(_prefix_entries(unresolved, sets, minhash))
    shingle_counts = entries.groupBy("shingle").agg(*aliased_columns(n_rows="count(*)"))
    hot_keys = find_hot_keys(materialize(shingle_counts), "shingle")
    index_entries = entries.filter("reach >= size").selectExpr(
        "struct(shingle, component, size) AS cell",
        "doc_id AS other",
        "reach AS other_reach",
    )
    cells = materialize(
        index_entries.groupBy("cell").agg(
            *aliased_columns(cell_reach="max(other_reach)", n_rows="count(*)")
        )
    )
    probes = (
        salted_join(
            entries, cells.select("*", "cell.shingle"), "shingle", hot_keys, "doc_id"
        )
        .filter("component != cell.component")
        .filter("cell.size <= least(size, reach) AND size <= cell_reach")
        .select("cell", "doc_id", "size")
    )
    candidates = salted_join(
        index_entries, probes, "cell", find_hot_keys(cells, "cell"), "other"
    )
    return candidates.filter("size <= other_reach").select("doc_id", "other")


def _prefix_entries(
    unresolved: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest shared with a match.

    The overlap is at most the number of shingles from that position on. `reach` is the largest set
    size for which this overlap meets the threshold. Texts sharing only a passage have no entries.
    """
    numerator = minhash.ratio.numerator
    denominator = minhash.ratio.denominator
    members = unresolved.selectExpr("*", "1 AS n_rows")
    shingles = lookup(sets.drop("signature"), members, "doc_id", "doc_id").selectExpr(
        "doc_id",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        *aliased_columns(n_rows="count(*)")
    )
    shared_shingles = materialize(shingle_counts.filter("n_rows > 1"))
    prefix_length = f"greatest(0, size(shared) + 1 - ({numerator} * size + {denominator - 1}) DIV {denominator})"
    return (
        salted_join(
            shingles,
            shared_shingles,
            "shingle",
            find_hot_keys(shared_shingles, "shingle"),
            "doc_id",
        )
        .groupBy("doc_id", "component", "size")
        .agg(
            *aliased_columns(
                shared="sort_array(collect_list(struct(n_rows, shingle))).shingle"
            )
        )
        .selectExpr("*", "bigint(size(shared)) AS n_shared")
        .selectExpr(
            "*",
            f"posexplode(slice(shared, 1, int({prefix_length}))) AS (place, shingle)",
        )
        .selectExpr(
            "doc_id",
            "component",
            "size",
            "shingle",
            f"(n_shared - place) * {numerator + denominator} DIV {numerator} - size AS reach",
        )
    )
