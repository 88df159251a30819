"""Detect license text in documents by n-gram matching and diagonal voting.

Each document's word trigrams are hashed and joined to the template trigrams. A match votes for its
*diagonal* (document position minus template position), so an exact copy puts all its votes on one
diagonal. An inserted or deleted word shifts later matches to a neighbouring diagonal, so nearby
diagonals are merged. Spans with enough votes are then verified word by word.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from orbitherm.functions.sql import CUMULATIVE_ROWS, aliased_columns, over
from orbitherm.llm.arrays import to_list_array, lengths_to_offsets
from orbitherm.llm.joins import lookup
from orbitherm.llm.license_templates import TEMPLATES, Template
from orbitherm.llm.tasks import map_texts
from orbitherm.llm.words import ALPHANUMERIC_LOWER_TABLE, Words
from orbitherm.sources.literal import create_literal_df
from orbitherm.sources.storage import materialize

GRAM_WORDS = 3

# Limits the size of the template broadcast, which takes about 60 bytes per word.
MAX_TEMPLATE_WORDS = 500_000

_SPANS_DDL = (
    "n_words bigint, spans array<struct<"
    "start: bigint, end: bigint, template: int, label: string, similarity: double>>"
)


@dataclass(frozen=True)
class _TokenizedTemplate:
    """A template's words and the match tolerances derived from its minimum similarity."""

    template: Template
    words: list[bytes]

    @property
    def n_grams(self) -> int:
        return len(self.words) - GRAM_WORDS + 1

    @property
    def max_shift(self) -> int:
        return math.ceil(len(self.words) * (1 / self.template.min_similarity - 1))

    @property
    def min_votes(self) -> int:
        """Minimum votes for a candidate. An edit only affects the n-grams containing that word."""
        return max(1, self.n_grams - GRAM_WORDS * self.max_shift)


def detect_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return `doc_id`, `n_words`, verified `spans`, sorted `labels` and the best `score` per row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each span
    has zero-based word offsets `start` and `end` (exclusive), the `template` index, its `label` and
    the `similarity`. All exact matches are returned, even if they overlap. A fuzzy match is dropped
    if better matches cover at least half of it. Null or empty text has no spans and a score of 0.
    """
    tokenized_templates = [
        _TokenizedTemplate(template, _split_words(template.text.encode()))
        for template in templates
    ]
    if any(tokenized.n_grams < 1 for tokenized in tokenized_templates):
        raise ValueError(f"A template needs at least {GRAM_WORDS} words")
    if (
        sum(len(tokenized.words) for tokenized in tokenized_templates)
        > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(f"The templates have more than {MAX_TEMPLATE_WORDS} words")

    def verify_batch(texts: list[bytes], candidates: list[list[dict] | None]) -> list:
        word_lists = [_split_words(text) for text in texts]
        spans = [
            _verify_candidates(*pair, tokenized_templates)
            for pair in zip(word_lists, candidates)
        ]
        return [[len(words) for words in word_lists], spans]

    texts = docs.selectExpr(
        "struct(doc_id, xxhash64(text) AS digest) AS document", "text"
    )
    candidates = materialize(
        _find_candidate_bands(_count_diagonal_votes(texts, tokenized_templates))
    )
    with_candidates = lookup(
        texts, candidates, "document", "document", "left"
    ).selectExpr("document.doc_id", "text", "candidates")
    return map_texts(
        with_candidates, verify_batch, _SPANS_DDL, "candidates"
    ).selectExpr(
        "*",
        "sort_array(array_distinct(spans.label)) AS labels",
        "coalesce(array_max(spans.similarity), 0) AS score",
    )


def _count_diagonal_votes(
    texts: DataFrame, tokenized_templates: Sequence[_TokenizedTemplate]
) -> DataFrame:
    """Aggregate votes and the first and last match positions by document, template and diagonal."""

    def hash_ngrams(batch: list[bytes]) -> list:
        hashes, counts = Words.of(batch, ALPHANUMERIC_LOWER_TABLE).gram_hashes(
            GRAM_WORDS
        )
        return [to_list_array(hashes.view(np.int64), lengths_to_offsets(counts))]

    return (
        map_texts(texts, hash_ngrams, "grams array<bigint>")
        .selectExpr("document", "posexplode(grams) AS (position, gram)")
        .join(
            broadcast(_template_grams(texts.sparkSession, tokenized_templates)), "gram"
        )
        .selectExpr("*", "position - place AS diagonal")
        .groupBy(
            "document", "template", "n_grams", "max_shift", "min_votes", "diagonal"
        )
        .agg(
            *aliased_columns(
                # Use a set so duplicate rows count once. The template length bounds its size.
                votes="size(collect_set(place))",
                first_hit="min(position)",
                last_hit="max(position)",
            )
        )
    )


def _template_grams(
    spark: SparkSession, tokenized_templates: Sequence[_TokenizedTemplate]
) -> DataFrame:
    rows = []
    for template_index, tokenized in enumerate(tokenized_templates):
        hashes, _ = Words.of(
            [b" ".join(tokenized.words)], ALPHANUMERIC_LOWER_TABLE
        ).gram_hashes(GRAM_WORDS)
        metadata = (
            template_index,
            tokenized.n_grams,
            tokenized.max_shift,
            tokenized.min_votes,
        )
        rows += [
            (*indexed_gram, *metadata)
            for indexed_gram in enumerate(hashes.view(np.int64).tolist())
        ]
    schema = "place int, gram bigint, template int, n_grams int, max_shift int, min_votes int"
    return create_literal_df(spark, rows, schema)


def _find_candidate_bands(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and collect those with enough votes for each document.

    A diagonal matching all of a template's n-grams forms its own band, so exact copies never merge.
    """
    partition_keys = ["document", "template"]
    window = over(partition_keys, "diagonal")
    continues_band = (
        f"diagonal - lag(diagonal) {window} <= max_shift"
        f" AND greatest(votes, lag(votes) {window}) < n_grams"
    )
    return (
        diagonals.filter("max_shift > 0 OR votes = n_grams")
        .selectExpr("*", f"if({continues_band}, 0, 1) AS opens")
        .selectExpr(
            "*",
            f"sum(opens) {over(partition_keys, 'diagonal', CUMULATIVE_ROWS)} AS band",
        )
        .groupBy(*partition_keys, "n_grams", "min_votes", "band")
        .agg(
            *aliased_columns(
                votes="sum(votes)",
                start="min(struct(first_hit, diagonal)).diagonal",
                end=f"max(struct(last_hit, diagonal)).diagonal + n_grams + {GRAM_WORDS - 1}",
            )
        )
        .filter("votes >= min_votes")
        .groupBy("document")
        .agg(
            *aliased_columns(
                n_rows="1",
                candidates="sort_array(collect_set(struct(start, end, template)))",
            )
        )
    )


def _verify_candidates(
    words: list[bytes],
    candidates: list[dict] | None,
    tokenized_templates: Sequence[_TokenizedTemplate],
) -> list[dict]:
    spans, scores = [], []
    best_scores = np.zeros(len(words) if candidates else 0)
    for candidate in candidates or ():
        tokenized = tokenized_templates[candidate["template"]]
        start = max(candidate["start"], 0)
        end = min(candidate["end"], len(words))
        n_common = lcs_length(words[start:end], tokenized.words)
        similarity = n_common / max(end - start, len(tokenized.words))
        if similarity >= tokenized.template.min_similarity:
            span_fields = {
                "start": start,
                "end": end,
                "label": tokenized.template.label,
            }
            spans.append(candidate | span_fields | {"similarity": similarity})
            # Penalise unmatched words on both sides to rank templates that differ by one word.
            scores.append(n_common / (end - start + len(tokenized.words)))
            best_scores[start:end] = best_scores[start:end].clip(scores[-1])
    outscored_masks = [
        best_scores[span["start"] : span["end"]] > score
        for span, score in zip(spans, scores)
    ]
    return [span for span, mask in zip(spans, outscored_masks) if mask.mean() < 0.5]


def lcs_length(span_words: Sequence[bytes], template_words: Sequence[bytes]) -> int:
    """Return the length of the longest common subsequence, using a bit-parallel algorithm."""
    position_masks = dict.fromkeys(template_words, 0)
    for position, word in enumerate(template_words):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(template_words)) - 1
    for word in span_words:
        matching = unmatched & position_masks.get(word, 0)
        unmatched = (unmatched + matching | unmatched - matching) & full_mask
    return len(template_words) - unmatched.bit_count()


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(ALPHANUMERIC_LOWER_TABLE).split()
