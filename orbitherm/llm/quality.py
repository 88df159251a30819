"""Quality filtering with thresholds computed per language and source instead of fixed cutoffs.

Values that are unusual for prose can be normal for tables or code, so each signal has a quantile
sketch per group. A document fails if a signal is far outside its group's interquartile range
(Tukey's fences). Unlike a percentile cutoff, this drops nothing from a clean group, and the
quartiles are robust to up to 25% low-quality documents.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct

from orbitherm.functions.sql import aliased_columns, quoted
from orbitherm.llm import quantiles
from orbitherm.llm.arrays import parent_indices, ranges, segment_sums
from orbitherm.llm.joins import lookup
from orbitherm.llm.tasks import text_column
from orbitherm.llm.words import WHITESPACE_TABLE, Words
from orbitherm.sources.storage import materialize

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

_SPACES_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_CAPITALS = string.ascii_uppercase.encode()
_NON_LETTERS = (string.punctuation + string.digits).encode()


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, flagged as an outlier if too high or, with `two_sided`, too low.

    `least_spread` is a floor on the interquartile range. Most prose contains no symbols, so without
    the floor a single symbol would make a document an outlier.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.2),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.15),
    Signal("capitals", "n_capitals", "word_chars", 0.08),
    Signal("non_letters", "n_non_letters", "word_chars", 0.09),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for document quality checks.

    The base rule rejects texts with fewer than `min_words` words, or more than `max_repeat_percent`
    of their words in repeated windows. Outlier bounds are `reach` interquartile ranges beyond the
    quartiles. A group with fewer than `min_group_size` documents falls back to the merged sketches
    of its parent group: first its language, then the whole corpus.
    """

    group_by: tuple[str, ...] = ("lang", "source")
    signals: tuple[Signal, ...] = SIGNALS
    reach: float = 3.0
    min_group_size: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `outliers` (signal names) and `kept` per row.

    Null or empty text has zero counts, fails the base rule and is excluded from the sketches. A null
    language or source is a regular group key. Duplicate rows are all counted. Bounds are inclusive.
    """
    metrics = materialize(compute_metrics(docs, rules))
    evaluated = _apply_rules(metrics, compute_outlier_bounds(metrics, rules), rules)
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "outliers", "kept")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows passing `evaluate_quality`. Computing metrics twice is cheaper than a shuffle."""
    bounds = compute_outlier_bounds(materialize(compute_metrics(docs, rules)), rules)
    evaluated = _apply_rules(
        compute_metrics(docs, rules, struct("*").alias("original")), bounds, rules
    )
    return evaluated.filter("kept").select("original.*")


def compute_metrics(
    docs: DataFrame, rules: QualityRules, *passthrough_columns: Column
) -> DataFrame:
    """Return each row's `doc_id`, group key (the `peers` array) and `COUNT_COLUMNS`.

    Words are split on ASCII whitespace, and blank lines are ignored. `n_repeat_words` counts the
    words covered by any three-word window that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    counts = text_column(docs.sparkSession, _compute_text_counts, schema).alias(
        "counts"
    )
    group_key = array(*(col(name).cast("string") for name in rules.group_by)).cast(
        "array<string>"
    )
    metrics = docs.select(
        "doc_id", group_key.alias("peers"), *passthrough_columns, counts
    )
    return metrics.select("*", "counts.*").drop("counts")


def compute_outlier_bounds(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `peers`, `n_rows` and each signal's lower and upper bounds (`limits`) per group."""
    values = metrics.selectExpr(
        "peers", f"explode({_signal_ratios_expr(rules)}) AS (signal, value)"
    )
    sketches = quantiles.build_sketches(
        values.filter("value IS NOT NULL"), ["peers", "signal"]
    )
    prefixes = ", ".join(
        f"slice(peers, 1, {n})" for n in range(len(rules.group_by) + 1)
    )
    scopes_expr = f"explode(array({prefixes})) AS scope"
    merged = quantiles.merge(sketches.selectExpr("*", scopes_expr), ["scope", "signal"])
    quartiles = quantiles.estimate_quantiles(
        merged, ["scope", "signal"], q1=0.25, q3=0.75
    )
    bounds = (
        quartiles.filter(f"n_values >= {rules.min_group_size} OR size(scope) = 0")
        .groupBy("scope")
        .agg(
            *aliased_columns(
                limits=f"map_from_entries(collect_list((signal, {_outlier_bounds_expr(rules)})))"
            )
        )
    )
    groups = (
        metrics.groupBy("peers")
        .agg(*aliased_columns(n_docs="count(*)"))
        .selectExpr("*", scopes_expr)
    )
    scope_stats = (
        groups.groupBy("scope")
        .agg(*aliased_columns(n_rows="count(*)"))
        .join(bounds, "scope", "left")
    )
    most_specific_bounds = (
        "max_by(limits, size(scope)) FILTER (WHERE limits IS NOT NULL)"
    )
    return materialize(
        lookup(groups, materialize(scope_stats), "scope", "peers")
        .groupBy("peers")
        .agg(*aliased_columns(n_rows="max(n_docs)", limits=most_specific_bounds))
    )


def _apply_rules(
    metrics: DataFrame, bounds: DataFrame, rules: QualityRules
) -> DataFrame:
    is_outlier = (
        "(signal, value) -> value < limits[signal].low OR value > limits[signal].high"
    )
    return (
        lookup(metrics, bounds, "peers", f"doc_id, {', '.join(COUNT_COLUMNS)}")
        .selectExpr(
            "*",
            f"n_words < {rules.min_words}"
            f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
            f"map_keys(map_filter({_signal_ratios_expr(rules)}, {is_outlier})) AS outliers",
        )
        .selectExpr("*", "NOT base_failed AND size(outliers) = 0 AS kept")
    )


def _signal_ratios_expr(rules: QualityRules) -> str:
    entries = (
        f"{quoted(signal.name)}, try_divide({signal.numerator}, {signal.denominator})"
        for signal in rules.signals
    )
    return f"map({', '.join(entries)})"


def _outlier_bounds_expr(rules: QualityRules) -> str:
    def build_when_clause(signal: Signal) -> str:
        margin = f"{rules.reach} * greatest(q3 - q1, {signal.least_spread})"
        lower_bound = f"q1 - {margin}" if signal.two_sided else "0D"
        return f"WHEN {quoted(signal.name)} THEN struct({lower_bound} AS low, q3 + {margin} AS high)"

    return f"CASE signal {' '.join(map(build_when_clause, rules.signals))} END"


def _compute_text_counts(texts: list[bytes]) -> list:
    def count_occurrences(characters: bytes) -> list[int]:
        return [len(text) - len(text.translate(None, characters)) for text in texts]

    words = Words.of(texts, WHITESPACE_TABLE)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    counts = {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)) for text in texts
        ],
        "n_symbols": count_occurrences(SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capitals": count_occurrences(_CAPITALS),
        "n_non_letters": count_occurrences(_NON_LETTERS),
    }
    return [counts[name] for name in COUNT_COLUMNS]


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    hashes, n_windows = words.gram_hashes(WINDOW_WORDS)
    per_text_hashes = hashes + parent_indices(n_windows).astype(np.uint64)
    _, inverse_indices, counts = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    starts = ranges(words.bounds[:-1], n_windows)[counts[inverse_indices] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return segment_sums(is_repeated, words.bounds)
