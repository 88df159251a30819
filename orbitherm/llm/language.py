"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random sign vector. A trigram binds its three letters by multiplying their
vectors, each rotated by its position, so different trigrams are nearly orthogonal. A profile
bundles trigram vectors by adding them. A document is assigned the language whose profile (the
prototype) has the highest cosine similarity to its own.

Each trigram is weighted by the square root of its count, so that neither function words nor heavily
duplicated texts dominate. Weights are integers, so results do not depend on summation order.
"""

import hashlib
import sys
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from orbitherm.functions.sql import aliased_columns
from orbitherm.llm.arrays import lengths_to_offsets, parent_indices
from orbitherm.llm.tasks import (
    arrow_schema,
    record_batch,
    ship_package,
    iter_text_blocks,
    text_column,
    to_utf8_bytes,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000

# Unrelated profiles have a cosine similarity of about +/-0.02 in 2,048 dimensions.
MIN_SCORE = 0.1

_LETTER_BITS = 21
_GRAM_BATCH_SIZE = 512
_BLOCK_BYTES, _BLOCK_ROWS = 1 << 18, 96


@dataclass(frozen=True)
class Prototypes:
    """The learned languages in alphabetical order, with one row of `profiles` per language."""

    languages: tuple[str, ...]
    profiles: np.ndarray


def learn_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
    """Build a prototype per `lang` from its trigrams, ignoring rows with no label or no letters."""
    if dimensions < 24 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 24")
    ship_package(docs.sparkSession)
    counts_ddl = "lang string, gram bigint, n bigint"
    profiles_ddl = "lang string, part array<bigint>"
    counts_schema = arrow_schema(counts_ddl)
    profiles_schema = arrow_schema(profiles_ddl)

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes=1 << 20):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                block["lang"].to_pylist(), block["text"].to_pylist()
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                grams, [counts] = _trigram_counts([b" ".join(texts)])
                yield record_batch(
                    [pa.repeat(language, len(grams)), grams, counts], counts_schema
                )

    def build_partial_profiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, group in batch.to_pandas().groupby("lang"):
                [profile] = _build_profiles(
                    group["gram"].to_numpy(), group["n"].to_numpy()[None], dimensions
                )
                yield record_batch(
                    [[language], [profile.astype(np.int64)]], profiles_schema
                )

    profile_table = (
        docs.where("lang IS NOT NULL")
        .select(col("lang").cast("string"), to_utf8_bytes().alias("text"))
        .mapInArrow(count_trigrams, counts_ddl)
        .groupBy("lang", "gram")
        .agg(*aliased_columns(n="sum(n)"))
        .mapInArrow(build_partial_profiles, profiles_ddl)
        .selectExpr("lang", "posexplode(part) AS (dimension, value)")
        .groupBy("lang", "dimension")
        .agg(*aliased_columns(value="sum(value)"))
        .groupBy("lang")
        .agg(
            *aliased_columns(
                profile="sort_array(collect_list(struct(dimension, value))).value"
            )
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if profile_table.num_rows > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    profiles = np.array(profile_table["profile"].to_pylist(), float).reshape(
        -1, dimensions
    )
    return Prototypes(tuple(profile_table["lang"].to_pylist()), profiles)


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Predict each row's language from its text alone.

    Returns `doc_id`, `lang_pred`, `score` and `n_letters`. The score is the cosine similarity,
    clipped at 0, and ties go to the first language. The prediction is `und` with score 0 if the
    text is null or has no letters, or if there are no prototypes.
    """
    prediction = _build_prediction_column(docs.sparkSession, prototypes)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    prototypes: Prototypes,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score` and is in `languages`, if set.

    Texts without letters are always dropped. The score check is skipped if there are no prototypes.
    """
    condition = col("guess.n_letters") > 0
    if prototypes.languages:
        condition &= col("guess.score") >= min_score
    if languages is not None:
        condition &= col("guess.lang_pred").isin(list(languages))
    prediction = _build_prediction_column(docs.sparkSession, prototypes).alias("guess")
    return (
        docs.select(struct("*").alias("original"), prediction)
        .where(condition)
        .select("original.*")
    )


def _build_prediction_column(spark: SparkSession, prototypes: Prototypes) -> Column:
    labels = np.array([*prototypes.languages, UNDETERMINED], object)
    profiles_bc = spark.sparkContext.broadcast(_normalise_rows(prototypes.profiles))

    def predict(texts: list[bytes]) -> list:
        grams, counts = _trigram_counts(texts)
        n_letters = counts.sum(axis=1)
        similarities = (
            _normalise_rows(_build_profiles(grams, counts, profiles_bc.value.shape[1]))
            @ profiles_bc.value.T
        )
        if not similarities.size:
            return [labels.repeat(len(texts)), np.zeros(len(texts)), n_letters]
        similarities = similarities.round(9)
        best_idx = np.where(n_letters > 0, similarities.argmax(axis=1), -1)
        return [labels[best_idx], similarities.max(axis=1).clip(0, 1), n_letters]

    ddl = "lang_pred string, score double, n_letters bigint"
    return text_column(spark, predict, ddl, _BLOCK_BYTES, _BLOCK_ROWS)


def _trigram_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams and their counts in each text.

    Each trigram packs three code points into one integer. One trigram is centred on every letter,
    with non-letter neighbours encoded as 0.
    """
    decoded = [text.decode() for text in texts]
    code_points = np.frombuffer(" ".join(["", *decoded, ""]).encode("utf-32-le"), "<u4")
    letters = _build_lowercase_table().take(code_points)
    centres = np.flatnonzero(letters[1:-1] != 0)
    grams = (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[2:]
    encoded_grams = pa.array(grams.take(centres)).dictionary_encode()
    n_grams = len(encoded_grams.dictionary)
    n_letters = np.diff(
        np.searchsorted(
            centres, lengths_to_offsets([len(text) + 1 for text in decoded])
        )
    )
    flat_indices = (
        parent_indices(n_letters) * n_grams + encoded_grams.indices.to_numpy()
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * n_grams)
    return encoded_grams.dictionary.to_numpy(), counts.reshape(len(texts), n_grams)


def _build_profiles(
    grams: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    """Build one profile per row of `counts` as the weighted sum of the trigram vectors."""
    weights = np.rint(4 * np.sqrt(counts))
    totals = weights.sum(axis=1, keepdims=True)
    exact_dtype = np.float32 if totals.max() < 1 << 24 else np.float64
    weights = weights.astype(exact_dtype)
    negative_sums = np.zeros((len(counts), dimensions), exact_dtype)
    for start in range(0, len(grams), _GRAM_BATCH_SIZE):
        batch = slice(start, start + _GRAM_BATCH_SIZE)
        negative_sums += weights[:, batch] @ trigram_bits(
            grams[batch], dimensions
        ).astype(exact_dtype)
    return totals - 2 * negative_sums


def trigram_bits(grams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the trigram vectors as bits, with 1 encoding -1 so that multiplication becomes XOR."""
    gram_vectors = np.zeros((len(grams), dimensions // 8), np.uint8)
    for position in range(3):
        code_points = (grams >> position * _LETTER_BITS) % (1 << _LETTER_BITS)
        letters, letter_idx = np.unique(code_points, return_inverse=True)
        packed = b"".join(
            letter_bits(letter, dimensions) for letter in letters.tolist()
        )
        letter_vectors = np.frombuffer(packed, np.uint8).reshape(len(letters), -1)
        gram_vectors ^= np.roll(letter_vectors, position, axis=1)[letter_idx]
    return np.unpackbits(gram_vectors, axis=1)


def letter_bits(code_point: int, dimensions: int) -> bytes:
    """Hash a letter's code point to a pseudorandom vector, so that any script is supported."""
    return hashlib.shake_128(code_point.to_bytes(3)).digest(dimensions // 8)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@cache
def _build_lowercase_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.int64
    )
