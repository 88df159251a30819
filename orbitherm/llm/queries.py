"""Predefined corpus queries. Each runs an operator on a table and returns one row per document."""

from pyspark.sql import DataFrame, SparkSession

from orbitherm.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    pieces,
    quality,
    token_counts,
    token_files,
    warc,
)
from orbitherm.llm.license_templates import BASE_PHRASES, TEMPLATES
from orbitherm.llm.minhash import MinHash
from orbitherm.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_table,
    read_texts,
    tokenizer_path,
)
from orbitherm.llm.text_encoder import TextEncoder
from orbitherm.sources.storage import scratch_dir

END_OF_DOCUMENT = 2

_IS_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the greedy WordPiece tokens in each document."""
    return token_counts.count_tokens(
        read_texts(spark, data_dir), tokenizer_path(PIECE_MODEL)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its group's thresholds."""
    return quality.evaluate_quality(read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(outliers, ',') AS outliers",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and build a capture index."""
    archive_dir = scratch_dir(spark, "archives")
    warc.write_archives(read_texts(spark, data_dir, "pages"), archive_dir)
    return warc.build_capture_index(
        warc.read_archives(spark, archive_dir, strict=True)
    ).drop("url")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes and the positions of its base phrases."""
    base_ids = tuple(map(TEMPLATES.index, BASE_PHRASES))
    df = licenses.detect_licenses(read_texts(spark, data_dir), TEMPLATES)
    return df.selectExpr(
        "*", f"filter(spans, s -> s.template IN {base_ids}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained with a 20% holdout."""
    docs_df = read_texts(spark, data_dir)
    prototypes = language.learn_prototypes(docs_df.filter(f"NOT ({_IS_HOLDOUT})"))
    return language.identify_languages(docs_df, prototypes).selectExpr(
        "doc_id", f"{_IS_HOLDOUT} AS held_out", "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's offset, length and checksum."""
    output_dir = scratch_dir(spark, "token-files")
    encoder = TextEncoder(
        tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, words_apart=True
    )
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder
    )
    return token_files.read_token_files(spark, output_dir, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each document's token IDs and decoded text, and count the source bytes they span."""
    docs_df = read_texts(spark, data_dir)
    model_path = tokenizer_path(PIECE_MODEL)
    return pieces.encode(docs_df, model_path, with_decoded=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(ends, -1) - get(starts, 0), 0)) AS n_source_bytes",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on three-word shingles."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    return near_duplicates.find_duplicate_groups(read_texts(spark, data_dir), minhash)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, and which items match."""
    docs_df = read_texts(spark, data_dir)
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
    )
