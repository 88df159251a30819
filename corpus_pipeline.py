"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's full output and processes texts without truncation. All but
the last preserve their input columns, regardless of name. Empty input yields empty output. Rows are
not dropped for a null id, language or source, and duplicates are treated alike until deduplication.
"""

import argparse
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orbitherm.llm import decontamination, language, near_duplicates, pieces, quality
from orbitherm.llm.tables import PIECE_MODEL, read_table, read_texts, tokenizer_path
from orbitherm.session import build_session
from orbitherm.sources.storage import Folder, VersionedFolder, scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source.

    Null and empty texts count as short. Values exactly on a threshold pass.
    """
    return quality.filter_by_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the labelled documents.

    Texts that are null or have no letters are dropped. If nothing is labelled, all others are kept.
    """
    return language.filter_by_language(docs, language.learn_prototypes(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by 80% five-word shingle overlap.

    Rows that share an id are deduplicated. Rows with no words or a null id are not clustered.
    """
    return near_duplicates.drop_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the `benchmark` table.

    Shorter items must appear in full. Null and empty texts on either side never match.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and text spans. Null and empty texts yield no tokens."""
    return pieces.encode(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the `documents` table and return the last stage's output.

    Each stage writes a new version of its Parquet table under `output_dir`, by default a new shared
    folder. With `resume`, a stage is skipped if it has a complete version made from the same input.
    Input tables are identified only by path, so they must not change between runs.
    """
    output_dir = output_dir or scratch_dir(spark, "corpus")
    docs = read_texts(spark, sf_dir)
    input_id = f"input-{zlib.crc32(Folder(spark, sf_dir).uri().encode()):08x}"
    for name, stage in STAGES:
        folder = VersionedFolder(spark, f"{output_dir}/{name}")
        version = folder.find(input_id) if resume else None
        if version is None:
            with folder.new_version(input_id) as version:
                stage(spark, docs, sf_dir).write.parquet(f"{version.path}/rows")
        docs = spark.read.parquet(f"{version.path}/rows")
        input_id = f"from-{version.number}"
    return docs


def read_stage_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the output of a stage's latest completed run."""
    version = next(VersionedFolder(spark, f"{output_dir}/{name}").completed(), None)
    if version is None:
        raise FileNotFoundError(f"The stage {name} is not complete in {output_dir}")
    return spark.read.parquet(f"{version.path}/rows")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a shared folder for the stages' tables")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are complete"
    )
    parser.add_argument("--master", help="leave it unset under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run(spark, args.data_dir, args.output_dir, args.resume)
    for name, _ in STAGES:
        print(name, read_stage_output(spark, args.output_dir, name).count())


if __name__ == "__main__":
    main()
