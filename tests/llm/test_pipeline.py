import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from orbitherm.llm.tables import PIECE_MODEL, tokenizer_path
from orbitherm.sources.literal import create_literal_df
from tests.llm.corpus import (
    index_by_id,
    generate_words,
    generate_text,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def write_tables(spark, data_dir, doc_rows, benchmark_rows):
    docs_df = with_clashing_columns(
        create_literal_df(spark, doc_rows, DOCUMENTS_SCHEMA)
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_literal_df(
        spark, benchmark_rows, "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df.columns


def test_each_stage_drops_expected_documents(spark, tmp_path, rng):
    benchmark_text = generate_text(rng, 30)
    table_text = " | ".join(generate_words(rng, 80))
    clean_texts = {n: generate_text(rng, rng.randint(60, 300)) for n in range(40)} | {
        40: generate_text(rng, 100_000)
    }
    rejects_by_stage = {
        "quality_rules": {100: None, 101: "", 102: "spam " * 80, 103: table_text},
        "language_id": {110: generate_text(rng, 80, "αλ φα βη τα γα μα δε λο".split())},
        "near_duplicates": {
            120: clean_texts[0],
            121: clean_texts[40] + " and a little more",
        },
        "decontamination": {
            130: f"{generate_text(rng, 50)} {benchmark_text} {generate_text(rng, 50)}"
        },
    }
    rows = [(n, text, "xx" if n else None, "web") for n, text in clean_texts.items()]
    rows += [
        (n, text, None, None)
        for rejects in rejects_by_stage.values()
        for n, text in rejects.items()
    ]
    columns = write_tables(spark, tmp_path, rows, [(1, benchmark_text)])

    tokens = index_by_id(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    )
    remaining_ids = {row[0] for row in rows}
    for stage_name, rejects in rejects_by_stage.items():
        stage_df = corpus_pipeline.read_stage_output(
            spark, f"{tmp_path}/stages", stage_name
        )
        remaining_ids -= set(rejects)
        assert (set(index_by_id(stage_df)), stage_df.columns) == (
            remaining_ids,
            columns,
        ), stage_name
    processor = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    assert {n: processor.decode(row["ids"]) for n, row in tokens.items()} == clean_texts


def test_resume_reruns_only_incomplete_stages(
    spark, tmp_path, monkeypatch, stop_before_marker
):
    started_stages = []
    output_dir = f"{tmp_path}/stages"

    def make_drop_stage(doc_id: int):
        def stage(spark, docs_df, data_dir):
            started_stages.append(doc_id)
            return docs_df.filter(f"doc_id != {doc_id}")

        return stage

    def run_pipeline(dataset: str, resume: bool) -> tuple[list[int], list[int]]:
        started_stages.clear()
        result_df = corpus_pipeline.run(
            spark, f"{tmp_path}/{dataset}", output_dir, resume
        )
        return started_stages, sorted(index_by_id(result_df))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(f"drop_{n}", make_drop_stage(n)) for n in range(3)]
    )
    for dataset, n_rows in (("first", 4), ("other", 5)):
        spark.range(n_rows).toDF("doc_id").write.parquet(
            f"{tmp_path}/{dataset}/documents.parquet"
        )
    with stop_before_marker("drop_1"), pytest.raises(InterruptedError):
        run_pipeline("first", resume=False)
    with pytest.raises(FileNotFoundError, match="drop_1 is not complete"):
        corpus_pipeline.read_stage_output(spark, output_dir, "drop_1")

    assert run_pipeline("first", resume=True) == ([1, 2], [3])
    assert run_pipeline("first", resume=True) == ([], [3])
    assert run_pipeline("other", resume=True) == ([0, 1, 2], [3, 4])
    assert run_pipeline("other", resume=False) == ([0, 1, 2], [3, 4])


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
