"""Small synthetic text corpora and helpers for the tests."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from orbitherm.sources.literal import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two words",
    "12 345 !?",
    "  spaces  before,   between and after  ",
    "line\nline\r\nline\n\nline",
    "no-break space em line\x85next\x1fseparator",
    "ÀÉÎ Straße İstanbul ΟΔΟΣ é ﬁ ①",
    "日本語のテキスト 😀👩‍👩‍👧 𝒳",
    "nul\x00byte and ▁marks▁▁ <s> </s> <unk> <0x41> <|endoftext|> <|ENDOFTEXT|> ^ a^b �",
    "it's 'twas don't... (really?!)",
    "w" * 20_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ke li mo nu ra se ti vo zu an el in or us".split()


def generate_words(rng: random.Random, n: int, syllables=_SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(rng: random.Random, n_words: int, syllables=_SYLLABLES) -> str:
    return " ".join(generate_words(rng, n_words, syllables))


def spaced_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def documents(spark, texts) -> DataFrame:
    """Create a DataFrame of documents, using each text's index as its `doc_id`."""
    return create_literal_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    names = """
        original counts peers n_rows n_words n_tokens kept score guess found digest start part ids
        salt document candidates payload content node component buckets
    """.split()
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in [*names, "a.b"]])


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(text: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in ("documents", "pages", "benchmark", "conversations"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(text))
