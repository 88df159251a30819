"""Apply Python functions to a partition's texts in small blocks, without splitting any text.

A block function takes a list of UTF-8 texts and returns columns with one value per text. Its
memory use scales with the block size, or the longest text, rather than the partition size.
"""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import orbitherm
from orbitherm.llm.arrays import batch_slices
from orbitherm.sources.storage import Folder, scratch_dir

BLOCK_BYTES = 1 << 19
MAX_MODEL_BYTES = 64 << 20

_PACKAGE_FILE = "orbitherm-tasks.zip"
_ship_lock = threading.Lock()

BlockFunction = Callable[..., Sequence]


def to_utf8_bytes(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    valid_text = make_valid_utf8(col(column).cast("string"))
    return coalesce(valid_text, lit("")).cast("binary")


def text_column(
    spark: SparkSession,
    block_fn: BlockFunction,
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
    block_rows: int | None = None,
) -> Column:
    """Apply a block function to `text` and return a struct. Other columns stay in the JVM."""
    ship_package(spark)
    schema = arrow_schema(ddl)

    def apply(texts: pa.Array) -> pa.Array:
        blocks = batch_slices(
            pc.binary_length(texts).to_numpy(), block_bytes, block_rows
        )
        results = (
            record_batch(block_fn(texts[block].to_pylist()), schema) for block in blocks
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Mark as nondeterministic so the optimiser does not re-evaluate it for each pushed-down filter.
    return arrow_udf(apply, StructType.fromDDL(ddl)).asNondeterministic()(
        to_utf8_bytes()
    )


def map_texts(
    df: DataFrame, block_fn: BlockFunction, ddl: str, *extra_cols: str
) -> DataFrame:
    """Replace `text` with a block function's output columns, streamed one block at a time.

    Use this when the output is as large as the text. `extra_cols` are passed as extra arguments.
    """
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)
    passthrough_schema = df.drop("text", *extra_cols).schema

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            args = [block[name].to_pylist() for name in ("text", *extra_cols)]
            columns = block.select(passthrough_schema.names).columns
            columns += record_batch(block_fn(*args), schema).columns
            yield pa.record_batch(
                columns, names=passthrough_schema.names + schema.names
            )

    output_schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(ddl).fields
    )
    return df.withColumn("text", to_utf8_bytes()).mapInArrow(apply, output_schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks that each hold about `block_bytes` of `column`."""
    for batch in batches:
        for block in batch_slices(
            pc.binary_length(batch[column]).to_numpy(), block_bytes
        ):
            yield batch[block]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def read_model(path: str) -> bytes:
    """Read a tokenizer file, which only the driver needs. It must be small enough to broadcast."""
    if Path(path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} has more than {MAX_MODEL_BYTES} bytes")
    return Path(path).read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, so they do not need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if not any(name.endswith(_PACKAGE_FILE) for name in sc.listFiles):
            folder = Folder(spark, scratch_dir(spark, "code"))
            folder.write_bytes(_PACKAGE_FILE, _zip_package())
            sc.addPyFile(f"{folder.uri()}/{_PACKAGE_FILE}")


def _zip_package() -> bytes:
    package_dir = Path(orbitherm.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
