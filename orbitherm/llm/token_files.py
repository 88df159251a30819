"""Read and write a tokenized corpus as compact binary files, sorted by ascending `doc_id`.

Token ids are replaced by their corpus-wide frequency rank, so the 256 most frequent tokens take
one data byte each (see `varbyte`). Binary values are little-endian. The folder layout is:

    ranks.u32            lookup table from rank to token id
    tokens-<start>.svb   blocks of whole documents; sorted by name, the files form the token stream
    _manifest/           Parquet table listing the files
    _COMPLETE            completion marker, written last

Each block contains a header (magic number, CRC-32 of the rest of the block, offset of the first
token, and document, token and data byte counts), a document table, control bytes and data bytes.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from orbitherm.functions.sql import aliased_columns
from orbitherm.llm import varbyte
from orbitherm.llm.arrays import to_list_array, lengths_to_offsets, to_binary_array
from orbitherm.llm.files import create_output_folder, map_files, new_file
from orbitherm.llm.ordering import sort_into_partitions, with_partition_offsets
from orbitherm.llm.tasks import (
    arrow_schema,
    record_batch,
    ship_package,
    iter_text_blocks,
    to_utf8_bytes,
)
from orbitherm.llm.text_encoder import TextEncoder
from orbitherm.sources.storage import Folder, save, scratch_dir

_RANKS_FILE = "ranks.u32"
_MANIFEST = "_manifest"
_MARKER = "_COMPLETE"
_MAGIC = b"SVB1"
_BLOCK_HEADER = struct.Struct("<4sI")
_BLOCK_SIZES = struct.Struct("<4Q")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")]
)

_TEXT_BLOCK_BYTES = 2 << 20


def write_token_files(docs: DataFrame, path: str, encoder: TextEncoder) -> DataFrame:
    """Tokenize all documents, write them to a new folder and return the file manifest.

    The manifest has the columns `file`, `start`, `n_docs` and `n_tokens`.

    Texts are range-partitioned in a single shuffle and tokenized once. A null or empty text is
    encoded as just the end-of-text token. Null document ids sort first, and rows with duplicate
    ids are all written, ordered by text hash. Frequency ties are broken by token id. Empty input
    produces a folder with no blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = create_output_folder(spark, path)
    staged = _sort_and_tokenize(docs, spark.sparkContext.broadcast(encoder))
    ids_by_rank = np.argsort(
        -_count_token_frequencies(staged, encoder.n_ids, encoder.id_type), kind="stable"
    )
    ranks_by_id = spark.sparkContext.broadcast(
        np.argsort(ids_by_rank).astype(np.uint32)
    )
    docs_with_offsets = with_partition_offsets(staged, "n_tokens").selectExpr(
        "doc_id", "part_offset + start AS start", "n_tokens", "ids"
    )
    manifest = save(
        _write_runs(docs_with_offsets, folder.uri(), ranks_by_id, encoder.id_type),
        f"{path}/{_MANIFEST}",
    )
    folder.write_bytes(_RANKS_FILE, ids_by_rank.astype("<u4").tobytes())
    folder.write_text(_MARKER, "")
    return manifest


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the token stream, `n_tokens` and `ids`.

    `ids` is an array or, if `packed` is set, a binary column of little-endian uint32 values.
    Reading fails if the folder is incomplete or a block is truncated or corrupt.
    """
    folder = Folder(spark, path)
    if not folder.has(_MARKER):
        raise FileNotFoundError(f"{path} holds no finished set of token files")
    ids_by_rank = spark.sparkContext.broadcast(
        np.frombuffer(folder.read_bytes(_RANKS_FILE), "<u4")
    )
    ids_type = "binary" if packed else "array<int>"
    ddl = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    schema = arrow_schema(ddl)

    def read_file(uri: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        for start, documents, ranks in _read_blocks(uri, stream):
            ids = ids_by_rank.value.take(ranks)
            offsets = lengths_to_offsets(documents["n_tokens"])
            ids_column = (
                to_binary_array(ids, offsets) if packed else to_list_array(ids, offsets)
            )
            doc_ids = pa.array(
                documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
            )
            yield record_batch(
                [doc_ids, start + offsets[:-1], np.diff(offsets), ids_column], schema
            )

    return map_files(spark, path, "tokens-*.svb", read_file, ddl)


def _sort_and_tokenize(docs: DataFrame, encoder: Broadcast) -> DataFrame:
    """Sort and tokenize the documents, staging the result as Parquet.

    Each row has its packed `ids` and their `start` offset within the sorted partition `part`.
    """
    ddl = "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary"
    schema = arrow_schema(ddl)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_per_id = np.dtype(encoder.value.id_type).itemsize
        start = 0
        for block in iter_text_blocks(batches, block_bytes=_TEXT_BLOCK_BYTES):
            packed_ids = encoder.value.encode(block["text"].to_pylist())
            offsets = start + lengths_to_offsets(
                [len(ids) // bytes_per_id for ids in packed_ids]
            )
            columns = [
                block["part"],
                block["doc_id"],
                offsets[:-1],
                np.diff(offsets),
                packed_ids,
            ]
            yield record_batch(columns, schema)
            start = offsets[-1]

    texts = docs.select(
        col("doc_id").cast("bigint"), "text", xxhash64("text").alias("digest")
    )
    sorted_docs = sort_into_partitions(texts, "doc_id", "digest").withColumn(
        "text", to_utf8_bytes()
    )
    staging_path = scratch_dir(docs.sparkSession, "tokens")
    sorted_docs.mapInArrow(tokenize, ddl).write.parquet(
        staging_path, compression="zstd"
    )
    return docs.sparkSession.read.schema(ddl).parquet(staging_path)


def _count_token_frequencies(staged: DataFrame, n_ids: int, id_type: str) -> np.ndarray:
    """Count each token id across all documents. Each task emits at most one count per id."""
    ddl = "id int, n bigint"
    schema = arrow_schema(ddl)

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for block in iter_text_blocks(batches, "ids"):
            counts += np.bincount(_unpack_ids(block, id_type), minlength=n_ids)
        yield record_batch([np.flatnonzero(counts), counts[counts > 0]], schema)

    partial_counts = staged.select("ids").mapInArrow(count_tokens, ddl)
    totals = partial_counts.groupBy("id").agg(*aliased_columns(n="sum(n)")).toArrow()
    frequencies = np.zeros(n_ids, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _write_runs(
    docs: DataFrame, folder_uri: str, ranks_by_id: Broadcast, id_type: str
) -> DataFrame:
    """Write one file per contiguous run of documents in each partition."""
    ddl = "file string, start bigint, n_docs bigint, n_tokens bigint"
    schema = arrow_schema(ddl)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, run in groupby(_with_run_starts(batches), key=lambda pair: pair[0]):
            file_name = f"tokens-{start:019d}.svb"
            n_docs = 0
            n_tokens = 0
            with new_file(f"{folder_uri}/{file_name}") as stream:
                for _, block in run:
                    ranks = ranks_by_id.value.take(_unpack_ids(block, id_type))
                    stream.write(_encode_block(block, ranks))
                    n_docs, n_tokens = n_docs + block.num_rows, n_tokens + len(ranks)
            yield record_batch([[file_name], [start], [n_docs], [n_tokens]], schema)

    return docs.mapInArrow(write_partition, ddl)


def _with_run_starts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split blocks where token offsets are not contiguous, yielding `(run_start, block)` pairs."""
    run_start = run_end = None
    for block in iter_text_blocks(batches, "ids"):
        starts = block["start"].to_numpy()
        ends = starts + block["n_tokens"].to_numpy()
        split_indices = np.flatnonzero(starts[1:] != ends[:-1]) + 1
        for start_row, end_row in pairwise(
            [0, *split_indices.tolist(), block.num_rows]
        ):
            if starts[start_row] != run_end:
                run_start = int(starts[start_row])
            run_end = ends[end_row - 1]
            yield run_start, block[start_row:end_row]


def _unpack_ids(block: pa.RecordBatch, id_type: str) -> np.ndarray:
    return np.frombuffer(b"".join(block["ids"].to_pylist()), id_type)


def _encode_block(block: pa.RecordBatch, ranks: np.ndarray) -> bytes:
    documents = np.zeros(block.num_rows, _DOCUMENT_DTYPE)
    documents["doc_id"] = block["doc_id"].fill_null(0)
    documents["id_is_null"] = block["doc_id"].is_null()
    documents["n_tokens"] = block["n_tokens"]
    control, data = varbyte.encode(ranks)
    sizes = _BLOCK_SIZES.pack(
        block["start"][0].as_py(), len(documents), len(ranks), len(data)
    )
    content = b"".join([sizes, documents.tobytes(), control, data])
    return _BLOCK_HEADER.pack(_MAGIC, zlib.crc32(content)) + content


def _read_blocks(
    uri: str, stream: BinaryIO
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start offset, document table and token ranks of each block in a file."""
    while header := stream.read(_BLOCK_HEADER.size + _BLOCK_SIZES.size):
        if len(
            header
        ) < _BLOCK_HEADER.size + _BLOCK_SIZES.size or not header.startswith(_MAGIC):
            raise ValueError(f"{uri} has a damaged block header")
        _, checksum = _BLOCK_HEADER.unpack_from(header)
        start, n_docs, n_tokens, n_data_bytes = _BLOCK_SIZES.unpack_from(
            header, _BLOCK_HEADER.size
        )
        control_offset = n_docs * _DOCUMENT_DTYPE.itemsize
        data_offset = control_offset + varbyte.control_size(n_tokens)
        body = stream.read(data_offset + n_data_bytes)
        if zlib.crc32(body, zlib.crc32(header[_BLOCK_HEADER.size :])) != checksum:
            raise ValueError(f"{uri} has a damaged block at token {start}")
        ranks = varbyte.decode(
            body[control_offset:data_offset], body[data_offset:], n_tokens
        )
        yield start, np.frombuffer(body, _DOCUMENT_DTYPE, n_docs), ranks
