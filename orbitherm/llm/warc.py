"""Read and write web pages as Zstandard-compressed WARC archives, and resolve revisit records."""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from orbitherm.functions.sql import aliased_columns
from orbitherm.llm import warc_format
from orbitherm.llm.files import create_output_folder, map_files, new_file
from orbitherm.llm.joins import lookup
from orbitherm.llm.tasks import (
    arrow_schema,
    record_batch,
    ship_package,
    iter_text_blocks,
    to_utf8_bytes,
)
from orbitherm.llm.warc_format import ArchiveError, Record
from orbitherm.sources.storage import materialize, save

MIN_REVISIT_BYTES = 1000

# Each archive's compression dictionary is trained on its first records.
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLE_BYTES = 1 << 20

_RECORDS_DDL = (
    "file string, offset bigint, error string, record_type string, record_id string,"
    " page_id bigint, url string, refers_to_record string, fields map<string, string>,"
    " payload binary, payload_digest string"
)
_BATCH_BYTES = 2 << 20
_ROW_BYTES = 1 << 10
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_INTEGER = re.compile(r"-?[0-9]{1,19}")


def read_archives(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read all `.warc.zst` files under `path` into one row per record, with one task per file.

    The columns are `file`, `offset`, `error`, `record_type`, `record_id`, `page_id`, `url`,
    `refers_to_record`, `fields` (all header fields), `payload` and `payload_digest` (the payload's
    hex SHA-1, or the declared digest for a revisit). An invalid record has only `file`, `offset`
    and `error` set, and reading continues with the next record. If `strict` is set, it fails the
    job instead. Empty files and folders produce no rows.
    """
    schema = arrow_schema(_RECORDS_DDL)

    def read_file(uri: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for offset, result in warc_format.read_archive(stream):
            row = _record_to_row(result)
            if strict and "error" in row:
                raise ArchiveError(f"{uri}, byte {offset}: {row['error']}")
            rows.append({"file": uri, "offset": offset, **row})
            n_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_files(spark, path, "*.warc.zst", read_file, _RECORDS_DDL)


def build_capture_index(records: DataFrame) -> DataFrame:
    """Index response and revisit records, resolving each revisit to its original response.

    For a revisit, `payload_bytes` and `refers_to` are that response's payload size and page id.
    Both are null if no response matches the record id and digest that the revisit declares.
    Payloads are not shuffled.
    """
    index = materialize(
        records.filter("record_type IN ('response', 'revisit')").selectExpr(
            "page_id",
            "payload_digest",
            "record_type",
            "url",
            "bigint(octet_length(payload)) AS own_bytes",
            "concat_ws(' ', if(record_type = 'revisit', refers_to_record, record_id),"
            " payload_digest) AS source",
        )
    )
    response_sql = (
        "max(struct(page_id, own_bytes)) FILTER (WHERE record_type = 'response')"
    )
    sources = index.groupBy("source").agg(
        *aliased_columns(n_rows="count(*)", response=response_sql)
    )
    revisited_sources = materialize(sources.filter("n_rows > 1"))
    return lookup(
        index, revisited_sources, "source", "page_id, url", "left"
    ).selectExpr(
        "page_id",
        "if(record_type = 'revisit', response.own_bytes, own_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response.page_id, NULL) AS refers_to",
        "url",
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id is written as the response and the others as revisits. Null HTML becomes an empty payload, a
    null or empty URL becomes `about:blank`, and null ids sort lowest. Duplicate rows produce
    duplicate records, and empty input produces no archives.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder_uri = create_output_folder(spark, path).uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    ddl = "file string, n_records bigint"
    schema = arrow_schema(ddl)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches, "payload")
        records = (
            _build_record(date, **page)
            for block in blocks
            for page in block.to_pylist()
        )
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
        if n_records := _write_archive(f"{folder_uri}/{file_name}", records):
            yield record_batch([[file_name], [n_records]], schema)

    pages_with_targets = _with_revisit_targets(pages, min_revisit_bytes)
    return save(
        pages_with_targets.mapInArrow(write_partition, ddl), f"{path}/_manifest"
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with the `response` it duplicates, or null if it is not a revisit.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to crafted collisions.
    """
    payloads = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        to_utf8_bytes("html").alias("payload"),
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    duplicates = (
        payloads.filter(f"octet_length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(*aliased_columns(n_rows="count(*)", latest="max(struct(page_id, url))"))
        .filter("n_rows > 1")
    )
    return lookup(
        payloads, materialize(duplicates), "content", "page_id, url", "left"
    ).selectExpr(
        *payloads.columns, "if(page_id <=> latest.page_id, NULL, latest) AS response"
    )


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    response: dict | None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": _record_id(content, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": warc_format.digest_field(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not response:
        return warc_format.serialize_record(
            fields, _HTTP_HEADER % len(payload) + payload
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To": _record_id(content, **response),
        "WARC-Refers-To-Target-URI": _target_uri(response["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.serialize_record(fields, _HTTP_HEADER % len(payload))


def _record_id(content_hash: bytes, page_id: int | None, url: str | None) -> str:
    """Build a deterministic id so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {content_hash.hex()}').urn}>"


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def _write_archive(uri: str, records: Iterator[bytes]) -> int:
    sample_records, n_bytes = [], 0
    while n_bytes < DICTIONARY_SAMPLE_BYTES and (record := next(records, None)):
        sample_records.append(record)
        n_bytes += len(record)
    if not sample_records:
        return 0
    dictionary = _train_dictionary(sample_records)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    n_records = 0
    with new_file(uri) as stream:
        if dictionary:
            stream.write(warc_format.dictionary_frame(dictionary))
        for record in chain(sample_records, records):
            stream.write(compressor.compress(record))
            n_records += 1
    return n_records


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train the archive's optional dictionary, or return None if there are too few records."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8)
    except zstandard.ZstdError:
        return None


def _record_to_row(result: Record | ArchiveError) -> dict:
    if isinstance(result, ArchiveError):
        return {"error": str(result)}
    fields = result.fields
    page_id = fields.get("warc-page-id", "")
    has_page_id = _INTEGER.fullmatch(page_id) and int(page_id) in range(
        -(1 << 63), 1 << 63
    )
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": int(page_id) if has_page_id else None,
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "fields": fields,
        "payload": result.payload,
        "payload_digest": result.payload_sha1,
    }
