"""WARC read and write tests using synthetic pages and records, some deliberately corrupted."""

import hashlib
import io
import struct
import tracemalloc

import pytest
import zstandard
from pyspark.errors import PythonException

from orbitherm.llm import files, queries, statements, warc, warc_format
from orbitherm.llm.warc_format import ArchiveError, Record
from orbitherm.sources.literal import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
    b"WARC-Date: 2020-01-02T03:04:05Z\r\nwarc-target-uri: http://example.com/\r\n"
    b"X-Note: folded\r\n\tline\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def compress_zstd_frame(content: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def read_result_types(archive: bytes) -> list[type]:
    return [type(result) for _, result in warc_format.read_archive(io.BytesIO(archive))]


def pages(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string, html string")


def test_parse_record_reads_payload_and_folded_header():
    record = warc_format.parse_record(RECORD)
    assert (record.payload, record.fields["x-note"]) == (b"hello", "folded line")


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.0", b"WARC/2.0", "version"),
        (b"WARC-Type: resource\r\n", b"", "warc-type"),
        (b"warc-target-uri", b"other", "warc-target-uri"),
        (b"2020-01-02T", b"yesterday ", "warc-date"),
        (b"Length: 5", b"Length: -5", "content-length"),
        (b"Length: 5", b"Length: 4", "does not end there"),
        (b"Length: 5", b"Length: 60", "does not end there"),
        (b"X-Note:", b"WARC-Date:", "repeated"),
        (b"X-Note:", b"no colon", "not a field"),
        (
            b"X-Note: folded\r\n\tline",
            b"WARC-Block-Digest: sha1:" + b"0" * 40,
            "does not match",
        ),
        (b"X-Note: folded\r\n\tline", b"WARC-Payload-Digest: sha1:?", "malformed"),
        (b"\r\n\r\n", b"\n\n", "does not end"),
    ],
)
def test_parse_record_rejects_invalid_records(old, new, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        warc_format.parse_record(RECORD.replace(old, new))


@pytest.mark.parametrize("compressed", [False, True])
def test_zstd_dictionary_is_loaded_from_first_frame(rng, compressed):
    samples = [RECORD + generate_text(rng, 40).encode() for _ in range(200)]
    dictionary = zstandard.train_dictionary(2000, samples)
    dictionary_bytes = (
        compress_zstd_frame(dictionary.as_bytes())
        if compressed
        else dictionary.as_bytes()
    )
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary_bytes)) + dictionary_bytes
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    record_frame = compress_zstd_frame(RECORD, dict_data=dictionary)
    assert read_result_types(
        dictionary_frame + record_frame + extension_frame + record_frame
    ) == [Record, Record]
    assert read_result_types(record_frame) == [ArchiveError]


def test_errors_are_isolated_to_corrupt_frames():
    valid_frame = compress_zstd_frame(RECORD)
    bad_checksum_frame = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    multi_block_frame = compress_zstd_frame(
        RECORD.replace(b"5\r\n\r\nhello", b"400000\r\n\r\n" + b"x" * 400_000)
    )
    assert read_result_types(b"") == []
    assert read_result_types(multi_block_frame + bad_checksum_frame + valid_frame) == [
        Record,
        ArchiveError,
        Record,
    ]
    unknown_size_frame = compress_zstd_frame(RECORD, write_content_size=False)
    assert read_result_types(compress_zstd_frame(RECORD * 2) + unknown_size_frame) == [
        ArchiveError,
        Record,
    ]
    assert read_result_types(valid_frame + valid_frame[:-9]) == [Record, ArchiveError]


@pytest.mark.parametrize("size", [1, 4, 9, *range(65_533, 65_540), 200_000])
def test_reader_recovers_after_garbage_bytes(size):
    valid_frame = compress_zstd_frame(RECORD)
    assert read_result_types(valid_frame + b"?" * size + valid_frame * 2) == [
        Record,
        ArchiveError,
        Record,
        Record,
    ]


def test_bit_flip_or_truncation_does_not_affect_adjacent_frames():
    frame = compress_zstd_frame(RECORD)
    for pos in range(1, len(frame)):
        bit_flipped_frames = [
            frame[:pos] + bytes([frame[pos] ^ 1 << bit]) + frame[pos + 1 :]
            for bit in range(8)
        ]
        for corrupt_frame in (frame[:pos], *bit_flipped_frames):
            results_by_offset = dict(
                warc_format.read_archive(io.BytesIO(frame + corrupt_frame + frame * 3))
            )
            valid_offsets = [
                0,
                *(len(corrupt_frame) + n * len(frame) for n in (1, 2, 3)),
            ]
            assert [results_by_offset[offset].payload for offset in valid_offsets] == [
                b"hello"
            ] * 4
            assert len(frame) in results_by_offset


@pytest.mark.parametrize(
    "opening, complaint",
    [
        (RECORD, "goes on after"),
        (RECORD[:30], "header does not end"),
        (RECORD.replace(b"Length: 5", b"Length: 9000000000"), "more than"),
    ],
    ids=["short length", "endless header", "huge length"],
)
def test_decompression_bomb_is_rejected_with_bounded_memory(opening, complaint):
    compressor = zstandard.ZstdCompressor().compressobj()
    bomb = b"".join(map(compressor.compress, [opening, *[bytes(1 << 20)] * 256]))
    archive = io.BytesIO(bomb + compressor.flush() + compress_zstd_frame(RECORD))
    tracemalloc.start()
    try:
        (_, error), (_, next_record) = warc_format.read_archive(archive)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert complaint in str(error) and next_record.payload == b"hello"
    assert peak_bytes < 2 * warc_format.MAX_HEADER_BYTES


def test_oversized_skippable_frames_are_reported_as_errors():
    valid_frame = compress_zstd_frame(RECORD)
    assert read_result_types(struct.pack("<II", 0x184D2A50, 1 << 31) + valid_frame) == [
        ArchiveError,
        Record,
    ]
    assert read_result_types(struct.pack("<II", 0x184D2A5D, 1 << 31) + valid_frame) == [
        ArchiveError
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, files.MAX_WHOLE_FILE_BYTES])
def test_payload_round_trip(spark, tmp_path, rng, monkeypatch, whole_file_bytes):
    monkeypatch.setattr(files, "MAX_WHOLE_FILE_BYTES", whole_file_bytes)
    texts = [generate_text(rng, 60) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, RECORD.decode(), generate_text(rng, 500_000)]
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: revisit",
        "http://example.com/é",
    ]
    pages_df = pages(
        spark, [(n, urls[n % 4], text) for n, text in enumerate(texts)]
    ).coalesce(2)
    output_dir = tmp_path / "with space"
    manifest_df = warc.write_archives(with_clashing_columns(pages_df), str(output_dir))
    assert sum(row.n_records for row in manifest_df.collect()) == len(texts)
    assert all(
        file.read_bytes().startswith(b"\x5d\x2a\x4d\x18")
        for file in output_dir.glob("*.zst")
    )
    records_by_id = index_by_id(warc.read_archives(spark, str(output_dir)), "page_id")
    assert [records_by_id[n]["payload"].decode() for n in range(len(texts))] == [
        t or "" for t in texts
    ]
    assert records_by_id[0]["url"] == "about:blank"
    assert (
        records_by_id[2]["url"] == "http://example.com/a%20b%0D%0AWARC-Type:%20revisit"
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(output_dir))


def test_large_duplicate_payloads_are_written_as_revisit_records(
    spark, tmp_path, either_join
):
    large_payload = "é" * 500
    small_payload = "x" * 999
    rows = [(n, "u", large_payload) for n in [*range(400), 399, None]]
    rows += [(500, "u", small_payload), (501, "u", small_payload)]
    warc.write_archives(pages(spark, rows), str(tmp_path))
    records_df = warc.read_archives(spark, str(tmp_path))
    large_digest, small_digest = (
        hashlib.sha1(t.encode()).hexdigest() for t in (large_payload, small_payload)
    )
    assert collect_sorted_tuples(warc.build_capture_index(records_df).drop("url")) == [
        *((n, 1000, large_digest, "revisit", 399) for n in [None, *range(399)]),
        *[(399, 1000, large_digest, "response", None)] * 2,
        *((n, 999, small_digest, "response", None) for n in (500, 501)),
    ]
    unmatched_revisits_df = warc.build_capture_index(records_df.filter("page_id < 2"))
    assert (
        collect_sorted_tuples(unmatched_revisits_df, "payload_bytes", "refers_to")
        == [(None, None)] * 2
    )


def test_incomplete_frame_followed_by_zeros_is_rejected_with_bounded_memory():
    compressor = zstandard.ZstdCompressor().compressobj()
    incomplete_frame = compressor.compress(RECORD) + compressor.flush(
        zstandard.COMPRESSOBJ_FLUSH_BLOCK
    )
    archive = (
        compress_zstd_frame(RECORD)
        + incomplete_frame
        + bytes(3 << 20)
        + compress_zstd_frame(RECORD)
    )
    tracemalloc.start()
    try:
        assert read_result_types(archive) == [Record, ArchiveError, Record]
        assert tracemalloc.get_traced_memory()[1] < 1 << 20
    finally:
        tracemalloc.stop()


def test_corrupt_records_are_reported_or_raise_in_strict_mode(spark, tmp_path):
    valid_frame = compress_zstd_frame(RECORD)
    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame + compress_zstd_frame(b"not a record")
    )
    (tmp_path / "empty.warc.zst").touch()
    df = warc.read_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(df, "offset", "error") == [
        (0, None),
        (len(valid_frame), "the header does not end"),
    ]
    with pytest.raises(PythonException, match=f"byte {len(valid_frame)}"):
        warc.read_archives(spark, str(tmp_path), strict=True).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), str(tmp_path)).count() == 0
    assert (
        collect_sorted_tuples(
            warc.build_capture_index(warc.read_archives(spark, str(tmp_path)))
        )
        == []
    )


def test_archived_pages_query_matches_reference_sql(spark, shared_dir):
    expected = run_duckdb_query(statements.ARCHIVED_PAGES, shared_dir)
    assert_same_rows(queries.archived_pages(spark, shared_dir), expected)
