"""Parse and serialize WARC records and the IIPC Zstandard container format.

An archive may start with a skippable frame containing a compression dictionary. Each record is
then stored in its own frame, so a corrupt record does not affect the others.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Frames exceeding these limits are reported as corrupt. A larger record cannot fit in a Spark row.
MAX_HEADER_BYTES = 16 << 20
MAX_DICTIONARY_BYTES = 32 << 20
MAX_RECORD_BYTES = (1 << 31) - 1

_CHUNK_BYTES = 1 << 16

# Zero padding left by an interrupted download parses as consecutive empty three-byte blocks.
_MAX_EMPTY_BLOCKS = 1000

_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_DATA_FRAME_MAGIC = int.from_bytes(zstandard.FRAME_HEADER, "little")
_RUN_BLOCK, _RESERVED_BLOCK = 1, 3

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII | re.DOTALL)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")

# Fields required in every record, with their formats, followed by those required per record type.
_MANDATORY_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,19}"),
}
_MANDATORY_FIELDS_BY_TYPE = {
    "request": ["warc-target-uri"],
    "resource": ["warc-target-uri"],
    "response": ["warc-target-uri"],
    "revisit": ["warc-target-uri", "warc-profile"],
}
_REPEATABLE_FIELDS = {"warc-concurrent-to", "warc-protocol"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class ArchiveError(ValueError):
    """A frame or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A validated record. Field names are lowercase, and the payload excludes any HTTP header.

    A revisit has no payload of its own; its `payload_sha1` is the declared digest, if any.
    """

    fields: Mapping[str, str]
    payload: bytes
    payload_sha1: str | None


def digest_field(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block digest and content length."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest_field(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    return (
        "\r\n".join([_VERSIONS[-1], *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def read_archive(stream: BinaryIO) -> Iterator[tuple[int, Record | ArchiveError]]:
    """Yield each record's frame offset with either the parsed record or an error.

    If the framing is corrupt, a single error covers all bytes up to the next valid record, so the
    stream must be seekable. A corrupt dictionary yields a single error for the whole file.
    """
    try:
        decompressor = _create_decompressor(stream)
    except (ArchiveError, zstandard.ZstdError) as error:
        yield 0, ArchiveError(f"the file's dictionary is unreadable: {error}")
        return
    while magic := stream.read(4):
        offset = stream.tell() - len(magic)
        if result := _read_frame(int.from_bytes(magic, "little"), stream, decompressor):
            yield offset, result
        if isinstance(result, ArchiveError) and not _is_at_frame(stream):
            _seek_record(stream, offset + 1, decompressor)


def parse_record(content: bytes) -> Record:
    """Parse exactly one record, validating its header fields, length and digests."""
    fields, block_start = _parse_leading_header(content)
    length = int(fields["content-length"])
    block = content[block_start : block_start + length]
    trailer = content[block_start + length :]
    if trailer != _BLANK_LINE:
        raise ArchiveError(
            f"content-length is {length}, but the record does not end there"
        )
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] == "revisit":
        algorithm, digest = _parse_digest(fields, "warc-payload-digest")
        return Record(fields, payload, digest.hex() if algorithm == "sha1" else None)
    if "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload, hashlib.sha1(payload).hexdigest())


def _parse_digest(fields: Mapping[str, str], name: str) -> tuple[str, bytes]:
    """Parse a hex or Base32 digest field into its algorithm and value.

    Both are empty if the field is missing or the algorithm is unsupported.
    """
    algorithm, _, value = fields.get(name, "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return "", b""
    try:
        if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        raise ArchiveError(f"{name} is malformed") from None


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, digest = _parse_digest(fields, name)
    if algorithm and hashlib.new(algorithm, content).digest() != digest:
        raise ArchiveError(f"{name} does not match")


def _parse_leading_header(content: bytes | bytearray) -> tuple[dict[str, str], int]:
    """Parse the header at the start of `content`, returning its fields and the block offset."""
    header_end = content.find(_BLANK_LINE, 0, MAX_HEADER_BYTES)
    if header_end < 0:
        raise ArchiveError("the header does not end")
    return _parse_header(content[:header_end]), header_end + len(_BLANK_LINE)


def _parse_header(header: bytes) -> dict[str, str]:
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise ArchiveError("the version line is not that of WARC 1.0 or 1.1")
    fields = {}
    for line in lines:
        field_match = _FIELD_PATTERN.fullmatch(line)
        if not field_match:
            raise ArchiveError("a header line is not a field")
        name = field_match[1].lower()
        if name in fields and name not in _REPEATABLE_FIELDS:
            raise ArchiveError(f"{name} is repeated")
        fields[name] = field_match[2].strip(" \t")
    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise ArchiveError(f"{name} is missing or malformed")
    for name in _MANDATORY_FIELDS_BY_TYPE.get(fields["warc-type"], ()):
        if name not in fields:
            raise ArchiveError(f"{name} is missing")
    return fields


def _create_decompressor(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    if _peek_magic(stream) != _DICTIONARY_FRAME_MAGIC:
        return zstandard.ZstdDecompressor()
    _, size = struct.unpack("<II", _read_exactly(stream, 8))
    content = _read_exactly(stream, min(size, MAX_DICTIONARY_BYTES))
    if content.startswith(zstandard.FRAME_HEADER):
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(content)
            .read(MAX_DICTIONARY_BYTES + 1)
        )
    if max(size, len(content)) > MAX_DICTIONARY_BYTES:
        raise ArchiveError(f"it has more than {MAX_DICTIONARY_BYTES} bytes")
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
    return zstandard.ZstdDecompressor(dictionary)


def _read_frame(
    magic: int, stream: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Record | ArchiveError | None:
    """Read the rest of a frame after its magic number. Return None for a skippable frame."""
    try:
        if magic == _DATA_FRAME_MAGIC:
            return parse_record(
                _decompress_frame(
                    b"".join(_iter_data_frame_parts(stream)), decompressor
                )
            )
        if magic not in _SKIPPABLE_FRAME_MAGICS:
            raise ArchiveError("no frame starts here")
        for remaining in range(
            int.from_bytes(_read_exactly(stream, 4), "little"), 0, -_CHUNK_BYTES
        ):
            _read_exactly(stream, min(remaining, _CHUNK_BYTES))
        return None
    except (ArchiveError, zstandard.ZstdError) as error:
        return ArchiveError(str(error))


def _decompress_frame(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> bytes:
    """Decompress a frame, enforcing the record's declared size once past `MAX_HEADER_BYTES`."""
    content, declared_size = bytearray(), None
    for chunk in decompressor.read_to_iter(frame, write_size=_CHUNK_BYTES):
        content += chunk
        if declared_size is None and len(content) > MAX_HEADER_BYTES:
            fields, block_start = _parse_leading_header(content)
            declared_size = (
                block_start + int(fields["content-length"]) + len(_BLANK_LINE)
            )
            if declared_size > MAX_RECORD_BYTES:
                raise ArchiveError(f"the record has more than {MAX_RECORD_BYTES} bytes")
        if declared_size is not None and len(content) > declared_size:
            raise ArchiveError("the frame goes on after the end of its record")
    return bytes(content)


def _seek_record(
    stream: BinaryIO, offset: int, decompressor: zstandard.ZstdDecompressor
) -> None:
    """Seek to the first valid record at or after `offset`, or to EOF if there is none."""
    magic = zstandard.FRAME_HEADER
    stream.seek(offset)
    while len(chunk := stream.read(_CHUNK_BYTES)) >= len(magic):
        if magic in chunk:
            offset += chunk.index(magic)
            stream.seek(offset + len(magic))
            if isinstance(_read_frame(_DATA_FRAME_MAGIC, stream, decompressor), Record):
                stream.seek(offset)
                return
            offset += 1
        else:
            offset += len(chunk) - len(magic) + 1
        stream.seek(offset)


def _is_at_frame(stream: BinaryIO) -> bool:
    return _peek_magic(stream) in (_DATA_FRAME_MAGIC, *_SKIPPABLE_FRAME_MAGICS)


def _peek_magic(stream: BinaryIO) -> int:
    position, magic = stream.tell(), stream.read(4)
    stream.seek(position)
    return int.from_bytes(magic, "little")


def _iter_data_frame_parts(stream: BinaryIO) -> Iterator[bytes]:
    header = zstandard.FRAME_HEADER + _read_exactly(stream, 1)
    header += _read_exactly(stream, zstandard.frame_header_size(header) - len(header))
    yield header
    is_last, n_empty_blocks = False, 0
    while not is_last:
        block_header = _read_exactly(stream, 3)
        bits = int.from_bytes(block_header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 3
        size = bits >> 3
        if block_type == _RESERVED_BLOCK:
            raise ArchiveError("a block has a reserved type")
        n_empty_blocks = 0 if bits else n_empty_blocks + 1
        if n_empty_blocks > _MAX_EMPTY_BLOCKS:
            raise ArchiveError("the frame runs into zeros")
        yield block_header + _read_exactly(
            stream, 1 if block_type == _RUN_BLOCK else size
        )
    if zstandard.get_frame_parameters(header).has_checksum:
        yield _read_exactly(stream, 4)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise ArchiveError("the file ends inside a frame")
    return content
