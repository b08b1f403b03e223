"""Convert between WARC files (ISO 28500) and chunk rows without buffering whole records."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "intact": pa.bool_(),
    }
)

_RECORD_END = b"\r\n\r\n"
# Header sections longer than this are treated as corrupt.
_MAX_HEADER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def gzip_records(chunks: Iterable[Mapping], level: int) -> Iterator[tuple[bytes, bool]]:
    """Compress each record as one gzip member, yielding `(compressed, is_last)` per chunk.

    A record's chunks must be contiguous and in order, and the first must include its `head`.
    """
    expected_chunk_no = 0
    for chunk in chunks:
        if chunk["chunk_no"] != expected_chunk_no:
            raise ValueError(
                f"the chunks of record {chunk['record_id']} are out of order"
            )
        if expected_chunk_no == 0:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        compressed = compressor.compress((chunk["head"] or b"") + chunk["data"])
        if chunk["is_last"]:
            compressed += compressor.compress(_RECORD_END) + compressor.flush()
        expected_chunk_no = 0 if chunk["is_last"] else expected_chunk_no + 1
        yield compressed, chunk["is_last"]
    if expected_chunk_no:
        raise ValueError("the last record lacks its last chunk")


def parse_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield `CHUNK_SCHEMA` rows for the payload of each record in an uncompressed stream."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, not {line[:40]!r}")
        headers = _parse_header_fields(_read_header_lines(stream, _MAX_HEADER_BYTES))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"record {headers.get('warc-record-id')} has no length")
        payload_bytes = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            payload_bytes -= sum(
                map(
                    len,
                    _read_header_lines(stream, min(payload_bytes, _MAX_HEADER_BYTES)),
                )
            )
        yield from _read_payload_chunks(stream, headers, payload_bytes, chunk_bytes)


def _read_header_lines(stream: BinaryIO, limit: int) -> Iterator[bytes]:
    """Yield lines up to and including the first blank line, reading at most `limit` bytes."""
    while line := stream.readline(limit):
        limit -= len(line)
        yield line
        if line in (b"\r\n", b"\n"):
            return


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding indented continuation lines."""
    fields, name = {}, ""
    for line in b"".join(lines).decode(errors="replace").split("\n"):
        if line[:1] in (" ", "\t") and name:
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _read_payload_chunks(
    stream: BinaryIO, headers: dict[str, str], payload_bytes: int, chunk_bytes: int
) -> Iterator[dict]:
    record_id = headers.get("warc-record-id")
    hasher = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"record {record_id} is cut short")
        hasher.update(data)
        is_last = end == payload_bytes
        yield {
            "record_id": record_id,
            "chunk_no": chunk_no,
            "is_last": is_last,
            "data": data,
            "bytes_so_far": end,
            "sha1_so_far": hasher.hexdigest(),
            "headers": headers if is_last else None,
            "intact": _digest_matches(headers, hasher.digest()) if is_last else None,
        }


def _digest_matches(headers: Mapping[str, str], digest: bytes) -> bool | None:
    """Check `digest` against the declared SHA-1. Return None for revisits or if there is none."""
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm != "SHA1" or headers.get("warc-type") == "revisit":
        return None
    return declared_digest in (b32encode(digest).decode(), digest.hex().upper())
