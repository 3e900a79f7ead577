"""Read and write WARC files (ISO 28500).

Each row holds one binary ``record``, including its trailing blank lines.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.arrays import arrow_type, batch_by_size, rows

Headers = list[tuple[str, str]]

_FILE_RECORD_SCHEMA = "file string, record_no bigint, record binary"
_BATCH_BYTES = 8 << 20
_BLANK_LINE = "\r\n\r\n"
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH = re.compile(
    rb"^content-length:\s*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``file``, ``record_no`` and ``record`` columns.

    Each task loads a whole file as stored and decompresses it one record at a time; use
    `stream_warc` for large files. If a file is corrupt, its remainder is emitted as a single
    empty record so that the corruption is visible in the output.
    """
    row_type = arrow_type(_FILE_RECORD_SCHEMA)

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (
            (file.as_py(), _open_decompressed(content.as_buffer()))
            for batch in batches
            for file, content in zip(*batch.columns)
        )
        return _read_record_batches(streams, row_type)

    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select("path", "content").mapInArrow(
        parse_records, _FILE_RECORD_SCHEMA
    )


def stream_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read ``*.gz`` WARC files of any size under `path`, producing the same rows as `read_warc`.

    Spark decompresses each file in one task and splits it into chunks at blank lines. Records are
    reassembled using their Content-Length, so memory usage scales with the largest record rather
    than the file. Corrupt gzip data fails the job, whereas `read_warc` recovers earlier records.
    """
    row_type = arrow_type(_FILE_RECORD_SCHEMA)

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (
            (file, io.BufferedReader(_JoinedStream(map(itemgetter(1), chunks))))
            for file, chunks in groupby(rows(batches), itemgetter(0))
        )
        return _read_record_batches(streams, row_type)

    text_df = spark.read.text(path, lineSep=_BLANK_LINE, pathGlobFilter="*.gz")
    chunks_df = text_df.select("_metadata.file_path", F.col("value").cast("binary"))
    return chunks_df.mapInArrow(parse_records, _FILE_RECORD_SCHEMA)


def write_warc(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write each non-empty ``record`` to a new folder, producing one WARC file per task."""
    without_terminator = F.substring("record", 1, F.length("record") - len(_BLANK_LINE))
    nonempty_df = records.filter(F.length("record") > 0)
    nonempty_df.select(without_terminator.cast("string")).write.text(
        folder, compression, _BLANK_LINE
    )


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, headers and body."""
    head, *body = _END_OF_HEADERS.split(message, maxsplit=1)
    start_line, *lines = _HEADER_CONTINUATION.sub(
        " ", head.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    return start_line.strip(), headers, b"".join(body)


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map lowercased header names to values, keeping the first value of a repeated header."""
    return {name.lower(): value for name, value in reversed(headers)}


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, adding Content-Length and omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers if value is not None
    )
    head = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def compute_digest(data: bytes) -> str:
    """Compute the conventional WARC digest: base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(digest: str | None, data: bytes) -> bool | None:
    """Check `data` against a hex or base32 digest of the form ``algorithm:value``.

    Returns None if the digest is missing or its algorithm is unsupported.
    """
    algorithm, _, expected = (
        (digest or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or (
        expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
    )


class _JoinedStream(io.RawIOBase):
    """A readable stream that joins byte chunks with a blank line as the separator."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        n_read = self._current.readinto(buffer)
        if not n_read and (chunk := next(self._pieces, None)) is not None:
            self._current = io.BytesIO(_BLANK_LINE.encode() + chunk)
            n_read = self._current.readinto(buffer)
        return n_read


def _open_decompressed(content: pa.Buffer) -> BinaryIO:
    stream = io.BufferedReader(pa.BufferReader(content))
    return (
        gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
    )


def _read_record_batches(
    files: Iterable[tuple[str, BinaryIO]], row_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    record_rows = (
        (file, record_no, record)
        for file, stream in files
        for record_no, record in enumerate(_iter_records(stream))
    )
    for batch in batch_by_size(record_rows, lambda row: len(row[2]), _BATCH_BYTES):
        yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    try:
        for line in stream:
            if line.strip():
                yield _read_record(line, stream)
    except (EOFError, OSError, ValueError, zlib.error):
        yield b""


def _read_record(first_line: bytes, stream: BinaryIO) -> bytes:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("not the start of a record")
    parts = [first_line]
    while parts[-1].strip():
        parts.append(stream.readline())
    length_match = _CONTENT_LENGTH.search(b"".join(parts))
    if not length_match:
        raise ValueError("a record without a length")
    remaining_bytes = int(length_match[1])
    while remaining_bytes and (part := stream.read(min(remaining_bytes, _BATCH_BYTES))):
        parts.append(part)
        remaining_bytes -= len(part)
    if remaining_bytes:
        raise EOFError("a record is cut off")
    return b"".join([*parts, b"\r\n\r\n"])
