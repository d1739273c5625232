"""Read and write WARC (ISO 28500) files, representing records as a binary column."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm.tasks import SLICE_BYTES, map_slices
from daymark.session import ship_library
from daymark.sources.storage import Folder

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
# A gzip member ends with the high byte of its uncompressed size, which is zero up to this limit.
_MEMBER_BYTES, _MEMBER_END = (1 << 24) - 1, b"\0"


@dataclass(frozen=True)
class Message:
    """A parsed WARC record or HTTP message: start line, header fields and body."""

    first_line: str
    # Headers in their original order and case, including duplicates.
    fields: list[tuple[str, str]]
    # First value of each header, keyed by lowercase name.
    values: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Message | None":
        """Parse a message, or return None if the headers are not terminated by a blank line."""
        separator = _BLANK_LINE.search(content)
        if not separator:
            return None
        header_text = (
            content[: separator.start()]
            .replace(b"\r", b"")
            .decode(errors="backslashreplace")
        )
        first_line, *lines = _HEADER_FOLD.sub(" ", header_text).split("\n")
        split_lines = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in split_lines if colon
        ]
        values = {name.lower(): value for name, value in reversed(fields)}
        return cls(first_line, fields, values, content[separator.end() :])

    @property
    def content_length(self) -> int | None:
        length = self.values.get("content-length", "")
        return int(length) if length.isdecimal() and len(length) < 19 else None


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(declared: str | None, content: bytes) -> bool | None:
    """Return whether a Base32 or hex digest matches `content`, or None if it cannot be verified."""
    algorithm, _, expected = (
        (declared or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and adding Content-Length."""
    lines = "".join(
        [f"{name}: {value}\r\n" for name, value in headers.items() if value]
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into `file`, `number` (zero-based) and `record` columns.

    Each task loads a whole file, which Spark limits to 2 GB, and decompresses it record by record.
    A corrupt section produces one row with a null record, and reading resumes at the next record
    if one can be found.
    """
    arrow_schema = pa.schema(
        {"file": pa.string(), "number": pa.int64(), "record": pa.binary()}
    )

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for index, record in enumerate(_split_records(content.as_buffer())):
                    rows.append({"file": file, "number": index, "record": record})
                    buffered_bytes += len(record or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    ship_library(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(extract_records, "file string, number long, record binary")


def write_warc(
    records: DataFrame,
    path: str,
    record_column: str = "record",
    compression: str = "gzip",
) -> None:
    """Write serialized records to a new directory, one WARC file per partition. Nulls are skipped.

    `compression` is "gzip" or "none". Each record is compressed separately, as the standard
    recommends, so readers can seek to any record's offset.
    """
    if compression not in ("gzip", "none"):
        raise ValueError('compression must be "gzip" or "none"')
    df = records.select(F.col(record_column).cast("binary").alias("record")).dropna()
    terminator, suffix = RECORD_END, ".warc"
    if compression == "gzip":
        df = map_slices(df, _compress_records, "record binary", "record")
        terminator, suffix = _MEMBER_END, ".warc.gz"
    # Spark's text writer passes bytes through and restores the terminator as the line separator.
    unterminated = F.substring("record", 1, F.length("record") - len(terminator)).cast(
        "string"
    )
    df.select(unterminated).write.text(
        path, compression="none", lineSep=terminator.decode()
    )
    folder = Folder(records.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, name.removesuffix(".txt") + suffix)


def _compress_records(batch: pa.RecordBatch) -> list:
    def iter_gzip_members(record: bytes) -> Iterator[bytes]:
        for start in range(0, len(record) or 1, _MEMBER_BYTES):
            yield gzip.compress(
                record[start : start + _MEMBER_BYTES], compresslevel=6, mtime=0
            )

    return [
        [b"".join(iter_gzip_members(record)) for record in batch["record"].to_pylist()]
    ]


def _split_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    in_corrupt_section = False
    try:
        for line in filter(bytes.strip, stream):
            record = _read_record(line, stream) if line.startswith(b"WARC/") else None
            if record or not in_corrupt_section:
                yield record
            in_corrupt_section = record is None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_record(first_line: bytes, stream: io.BufferedIOBase) -> bytes | None:
    chunks = [first_line]
    while chunks[-1].strip(b"\r\n"):
        chunks.append(stream.readline())
    header = Message.parse(b"".join(chunks))
    remaining_bytes = header and header.content_length
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, SLICE_BYTES))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    return b"".join([*chunks, RECORD_END]) if remaining_bytes == 0 else None
