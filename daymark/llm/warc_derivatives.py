"""Derive metadata and plain-text records from the WARC responses of a web crawl."""

import codecs
import json
import re
import uuid
import zlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.html_text import Page, parse_page
from daymark.llm.tasks import column_type, map_slices
from daymark.llm.warc import Message, digest, digest_matches, format_record

_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Pages declaring these charsets use Windows-1252 quotes and dashes, so decode them as browsers do.
_ENCODING_OVERRIDES = {"ascii": "cp1252", "iso8859-1": "cp1252"}
# Bodies that decompress beyond this limit are reported as errors to avoid exhausting task memory.
_MAX_DECOMPRESSED_BYTES = 256 << 20


class _DerivedRecord(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_payload_digest: str | None = None
    source_digests_match: bool | None = None
    block_digest: str | None = None
    content_length: int | None = None
    problem: str | None = None
    record: bytes | None = None


_DERIVED_SCHEMA = """warc_type string, record_id string, refers_to string, target_uri string,
    source_payload_digest string, source_digests_match boolean, block_digest string,
    content_length long, problem string, record binary"""


def derive_records(
    records: DataFrame, id_column: str, record_column: str = "record"
) -> DataFrame:
    """Derive a `metadata` and a `conversion` record from each WARC response, without a shuffle.

    The metadata record is JSON containing the response's WARC and HTTP headers, its digests, and
    the page's title, meta tags and links. The conversion record contains all visible page text.
    Both reference the response by id, URI and date, and the metadata record links to the conversion
    through WARC-Concurrent-To. Ids and dates are derived from the response, so reruns produce
    byte-identical output.

    Returns `id_column` and, per record: `warc_type`, `record_id`, `refers_to`, `target_uri`,
    `source_payload_digest` (computed if not declared), `source_digests_match` (null if none can be
    verified), `block_digest`, `content_length`, `problem`, and the serialized `record`, ready for
    `write_warc`.

    A response with no extractable text, such as an image or a body over 256 MB decompressed, yields
    only a metadata record, with the reason in `problem`. An empty page yields an empty conversion
    record. A null or malformed record yields one row with only the id and `problem` set. Other
    record types are skipped. Input rows are not deduplicated, ids may be null, and other columns
    are ignored.
    """

    def derive_batch(batch: pa.RecordBatch) -> list:
        results = [_derive(record) for record in batch["record"].to_pylist()]
        source_indices = pa.array(
            [i for i, outputs in enumerate(results) for _ in outputs], pa.int64()
        )
        columns = list(zip(*(derived for outputs in results for derived in outputs)))
        return [
            batch["id"].take(source_indices),
            *(columns or [[]] * len(_DerivedRecord._fields)),
        ]

    df = records.select(
        F.col(id_column).alias("id"),
        F.col(record_column).cast("binary").alias("record"),
    )
    derived = map_slices(
        df, derive_batch, f"id {column_type(df, 'id')}, {_DERIVED_SCHEMA}", "record"
    )
    return derived.withColumnRenamed("id", id_column)


def _derive(record: bytes | None) -> list[_DerivedRecord]:
    source = Message.parse(record or b"")
    if (
        not source
        or not source.first_line.startswith("WARC/")
        or source.content_length is None
    ):
        return [_DerivedRecord(problem="not a WARC record")]
    if source.values.get("warc-type", "").lower() != "response":
        return []
    if not source.values.get("warc-record-id"):
        return [_DerivedRecord(problem="no record id")]
    if len(source.body) < source.content_length:
        return [_DerivedRecord(problem="shorter than its Content-Length")]

    block = source.body[: source.content_length]
    http = Message.parse(block) if block.startswith(b"HTTP/") else None
    payload = _dechunk_body(http) if http else block
    declared_digest = source.values.get("warc-payload-digest")
    payload_matches = digest_matches(declared_digest, payload)
    if payload_matches is False and http:
        # Many crawlers compute the digest before removing chunked transfer encoding.
        payload_matches = digest_matches(declared_digest, http.body)
    digest_checks = {
        payload_matches,
        digest_matches(source.values.get("warc-block-digest"), block),
    } - {None}
    page, problem = _read_page(http, payload)
    base_record = _DerivedRecord(
        refers_to=source.values["warc-record-id"],
        target_uri=source.values.get("warc-target-uri"),
        source_payload_digest=declared_digest or digest(payload),
        source_digests_match=all(digest_checks) if digest_checks else None,
        problem=problem,
    )
    envelope = _build_envelope(
        source, http, page, base_record.source_payload_digest, len(payload)
    )
    if not page:
        return [_build_derived_record(source, base_record, "metadata", envelope)]
    conversion = _build_derived_record(source, base_record, "conversion", page.text)
    return [
        _build_derived_record(
            source, base_record, "metadata", envelope, conversion.record_id
        ),
        conversion,
    ]


def _build_derived_record(
    source: Message,
    base_record: _DerivedRecord,
    warc_type: str,
    content: str,
    concurrent_to: str | None = None,
) -> _DerivedRecord:
    block = content.encode(errors="replace")
    block_digest = digest(block)
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{base_record.refers_to}#{warc_type}').urn}>"
    content_type = (
        "application/json" if warc_type == "metadata" else "text/plain; charset=utf-8"
    )
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source.values.get("warc-date"),
        "WARC-Target-URI": base_record.target_uri,
        "WARC-Refers-To": base_record.refers_to,
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Truncated": source.values.get("warc-truncated"),
        "WARC-Source-Block-Digest": source.values.get("warc-block-digest"),
        "WARC-Source-Payload-Digest": base_record.source_payload_digest,
        "WARC-Block-Digest": block_digest,
        "Content-Type": content_type,
    }
    return base_record._replace(
        warc_type=warc_type,
        record_id=record_id,
        block_digest=block_digest,
        content_length=len(block),
        record=format_record(headers, block),
    )


def _build_envelope(
    source: Message,
    http: Message | None,
    page: Page | None,
    payload_digest: str,
    payload_length: int,
) -> str:
    """Serialize the metadata as JSON. Headers are lists of pairs to preserve order and duplicates."""
    payload_metadata = {
        "Payload-Digest": payload_digest,
        "Payload-Length": payload_length,
    }
    if http:
        payload_metadata["HTTP-Response-Metadata"] = {
            "Status-Line": http.first_line,
            "Headers": http.fields,
        }
    if page:
        head = {"Title": page.title, "Language": page.language, "Metas": page.metas}
        payload_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.fields,
        "Payload-Metadata": payload_metadata,
    }
    return json.dumps({"Envelope": envelope})


def _dechunk_body(http: Message) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if the crawler already did."""
    if "chunked" not in http.values.get("transfer-encoding", "").lower():
        return http.body
    chunks, position = [], 0
    while header := _CHUNK_SIZE.match(http.body, position):
        position = header.end() + int(header[1], 16)
        chunks.append(http.body[header.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else http.body


def _read_page(http: Message | None, payload: bytes) -> tuple[Page | None, str | None]:
    """Parse a response payload, returning `(page, None)` on success or `(None, reason)` on failure."""
    if not http:
        return None, "not an HTTP response"
    content_type = http.values.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES and media_type != "text/plain":
        return None, f"no text in {media_type}"
    encoding = http.values.get("content-encoding", "").lower()
    if encoding not in ("", "identity"):
        payload = (
            _decompress_payload(payload)
            if encoding in ("gzip", "x-gzip", "deflate")
            else None
        )
        if payload is None:
            return None, f"cannot unpack {encoding}"
    if media_type == "text/plain":
        return Page(_decode_payload(payload, content_type.encode())), None
    return (
        parse_page(_decode_payload(payload, content_type.encode(), payload[:1024])),
        None,
    )


def _decompress_payload(payload: bytes) -> bytes | None:
    """Decompress a gzip, zlib or raw DEFLATE payload."""
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(payload, _MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return content
    return None


def _decode_payload(payload: bytes, *charset_sources: bytes) -> str:
    """Decode using the byte-order mark, falling back to the first usable declared charset, then UTF-8."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if payload.startswith(bom):
            return payload.decode(charset, "replace")
    for charset_match in filter(None, map(_CHARSET.search, charset_sources)):
        try:
            charset = codecs.lookup(charset_match[1].decode()).name
            return payload.decode(_ENCODING_OVERRIDES.get(charset, charset), "replace")
        except (LookupError, ValueError):
            continue
    return payload.decode(errors="replace")
