"""Tests for WARC processing. Pages and records are synthetic; some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pytest

from daymark.llm.html_text import parse_page
from daymark.llm.warc import read_warc, write_warc
from daymark.llm.warc_derivatives import derive_records
from daymark.operators.frames import create_small_dataframe
from tests.datasets import values
from tests.llm.samples import LONG_TEXT, get_physical_plan, with_clashing_columns

PAGE = """<!DOCTYPE html><html lang="fr"><head><meta charset=utf-8><title>A &amp; B</title>
<style>p {margin: 0}</style><script>var end = "</p>";</script></head><body><!-- <p>unseen -->
<h1>Caf&eacute;</h1><p>One <b>bold</b>
 word, 1 < 2.<br>See <a title="a > b" href='/next?x=1&copy=2'>this</a>.
<table><tr><td>left<td>right</table><IMG SRC=pic.png></body></html>"""
TEXT = "Café\nOne bold word, 1 < 2.\nSee this.\nleft right"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(
    body: bytes, *http_headers: str, **fields: str | None
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:uuid:00000000-0000-4000-8000-000000000001>",
        "WARC-Date": "2025-01-02T03:04:05Z",
        "WARC-Target-URI": "http://site.test/",
        "WARC-Payload-Digest": sha1(body),
        "WARC-Block-Digest": "sha256:" + hashlib.sha256(block).hexdigest(),
        "Content-Length": str(len(block)),
    } | {name.replace("_", "-"): value for name, value in fields.items()}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def run_derive_records(spark, rows):
    records_df = create_small_dataframe(spark, rows, "number int, record binary")
    return derive_records(with_clashing_columns(records_df), "number")


def split(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return fields, rest[:-4]


def test_response_yields_linked_metadata_and_conversion_records(spark):
    headers = ["Content-Type: text/html", "X-Tag: one", "X-Tag: two,\r\n\tfolded"]
    source = make_response_record(PAGE.encode(), *headers)
    derived_df = run_derive_records(spark, [(1, source)])
    metadata, conversion = derived_df.collect()
    source_fields = split(source)[0]
    for row in (metadata, conversion):
        fields, block = split(row.record)
        assert (
            fields["WARC-Type"] == row.warc_type
            and fields["WARC-Record-ID"] == row.record_id
        )
        assert (
            fields["WARC-Refers-To"] == row.refers_to == source_fields["WARC-Record-ID"]
        )
        assert fields["WARC-Target-URI"] == row.target_uri == "http://site.test/"
        assert fields["WARC-Date"] == source_fields["WARC-Date"]
        assert fields["WARC-Block-Digest"] == row.block_digest == sha1(block)
        assert fields["WARC-Source-Payload-Digest"] == sha1(PAGE.encode())
        assert fields["WARC-Source-Block-Digest"] == source_fields["WARC-Block-Digest"]
        assert row.source_digests_match and row.problem is None

    assert split(conversion.record)[1].decode() == TEXT
    fields, block = split(metadata.record)
    assert fields["WARC-Concurrent-To"] == conversion.record_id != metadata.record_id
    envelope = json.loads(block)["Envelope"]
    assert dict(envelope["WARC-Header-Metadata"]) == source_fields
    assert envelope["Payload-Metadata"]["HTTP-Response-Metadata"]["Headers"][1:] == [
        ["X-Tag", "one"],
        ["X-Tag", "two, folded"],
    ]
    assert envelope["Payload-Metadata"]["HTML-Metadata"] == {
        "Head": {"Title": "A & B", "Language": "fr", "Metas": [{"charset": "utf-8"}]},
        "Links": [
            {"path": "A@/href", "url": "/next?x=1&copy=2"},
            {"path": "IMG@/src", "url": "pic.png"},
        ],
    }
    assert "Exchange" not in get_physical_plan(derived_df)


def test_bodies_are_dechunked_decompressed_and_decoded(spark):
    body = "<p>Café".encode()
    chunked = b"4;x\r\n" + body[:4] + b"\r\n4\r\n" + body[4:] + b"\r\n0\r\n\r\n"
    sources = [
        make_response_record(chunked, "Transfer-Encoding: chunked"),
        make_response_record(
            chunked, "Transfer-Encoding: chunked", WARC_Payload_Digest=sha1(body)
        ),
        make_response_record(body, "Transfer-Encoding: chunked"),
        make_response_record(gzip.compress(body), "Content-Encoding: gzip"),
        make_response_record(
            zlib.compress(body, wbits=-15), "content-encoding: deflate"
        ),
        make_response_record(
            "Café".encode("latin-1"), 'Content-Type: text/plain; charset="ISO-8859-1"'
        ),
        make_response_record("<meta charset=windows-1252>Café".encode("cp1252")),
        make_response_record(
            "Café".encode("utf-16"), "Content-Type: text/html; charset=utf-8"
        ),
        make_response_record(body, "Content-Type: text/html; charset=unheard-of"),
    ]
    rows = (
        run_derive_records(spark, enumerate(sources))
        .where("warc_type = 'conversion'")
        .collect()
    )
    assert [split(row.record)[1].decode() for row in rows] == ["Café"] * len(sources)
    assert all(row.source_digests_match for row in rows)


def test_page_declared_as_latin_1_is_decoded_as_cp1252(spark):
    source = make_response_record(
        "“5 €”".encode("cp1252"), "Content-Type: text/html; charset=ISO-8859-1"
    )
    (row,) = (
        run_derive_records(spark, [(1, source)])
        .where("warc_type = 'conversion'")
        .collect()
    )
    assert split(row.record)[1].decode() == "“5 €”"


def test_handles_malformed_and_edge_case_records(spark):
    valid_rows = [("conversion", True, None), ("metadata", True, None)]
    cases = [
        (None, [(None, None, "not a WARC record")]),
        (b"\xff garbage\r\n\r\n", [(None, None, "not a WARC record")]),
        (
            make_response_record(b"cut short")[:-9],
            [(None, None, "shorter than its Content-Length")],
        ),
        (
            make_response_record(b"x", WARC_Record_ID=None),
            [(None, None, "no record id")],
        ),
        (make_response_record(b"x", WARC_Type="request"), []),
        (
            make_response_record(b"x", "Content-Type: image/png"),
            [("metadata", True, "no text in image/png")],
        ),
        (
            make_response_record(b"x", "Content-Encoding: gzip"),
            [("metadata", True, "cannot unpack gzip")],
        ),
        (make_response_record(b"", WARC_Target_URI=None), valid_rows),
        (
            make_response_record(b"x", WARC_Payload_Digest=sha1(b"y")),
            [(k, False, None) for k, _, _ in valid_rows],
        ),
    ]
    derived_df = run_derive_records(
        spark, [(i, record) for i, (record, _) in enumerate(cases)]
    )
    assert values(
        derived_df, "number", "warc_type", "source_digests_match", "problem"
    ) == [(i, *row) for i, (_, expected) in enumerate(cases) for row in expected]
    assert run_derive_records(spark, []).collect() == []
    assert run_derive_records(spark, [(1, cases[4][0])]).collect() == []


def test_output_is_deterministic_and_long_pages_are_not_truncated(spark):
    rows = run_derive_records(
        spark, [(None, make_response_record(f"<p>{LONG_TEXT}".encode()))] * 2
    ).collect()
    assert rows[:2] == rows[2:]
    assert split(rows[1].record)[1].decode().split() == LONG_TEXT.split()


@pytest.mark.parametrize(
    "unit", ["<!--", "<script>", "<a ", '<a b="', "<", '<a b=\'" c="', "&#1"]
)
def test_malformed_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    parse_page(unit * 100_000 + "1" * 10_000)
    assert time.process_time() - start_time < 2


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_files(spark, tmp_path, compression):
    records = [
        make_response_record(bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"),
        make_response_record(b""),
        None,
    ]
    df = create_small_dataframe(
        spark, [(record,) for record in records], "record binary"
    )
    write_warc(df, str(tmp_path / "out"), compression=compression)
    actual = read_warc(spark, str(tmp_path / "out")).collect()
    assert sorted(row.record for row in actual) == sorted(records[:2])


def test_each_written_record_starts_its_own_gzip_member(spark, tmp_path):
    records = [
        make_response_record(b"first"),
        make_response_record(b"second"),
        make_response_record(b"x" * (1 << 24)),
    ]
    df = create_small_dataframe(
        spark, [(record,) for record in records], "record binary"
    )
    write_warc(df.coalesce(1), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [*members[:2], b"".join(members[2:])] == records


def test_empty_dataframe_round_trips(spark, tmp_path):
    write_warc(
        create_small_dataframe(spark, [], "record binary"), str(tmp_path / "out")
    )
    assert read_warc(spark, str(tmp_path / "out")).collect() == []


def test_corrupt_file_sections_are_read_as_null_records(spark, tmp_path):
    first = make_response_record(b"first")
    second = make_response_record(b"second")
    (tmp_path / "a.warc").write_bytes(
        first + b"two lines\nof noise\n" + second + first[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:-30]
    )
    rows = values(read_warc(spark, str(tmp_path)))
    assert [record for _, _, record in rows] == [first, None, second, None, first, None]
