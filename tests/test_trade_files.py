"""Tests for reading landing files. The files are synthetic, and many are deliberately malformed."""

import os
import random
from datetime import datetime

import pytest

from daymark.sources.inputs import TRADE_COLUMNS
from daymark.sources.landing import LandingFolder
from daymark.sources.trade_files import validate_file_layouts, parse_trade_records
from tests.csv_oracle import expected_records, expected_layout_result
from tests.datasets import HEADER, trade, trade_file, values

BOM = "\N{BYTE ORDER MARK}"
ROW = trade_file(trade("T1")).splitlines()[1]

SPECIAL_FILES = {
    "": ("empty", None, None),
    HEADER: ("ok", None, None),
    HEADER.upper().replace(",", " ,\t") + f"\r\n{ROW}": ("ok", None, None),
    f'"trade_id"{HEADER[8:]}\r{ROW}\r': ("ok", None, None),
    trade_file(trade("T1", trader='"Ørn, B."')): ("ok", None, None),
    f'{HEADER}\n{"," * 11}"never closed\n\nstill': ("ok", None, None),
    f'"trade_id\n\n"{HEADER[8:]}\n{ROW}\n': ("ok", None, None),
    f"{HEADER}\r{ROW}\r\n{ROW}\r\na\r\n": ("bad_row", 4, 1),
    f"{BOM}{HEADER}\n{ROW}\n": ("bad_header", None, None),
    f"{BOM}{HEADER}": ("bad_header", None, None),
    HEADER.replace("quantity,price", "price,quantity"): ("bad_header", None, None),
    HEADER.replace("book,", ","): ("bad_header", None, None),
    f"\n{HEADER}\n": ("bad_header", None, None),
    f"{ROW}\n": ("bad_header", None, None),
    trade_file(trade("T1"), trade("T2", trader="Ørn, B.")): ("bad_row", 3, 13),
    trade_file(trade("T1", trader=' "Ørn, B."')): ("bad_row", 2, 13),
    f"{HEADER}\n{ROW}\n\n": ("bad_row", 3, 0),
    f'{HEADER}\n"two\r\nlines",b\nc': ("bad_row", 3, 2),
}


def random_file(rng: random.Random) -> str:
    fields = [
        "",
        " ",
        "a",
        " é ",
        '""',
        '" b "',
        '"c,d"',
        '"e""f"',
        'g"h',
        '"\n"',
        '"i\r\n,\r"j',
    ]
    fields += ['",\n"""', '"\n\n,""\n"']
    text = HEADER
    for _ in range(rng.randint(0, 12)):
        text += rng.choice(["\n", "\n", "\r\n", "\r"]) + ",".join(
            rng.choices(fields, k=12)
        )
    text += rng.choice(["", "\n", "\r\n"])
    if rng.random() < 0.5:
        offset = rng.randint(len(HEADER), len(text))
        text = text[:offset] + rng.choice('",\n\r') + text[offset:]
    return text


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    rng = random.Random(11)
    folder = tmp_path_factory.mktemp("landing")
    contents = [*SPECIAL_FILES, *(random_file(rng) for _ in range(150))]
    text_by_file = {f"trades_{i}.csv": text for i, text in enumerate(contents)}
    for name, text in text_by_file.items():
        (folder / name).write_bytes(text.encode())
    return folder, text_by_file


def test_special_file_expectations_match_csv_module():
    assert {
        text: expected_layout_result(text) for text in SPECIAL_FILES
    } == SPECIAL_FILES


@pytest.mark.parametrize(
    "whole_file_bytes, piece_lines, longest_line",
    [(2**20, 1, 999), (50, 1, 999), (50, 3, 999), (50, 1, 120), (50, 5, 20)],
)
def test_whole_file_and_chunked_reads_give_same_results(
    spark, set_conf, landed, whole_file_bytes, piece_lines, longest_line
):
    set_conf("spark.sql.files.maxPartitionBytes", "400")
    set_conf("spark.sql.files.openCostInBytes", "1")
    folder, text_by_file = landed
    landing = LandingFolder(spark, folder, whole_file_bytes, piece_lines, longest_line)
    chunks_df = landing.pieces()

    results = validate_file_layouts(landing.listing(), chunks_df).collect()
    assert {row[0]: row[1:4] for row in results} == {
        name: expected_layout_result(text) for name, text in text_by_file.items()
    }

    loaded = {row.file_name: [] for row in results if row.verdict == "ok"}
    records_df = parse_trade_records(chunks_df.where(chunks_df.file_name.isin(*loaded)))
    for row in records_df.orderBy("_source_row_number").collect():
        loaded[row._source_file].append(
            (*row[: len(TRADE_COLUMNS)], row._source_row_number)
        )
    assert loaded == {name: expected_records(text_by_file[name]) for name in loaded}
    assert all(
        len(loaded[row[0]]) == row.data_records for row in results if row[0] in loaded
    )


def test_lists_only_trade_files_and_preserves_names_and_modification_times(
    spark, tmp_path
):
    special_name = "trades_a b+c%20[ü].csv"
    for name in (special_name, "TRADES_1.CSV", "trades_1.csv.tmp", "notes.txt"):
        (tmp_path / name).write_text(trade_file(trade("T1")))
    os.utime(tmp_path / special_name, (86_400, 86_400))
    landing = LandingFolder(spark, tmp_path)
    (tmp_path / "trades_late.csv").write_text(trade_file(trade("T2")))

    assert landing.names == [special_name]
    provenance = values(
        parse_trade_records(landing.pieces()),
        "_source_file",
        "_source_file_modified_at",
    )
    assert provenance == [(special_name, datetime(1970, 1, 2))]
    filtered = LandingFolder(spark, tmp_path, whole_file_bytes=10).only([special_name])
    assert values(parse_trade_records(filtered.pieces()), "_source_file") == [
        (special_name,)
    ]
    assert parse_trade_records(landing.only([]).pieces()).collect() == []


@pytest.mark.parametrize(
    "text",
    [
        pytest.param(f"{HEADER}\r" + f"{ROW}\r" * 1000, id="carriage returns"),
        pytest.param(
            f"{HEADER}\n" + f"{ROW}\r" * 500 + f"{ROW}\n" * 500, id="both line ends"
        ),
        pytest.param(f'{HEADER}\na,"b' + f"{ROW}\n" * 1000, id="unclosed quote"),
        pytest.param(
            f'"{HEADER}\n' + f"{ROW}\n" * 1000, id="unclosed quote in the header"
        ),
    ],
)
def test_chunks_have_bounded_size_and_preserve_full_text(spark, tmp_path, text):
    (tmp_path / "trades_1.csv").write_bytes(text.encode())
    landing = LandingFolder(
        spark, tmp_path, whole_file_bytes=999, piece_lines=20, longest_line=999
    )
    chunks = [chunk for _, chunk in values(landing.pieces(), "piece", "text")]
    assert "".join(chunks) == text and max(map(len, chunks)) < 2000
    results_df = validate_file_layouts(landing.listing(), landing.pieces())
    assert results_df.first()[1:4] == expected_layout_result(text)


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    long_value = 'say "hi",\n' * 50_000
    quoted = '"' + long_value.replace('"', '""') + '"'
    (tmp_path / "trades_1.csv").write_text(trade_file(trade("T1", trader=quoted)))
    assert values(
        parse_trade_records(LandingFolder(spark, tmp_path).pieces()), "trader"
    ) == [(long_value,)]


def test_non_utf8_file_is_rejected(spark, tmp_path):
    (tmp_path / "trades_1.csv").write_text(
        trade_file(trade("T1", trader="Ørn")), "latin-1"
    )
    landing = LandingFolder(spark, tmp_path)
    results_df = validate_file_layouts(landing.listing(), landing.pieces())
    assert values(results_df, "verdict") == [("bad_encoding",)]
