"""Test oracle that computes the expected trade file loader output with Python's csv module."""

import csv
import io

from daymark.sources.inputs import TRADE_COLUMNS


def expected_layout_result(text: str) -> tuple[str, int | None, int | None]:
    reader = csv.reader(io.StringIO(text, newline=""))
    records = [(fields, reader.line_num) for fields in reader]
    if not records:
        return "empty", None, None
    if tuple(name.strip().lower() for name in records[0][0]) != TRADE_COLUMNS:
        return "bad_header", None, None
    bad_rows = (
        ("bad_row", line, len(fields)) for fields, line in records if len(fields) != 12
    )
    return next(bad_rows, ("ok", None, None))


def expected_records(text: str) -> list[tuple]:
    """Return the data records of a well-formed file, each with its row number appended."""
    records, offset = [], 0
    buffer = io.StringIO(text, newline="")
    for fields in csv.reader(iter(buffer.readline, "")):
        cleaned = []
        for field in fields:
            is_quoted = text.startswith('"', offset)
            cleaned.append((field if is_quoted else field.strip(" ")) or None)
            for _ in range(field.count(",") + 1):
                offset = text.find(",", offset) + 1
        records.append((*cleaned, len(records)))
        offset = buffer.tell()
    return records[1:]
