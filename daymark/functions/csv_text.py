"""Split CSV text into records and fields.

Spark's CSV reader skips blank lines, strips byte-order marks, normalizes quoted line endings and
doesn't report line numbers. Layout validation and the raw table both need these details, so the
text is parsed with regular expressions instead. None of the patterns backtrack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_END = r"(?:\r\n|\r|\n)"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# A field can contain commas and line endings only if its first character is a quote.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+[^,\r\n]*+'
_RECORD = rf"(?!\z){_FIELD}(?:,{_FIELD})*+{_LINE_END}?"


def split_records(text: Column) -> Column:
    """Split text into records, preserving line endings. A blank line counts as a record."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def count_records(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_RECORD))


def count_lines(text: Column) -> Column:
    return F.regexp_count(text, F.lit(rf"(?!\z)[^\r\n]*+{_LINE_END}?"))


def count_line_ends(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_LINE_END))


def ends_inside_quotes(text: Column) -> Column:
    return text.rlike(rf'\A(?:{_FIELD}[,\r\n])*+"{_QUOTED_CONTENT}\z')


def has_field_count(record: Column, count: int) -> Column:
    """Check whether a record has exactly `count` fields. `count` must be at least 2."""
    return record.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{count - 1}}}+{_LINE_END}?\z")


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes. A blank line yields an empty array."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.isin("\r\n", "\r", "\n"), F.array()).otherwise(fields)


def field_value(field: Column) -> Column:
    """Unquote a quoted field or trim an unquoted one. Return null if the result is empty."""
    quoted_pattern = rf'\A"({_QUOTED_CONTENT})"?'
    unquoted = F.concat(
        F.replace(F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')),
        F.regexp_replace(field, quoted_pattern, ""),
    )
    value = F.when(field.startswith('"'), unquoted).otherwise(F.trim(field))
    return F.when(value != "", value)
