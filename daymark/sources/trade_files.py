"""Validate trade file layouts and parse records from the text chunks that `landing` reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.csv_text import (
    count_lines,
    field_value,
    has_field_count,
    split_fields,
    split_records,
)
from daymark.sources.inputs import TRADE_COLUMNS

OK = "ok"

_WHITE_SPACE = r"(?U)[\s\x1c-\x1f]++"
# Once whitespace is collapsed, any valid header is far shorter than this limit.
_MAX_HEADER_LENGTH = 1_000


def _extract_records() -> Column:
    """Split a chunk into records, prepending a quote if it starts inside a quoted field."""
    return split_records(
        F.concat(F.when(F.col("in_quotes"), '"').otherwise(""), "text")
    )


def _restore_record_text(record: Column, pos: Column) -> Column:
    return F.when(
        F.col("in_quotes") & (pos == 0), F.substr(record, F.lit(2))
    ).otherwise(record)


def _concat_record_parts(part_col: str) -> Column:
    """Return an aggregate expression that concatenates a record's parts in chunk order."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("piece", F.col(part_col).alias("part")))
    )
    return F.array_join(sorted_parts["part"], "")


def _is_trade_header(header: Column) -> Column:
    names = F.transform(
        split_fields(header), lambda field: F.lower(F.trim(field_value(field)))
    )
    return names == F.lit(list(TRADE_COLUMNS))


def _boundary_and_error_record_stats(chunks: DataFrame) -> DataFrame:
    """Compute validation statistics for each chunk's first, last and first malformed record.

    A record that spans chunks is validated by aggregating the statistics of its parts. Its text is
    never reassembled, so an unclosed quote cannot pull the rest of a file into one task.
    """
    records = F.col("records")
    pos = F.col("place")
    record = F.col("record")
    last_pos = F.size(records) - 1
    is_bad = F.transform(
        records, lambda x, i: (i > 0) & ~has_field_count(x, len(TRADE_COLUMNS))
    )
    first_bad_pos = F.greatest(F.array_position(is_bad, True).cast("int") - 1, F.lit(0))
    is_continuation = F.col("continues") & (pos == 0)
    part_field_count = F.size(split_fields(record))
    record_number = F.col("records_before") + pos
    cumulative_lines = count_lines(F.array_join(F.slice(records, 1, pos + 1), ""))
    may_be_bad = is_continuation | (F.col("fields") != len(TRADE_COLUMNS))
    collapsed = F.regexp_replace(_restore_record_text(record, pos), _WHITE_SPACE, " ")
    return (
        chunks.where(F.col("text") != "")
        .withColumns(
            {"records": _extract_records(), "is_text": F.is_valid_utf8("text")}
        )
        .withColumn(
            "place",
            F.explode_outer(
                F.array_distinct(F.array(F.lit(0), first_bad_pos, last_pos))
            ),
        )
        .withColumn("record", records[pos])
        .withColumn(
            "fields",
            F.greatest(part_field_count - is_continuation.cast("int"), F.lit(0)),
        )
        .select(
            "file_name",
            "piece",
            "is_text",
            "fields",
            record_number.alias("number"),
            F.when(may_be_bad, F.col("lines_before") + cumulative_lines).alias(
                "line_number"
            ),
            F.when(
                record_number == 0, F.left(collapsed, F.lit(_MAX_HEADER_LENGTH))
            ).alias("header"),
        )
        .groupBy("file_name", "number")
        .agg(
            F.bool_and("is_text").alias("is_text"),
            F.max("line_number").alias("line_number"),
            F.sum("fields").cast("int").alias("field_count"),
            _concat_record_parts("header").alias("header"),
        )
    )


def validate_file_layouts(listing: DataFrame, chunks: DataFrame) -> DataFrame:
    """Classify each listed file as ok, empty, bad_encoding, bad_header or bad_row.

    Fields are loaded by position, so a reordered header or an extra comma would silently put values
    in the wrong columns. For bad_row, `line_number` is the last line of the first malformed record
    and `field_count` is its number of fields. `data_records` counts the records after the header.
    """
    is_header = F.col("number") == 0
    is_bad_row = ~is_header & (F.col("field_count") != len(TRADE_COLUMNS))
    file_stats = (
        _boundary_and_error_record_stats(chunks)
        .groupBy("file_name")
        .agg(
            F.bool_and("is_text").alias("is_text"),
            F.bool_and(F.when(is_header, _is_trade_header(F.col("header")))).alias(
                "has_header"
            ),
            F.min(F.when(is_bad_row, F.struct("line_number", "field_count"))).alias(
                "bad_row"
            ),
            F.max("number").alias("data_records"),
        )
    )
    layout_status = (
        F.when(F.col("is_text").isNull(), "empty")
        .when(~F.col("is_text"), "bad_encoding")
        .when(~F.col("has_header"), "bad_header")
        .when(F.col("bad_row").isNotNull(), "bad_row")
        .otherwise(OK)
    )
    return (
        listing.join(file_stats, "file_name", "left")
        .withColumn("verdict", layout_status)
        .withColumn("bad_row", F.when(F.col("verdict") == "bad_row", F.col("bad_row")))
        .select("file_name", "verdict", "bad_row.*", "data_records")
    )


def parse_trade_records(chunks: DataFrame) -> DataFrame:
    """Parse data records of validated files into string columns, with source file and row number.

    Only records that span chunks are shuffled for reassembly.
    """
    pos, record = F.col("place"), F.col("record")
    record_key = [
        "file_name",
        "modified_at",
        (F.col("records_before") + pos).alias("row_number"),
    ]
    is_partial = F.col("continues") & (pos == 0) | F.col("is_cut") & (
        pos == F.col("last")
    )

    def explode_records(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("records", _extract_records())
            .withColumn("last", F.size("records") - 1)
            .select("*", F.posexplode_outer("records").alias("place", "record"))
        )

    reassembled = (
        explode_records(chunks.where(F.col("continues") | F.col("is_cut")))
        .where(is_partial)
        .withColumn("record", _restore_record_text(record, pos))
        .groupBy(*record_key)
        .agg(_concat_record_parts("record").alias("record"))
    )
    values = F.transform(split_fields(record), field_value)
    return (
        explode_records(chunks)
        .where(~is_partial)
        .select(*record_key, record)
        .unionByName(reassembled)
        .where(F.col("row_number") > 0)
        .withColumn("values", values)
        .select(
            *(
                F.col("values")[pos].alias(name)
                for pos, name in enumerate(TRADE_COLUMNS)
            ),
            F.col("file_name").alias("_source_file"),
            F.col("row_number").alias("_source_row_number"),
            F.col("modified_at").alias("_source_file_modified_at"),
        )
    )
