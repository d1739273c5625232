"""Read trade files from the landing directory as text splits of bounded size.

A small file is a single split. A large file is read by multiple tasks, which is not trivial for
CSV: a task that starts mid-file cannot know whether it is inside a quoted field. Each split has:
- `file_name`, `modified_at`, `text` and `piece`, its 1-based index in the file;
- `records_before` and `lines_before`: the number of records and lines that end before it;
- `continues` if it starts mid-record, and `in_quotes` if it starts inside a quoted field;
- `is_cut` if its last record continues in the next split.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Collection, Iterable
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.functions.csv_text import (
    count_line_ends,
    count_records,
    ends_inside_quotes,
)
from daymark.functions.decimals import zero_if_null
from daymark.functions.times import utc_clock
from daymark.operators.frames import create_small_dataframe, union_all
from daymark.sources.storage import Scratch

TRADE_FILE_PATTERN = "trades_*.csv"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_GLOB_CHARACTER = re.compile(r"[{}\[\]*?\\]")
# The text reader skips lines over this limit without buffering them in memory.
_MAX_LINE_LENGTH_KEY = "mapreduce.input.linerecordreader.line.maxlength"


def file_name() -> Column:
    """Return the decoded base name of a row's source file; Spark reports it percent-encoded."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def whole_file_splits(files: DataFrame) -> DataFrame:
    """Convert each row of `file_name`, `modified_at` and `content` into a single split."""
    return files.select(
        "file_name",
        "modified_at",
        F.col("content").cast("string").alias("text"),
        F.lit(1).alias("piece"),
        *(
            F.lit(0).cast("bigint").alias(name)
            for name in ("records_before", "lines_before")
        ),
        *(F.lit(False).alias(name) for name in ("continues", "in_quotes", "is_cut")),
    )


class LandingFolder:
    """A snapshot listing of the trade files in `path`; later arrivals are left for the next run.

    Files larger than `whole_file_bytes` are split every `piece_lines` line feeds. A file with a
    line longer than `longest_line` bytes is split on carriage returns instead, falling back to
    commas. Splits are stored in scratch space until `release` is called.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        whole_file_bytes: int = 16 * 2**20,
        piece_lines: int = 10_000,
        longest_line: int = 2**20,
    ):
        self.spark = spark
        self._files = spark.read.load(
            str(path), "binaryFile", pathGlobFilter=TRADE_FILE_PATTERN
        )
        # Unlike a scan, the file listing includes empty files.
        self._paths = {
            basename(file): file for file in map(unquote, self._files.inputFiles())
        }
        self.names = sorted(self._paths)
        self._is_large = F.col("_metadata.file_size") > whole_file_bytes
        self._piece_lines = piece_lines
        self._longest_line = longest_line
        # Shared with filtered copies so that the load reuses the splits computed for validation.
        self._scratch = Scratch(spark)
        self._pieces_of = {}

    def only(self, names: Collection[str]) -> LandingFolder:
        """Return a copy filtered to the named files. Other files are not opened."""
        filtered = copy.copy(self)
        filtered.names = sorted(set(self.names).intersection(names))
        if filtered.names != self.names:
            filtered._files = self.spark.read.load(
                self._patterns(filtered.names), "binaryFile"
            )
        return filtered

    def listing(self) -> DataFrame:
        return self._named(self.names)

    def empty_files(self) -> DataFrame:
        scanned = self._files.select(file_name().alias("file_name"))
        return self.listing().join(scanned, "file_name", "anti")

    def pieces(self) -> DataFrame:
        """Return the text splits of all files. Empty files produce no splits."""
        small_file_splits = whole_file_splits(
            self._files.where(~self._is_large).select(
                *_file_metadata_columns(), "content"
            )
        )
        large_files = self._files.where(self._is_large).select(file_name()).collect()
        if not large_files:
            return small_file_splits
        names = frozenset(name for (name,) in large_files)
        if names not in self._pieces_of:
            chunks = self._chunks(names)
            self._pieces_of[names] = _chunks_to_splits(
                chunks, self._scratch.materialize(_compute_chunk_offsets(chunks))
            )
        return small_file_splits.unionByName(self._pieces_of[names])

    def release(self) -> None:
        """Delete the materialized splits. DataFrames from `pieces` must not be used afterwards."""
        self._pieces_of.clear()
        self._scratch.release()

    def _named(self, names: Iterable[str]) -> DataFrame:
        return create_small_dataframe(
            self.spark, ((name,) for name in names), "file_name string"
        )

    def _patterns(self, names: Iterable[str]) -> list[str]:
        return [
            _GLOB_CHARACTER.sub(r"\\\g<0>", self._paths[name]) for name in sorted(names)
        ]

    def _chunks(self, names: frozenset[str]) -> DataFrame:
        """Chunk each file using the first separator that reads it without skipping any bytes."""
        chunk_dfs = []
        limit_options = {_MAX_LINE_LENGTH_KEY: self._longest_line}
        for separator, options in (
            ("\n", limit_options),
            ("\r", limit_options),
            (",", {}),
        ):
            lines = self.spark.read.options(**options).text(
                self._patterns(names), lineSep=separator
            )
            chunks = self._scratch.materialize(
                _chunk_lines(lines, separator, self._piece_lines)
            )
            unread = (
                chunks.groupBy("file_name")
                .agg(F.max("file_size") - F.sum("bytes"))
                .collect()
            )
            fully_read = {
                name
                for name, count in unread
                if count <= len(_BYTE_ORDER_MARK.encode())
            }
            chunk_dfs.append(chunks.join(self._named(fully_read), "file_name", "semi"))
            names -= fully_read
            if not names:
                break
        return union_all(chunk_dfs)


def _file_metadata_columns() -> list[Column]:
    modified_at = utc_clock(F.col("_metadata.file_modification_time"))
    return [file_name().alias("file_name"), modified_at.alias("modified_at")]


def _chunk_lines(lines: DataFrame, separator: str, lines_per_chunk: int) -> DataFrame:
    """Concatenate consecutive lines into `text` chunks. `chunk` is the sort key within a file."""
    chunk = F.struct(
        "file_block_start", F.expr(f"line div {lines_per_chunk}").alias("number")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "value")))["value"]
    return (
        lines.select(
            *_file_metadata_columns(),
            "_metadata.file_size",
            "_metadata.file_block_start",
            "value",
        )
        .withColumn("line", F.monotonically_increasing_id())
        .groupBy("file_name", "modified_at", "file_size", chunk.alias("chunk"))
        .agg(
            F.concat(F.array_join(sorted_lines, separator), F.lit(separator)).alias(
                "text"
            )
        )
        .withColumn("bytes", F.octet_length("text"))
    )


def _compute_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's record offset, line offset and quote state within its file.

    Each chunk is parsed speculatively for both starting states, outside and inside quotes. An
    ordered pass over those statistics then resolves the actual state without rereading the text.
    """
    text = F.col("text")
    quote_prefixed_text = F.concat(F.lit('"'), text)
    chunk_stats = chunks.select(
        "file_name",
        "file_size",
        "chunk",
        "bytes",
        text.startswith("\n").alias("starts_with_line_feed"),
        F.right(text, F.lit(1)).alias("separator"),
        count_line_ends(text).alias("lines"),
        count_records(text).alias("records_if_outside"),
        count_records(quote_prefixed_text).alias("records_if_inside"),
        ends_inside_quotes(text).alias("opens"),
        ends_inside_quotes(quote_prefixed_text).alias("stays_open"),
    )
    file_window = Window.partitionBy("file_name")
    chunk_window = file_window.orderBy("chunk")
    preceding = chunk_window.rowsBetween(Window.unboundedPreceding, -1)

    # A chunk resets the quote state (both parses end alike), preserves it, or flips it.
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flips = F.col("flips_before")
    reset_state = F.when(opens == stays_open, opens.cast("int") - flips)
    in_quotes = (
        zero_if_null(F.last(reset_state, True).over(preceding)) + flips
    ).bitwiseAND(1) == 1

    previous_separator = F.lag("separator", default="\n").over(chunk_window)
    splits_line_end = (previous_separator == "\r") & F.col("starts_with_line_feed")
    continues = (
        F.col("in_quotes") | F.col("splits_line_end") | (previous_separator == ",")
    )
    record_count = F.when(F.col("in_quotes"), F.col("records_if_inside")).otherwise(
        F.col("records_if_outside")
    )

    def compute_offset(count: Column | str, double_counted: str) -> Column:
        return zero_if_null(F.sum(count).over(preceding)) - F.count_if(
            double_counted
        ).over(chunk_window)

    # The line reader strips the BOM (3 bytes), and chunking adds a separator even to the last line.
    unread_bytes = F.col("file_size") - F.sum("bytes").over(file_window)
    return (
        chunk_stats.withColumn(
            "flips_before", F.count_if(opens & ~stays_open).over(preceding)
        )
        .withColumns({"in_quotes": in_quotes, "splits_line_end": splits_line_end})
        .withColumn("continues", continues)
        .select(
            "file_name",
            "chunk",
            F.row_number().over(chunk_window).alias("piece"),
            compute_offset(record_count, "continues").alias("records_before"),
            compute_offset("lines", "splits_line_end").alias("lines_before"),
            "continues",
            "in_quotes",
            F.lead("continues", default=False).over(chunk_window).alias("is_cut"),
            (F.lag("chunk").over(chunk_window).isNull() & (unread_bytes >= 2)).alias(
                "lost_mark"
            ),
            (
                F.lead("chunk").over(chunk_window).isNull() & unread_bytes.isin(-1, 2)
            ).alias("extra_end"),
        )
    )


def _chunks_to_splits(chunks: DataFrame, offsets: DataFrame) -> DataFrame:
    text = F.col("text")
    original_text = F.concat(
        F.when(F.col("lost_mark"), _BYTE_ORDER_MARK).otherwise(""),
        F.when(F.col("extra_end"), F.left(text, F.length(text) - 1)).otherwise(text),
    )
    return (
        chunks.join(offsets, ["file_name", "chunk"])
        .withColumn("text", original_text)
        .drop("chunk", "file_size", "bytes", "lost_mark", "extra_end")
    )
