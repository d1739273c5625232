"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from daymark.session import TASK_SIZE_CONFIG, apply_defaults
from daymark.sources.storage import Folder

# Trade file columns, in the required header order.
TRADE_COLUMNS = (
    "trade_id",
    "version",
    "status",
    "book",
    "trader",
    "instrument",
    "side",
    "quantity",
    "price",
    "currency",
    "trade_date",
    "booked_at",
)

RAW_TRADES_SCHEMA = (
    ", ".join(f"{column} string" for column in TRADE_COLUMNS)
    + ", _source_file string, _source_row_number bigint, _source_file_modified_at timestamp_ntz"
    + ", _load_run_id string, _loaded_at timestamp"
)
LOAD_RUNS_SCHEMA = """
    run_id string, started_at timestamp, finished_at timestamp, status string,
    files_found bigint, files_uploaded bigint, files_loaded bigint, rows_loaded bigint,
    error_message string,
    copy_results array<struct<file: string, status: string, rows_parsed: bigint,
        rows_loaded: bigint, errors_seen: bigint, first_error: string>>
"""
PRICE_FEED_SCHEMA = """
    ticker string, asset_class string, primary_exchange_code string, primary_exchange_name string,
    variable string, date date, value double
"""
FX_FEED_SCHEMA = """
    base_currency_id string, quote_currency_id string, quote_currency_name string,
    date date, value double, provenance string
"""
BOOKS_SCHEMA = "book string, desk_name string, base_currency string"

SCHEMAS = {
    "raw_trades": RAW_TRADES_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
    "price_feed": PRICE_FEED_SCHEMA,
    "price_feed_prior": PRICE_FEED_SCHEMA,
    "fx_feed": FX_FEED_SCHEMA,
    "books": BOOKS_SCHEMA,
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema.

    Applies TASK_SIZE_CONFIG as session defaults. They remain set after the call because Spark
    evaluates lazily and only reads them at execution time.
    """
    apply_defaults(spark, TASK_SIZE_CONFIG)
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hand-maintained books table from `books.csv` (with a header), or else Parquet."""
    if Folder(spark, data_dir).has("books.csv"):
        csv_options = {
            "header": True,
            "enforceSchema": False,
            "mode": "FAILFAST",
            "escape": '"',
        }
        return spark.read.csv(f"{data_dir}/books.csv", BOOKS_SCHEMA, **csv_options)
    return read_input(spark, data_dir, "books")
