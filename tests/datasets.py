"""Input rows for the tests. All names, trades and prices are synthetic."""

import itertools
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daymark.models.graph import Models
from daymark.settings import Settings
from daymark.sources.inputs import SCHEMAS, TRADE_COLUMNS

_TEXT = pa.string()
_COUNT = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")


def _fields_of_type(
    data_type: pa.DataType, names: str
) -> list[tuple[str, pa.DataType]]:
    return [(name, data_type) for name in names.split()]


_FILE_RESULT = pa.struct(
    _fields_of_type(_TEXT, "file status")
    + _fields_of_type(_COUNT, "rows_parsed rows_loaded errors_seen")
    + [("first_error", _TEXT)]
)
_DATED_VALUE = [("date", pa.date32()), ("value", pa.float64())]
_PRICE_FEED = pa.schema(
    _fields_of_type(
        _TEXT, "ticker asset_class primary_exchange_code primary_exchange_name variable"
    )
    + _DATED_VALUE
)
_ARROW_SCHEMAS = {
    "raw_trades": pa.schema(
        _fields_of_type(_TEXT, " ".join(TRADE_COLUMNS) + " _source_file")
        + [
            ("_source_row_number", _COUNT),
            ("_source_file_modified_at", pa.timestamp("us")),
        ]
        + [("_load_run_id", _TEXT), ("_loaded_at", _INSTANT)]
    ),
    "load_runs": pa.schema(
        [
            ("run_id", _TEXT),
            *_fields_of_type(_INSTANT, "started_at finished_at"),
            ("status", _TEXT),
        ]
        + _fields_of_type(_COUNT, "files_found files_uploaded files_loaded rows_loaded")
        + [("error_message", _TEXT), ("copy_results", pa.list_(_FILE_RESULT))]
    ),
    "price_feed": _PRICE_FEED,
    "price_feed_prior": _PRICE_FEED,
    "fx_feed": pa.schema(
        _fields_of_type(_TEXT, "base_currency_id quote_currency_id quote_currency_name")
        + [*_DATED_VALUE, ("provenance", _TEXT)]
    ),
    "books": pa.schema(_fields_of_type(_TEXT, "book desk_name base_currency")),
}

HEADER = ",".join(TRADE_COLUMNS)
_row_numbers = itertools.count(1)


def jan(day: int) -> date:
    """Return a date in January 2025 (day 1 is a Wednesday); out-of-range days roll into other months."""
    return date(2025, 1, 1) + timedelta(day - 1)


def evening_timestamp(day: int) -> datetime:
    return datetime(2025, 1, 1, 18, tzinfo=UTC) + timedelta(day - 1)


def trade(trade_id, version=1, status="NEW", *, day=2, **values) -> dict:
    """Build a raw trade row, by default a buy of 10 ACME at 100 EUR loaded on the trade date."""
    row = {
        "trade_id": trade_id,
        "version": version,
        "status": status,
        "book": "Alpha",
        "trader": "Ada",
        "instrument": "ACME",
        "side": "BUY",
        "quantity": 10,
        "price": 100,
        "currency": "EUR",
        "trade_date": jan(day),
        "booked_at": f"{jan(day)}T15:00:00Z",
        "_source_file": f"trades_{jan(day)}.csv",
        "_source_row_number": next(_row_numbers),
        "_load_run_id": f"run-{day}",
        "_loaded_at": evening_timestamp(day),
        **values,
    }
    return row | {
        name: str(row[name]) for name in TRADE_COLUMNS if row[name] is not None
    }


def trade_file(*trades: dict) -> str:
    records = [",".join(row[name] or "" for name in TRADE_COLUMNS) for row in trades]
    return "\n".join([HEADER, *records]) + "\n"


def price(day, value, ticker="ACME", variable="post-market_close", **values) -> dict:
    row = {
        "ticker": ticker,
        "asset_class": "Shares",
        "primary_exchange_name": "Main Board",
    }
    return row | {"variable": variable, "date": jan(day), "value": value} | values


def rate(day, value, quote="EUR", base="USD", **values) -> dict:
    row = {
        "base_currency_id": base,
        "quote_currency_id": quote,
        "date": jan(day),
        "value": value,
    }
    return row | values


def book(name="Alpha", currency="EUR", desk="North desk") -> dict:
    return {"book": name, "desk_name": desk, "base_currency": currency}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _ARROW_SCHEMAS[name]), path)


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet, using an empty table for any not provided."""
    for name in SCHEMAS:
        write_table(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, _ARROW_SCHEMAS[name]), SCHEMAS[name]
    )


def make_models(
    spark: SparkSession, settings: Settings | None = None, **tables: list
) -> Models:
    """Build the model graph from in-memory input rows."""
    input_dfs = {
        name: make_input_df(spark, name, rows) for name, rows in tables.items()
    }
    return Models(spark, "unused", settings, **input_dfs)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def clean_inputs() -> dict[str, list[dict]]:
    """Return one trading week of inputs that pass every blocking check."""
    days = (2, 3, 6, 7, 8)
    prices = [
        price(day, 100 + day, ticker) for day in days for ticker in ("ACME", "BOLT")
    ]
    beta_overrides = {"book": "Beta", "currency": "GBP", "instrument": "BOLT"}
    return {
        "raw_trades": [
            trade("T1", quantity=100, price=90),
            trade("T2", day=3, quantity=500, price=80, **beta_overrides),
            trade("T2", 2, "AMEND", day=3, quantity=50, price=80, **beta_overrides),
            trade("T3", day=6, side="SELL", quantity=40, price=95),
            trade("T4", day=6),
            trade("T4", 2, "CANCEL", day=6),
        ],
        "price_feed": prices,
        "price_feed_prior": [row for row in prices if row["date"] < jan(8)],
        "fx_feed": [
            rate(-1, 0.9),
            rate(-1, 0.8, "GBP"),
            rate(-1, 0.85, "CHF"),
            rate(6, 0.95),
        ],
        "books": [book(), book("Beta", "GBP")],
    }


def dirty_inputs(seed: int = 7) -> dict[str, list[dict]]:
    """Generate five months of dirty inputs with nulls, duplicates, ties, outliers and a hot key."""
    rng = random.Random(seed)
    prior_prices = _dirty_prices(rng)
    restated_prices = [
        row | {"value": rng.choice([None, 55.5])}
        for row in rng.sample(prior_prices, 90)
    ]
    prices = rng.sample(prior_prices, len(prior_prices) * 9 // 10) + restated_prices
    raw_trades = _dirty_trades(rng)
    return {
        "raw_trades": raw_trades,
        "load_runs": _dirty_load_runs(rng, raw_trades),
        "price_feed": prices + [price(151, 9, variable="nasdaq_volume")],
        "price_feed_prior": [
            row for row in prior_prices if not row["date"] or row["date"] < jan(140)
        ],
        "fx_feed": _dirty_rates(rng),
        "books": [
            book(),
            book("Beta", "GBP", None),
            book("Ünused", "JPY"),
            book("Delta", "USD"),
        ],
    }


def _maybe_corrupt(rng: random.Random, clean_value, *dirty_values):
    return rng.choice(dirty_values) if rng.random() < 0.06 else clean_value


def _dirty_trades(rng: random.Random) -> list[dict]:
    def with_noise(clean_value, *dirty_values):
        return _maybe_corrupt(rng, clean_value, None, *dirty_values)

    rows = []
    for i in range(900):
        day = rng.randint(-3, 175)
        load_day = day + rng.choice([0, 0, 60])
        book_name, currency = rng.choice(
            [("Alpha", "EUR")] * 3 + [("Beta", "GBP"), ("Delta", "USD")]
        )
        version = rng.choice([1, 1, 1, 2, 3])
        status = "NEW" if version == 1 else rng.choice(["AMEND", "AMEND", "CANCEL"])
        timestamp = f"{jan(day)}T{rng.randint(0, 23):02}:30:00"
        is_hot_key = rng.random() < 0.2
        rows.append(
            trade(
                (
                    "HOT"
                    if is_hot_key
                    else with_noise(f"T{rng.randint(1, 500)}", " T1 ", "t1", "")
                ),
                with_noise(
                    i if is_hot_key else version,
                    "01",
                    "1.0",
                    "v2",
                    "0",
                    "-1",
                    "1.5",
                    "1e30",
                ),
                with_noise(status, " new ", "VOID", "CANCEL"),
                day=load_day,
                book=with_noise(book_name, "alpha", " Beta", "Beta\xa0", "Nowhere"),
                trader=with_noise(
                    rng.choice(["Ada", "Ada", "Ada", "Ørn, B."]), 'a "note"\nmore'
                ),
                instrument=with_noise(
                    rng.choice(["ACME"] * 4 + ["BOLT", "THIN"]), "acme", "GONE"
                ),
                side=with_noise(rng.choice(["BUY", "SELL"]), "sell", "SHORT"),
                quantity=with_noise(
                    rng.choice([1, 5, 10]), 0, -5, "2.5", "1e2", "n/a", "9" * 18
                ),
                price=with_noise(
                    f"{rng.uniform(1, 99):.3f}", 0, "-3", "1.0000005", "$4", "9" * 13
                ),
                currency=with_noise(currency, "eur", "CHF", "USD"),
                trade_date=with_noise(jan(day), "2025-02-30", "2025-1-2", "TBD"),
                booked_at=with_noise(
                    timestamp + rng.choice(["Z", "+05:30", ".25-05:00", ""]), "late"
                ),
            )
        )
    resent_rows = [row for row in rows if row["_loaded_at"].day == 9]
    for suffix, delay_days in (("_b", 0), ("_resend", 2)):
        for row in resent_rows[1:]:
            source_file = row["_source_file"].replace(".csv", f"{suffix}.csv")
            loaded_at = row["_loaded_at"] + timedelta(delay_days)
            rows.append(row | {"_source_file": source_file, "_loaded_at": loaded_at})
    return rows


def _dirty_prices(rng: random.Random) -> list[dict]:
    invalid_values = (None, 0.0, -2.5, float("nan"), float("inf"), 1e40)
    rows = []
    for day in range(-5, 150):
        if jan(day).weekday() > 4 and day != 18:
            continue
        for ticker, coverage in (
            ("ACME", 0.95),
            ("BOLT", 0.8),
            ("THIN", 0.15),
            (None, 0.1),
        ):
            if rng.random() > coverage:
                continue
            close = rng.choice([50, 50.5, 51.0000005, 52.123456, 49.995, 70, 30])
            measures = {
                "post-market_close": close,
                "post-market_close_adjusted": close
                / (4 if day < 60 else 1.4 if day < 90 else 1),
                "pre-market_open": close - 1,
                "all-day_high": close + 1,
                "nasdaq_volume": rng.choice([1000, 2000.5]),
            }
            for variable, value in [
                *measures.items(),
                rng.choice(list(measures.items())),
            ]:
                row = price(
                    day,
                    _maybe_corrupt(rng, value, *invalid_values),
                    ticker,
                    _maybe_corrupt(rng, variable, None, "print_count"),
                    asset_class=_maybe_corrupt(rng, "Shares", None, "Units", "Öther"),
                )
                rows.append(row | {"date": _maybe_corrupt(rng, row["date"], None)})
    return rows


def _dirty_rates(rng: random.Random) -> list[dict]:
    pairs = "USD-EUR USD-GBP USD-CHF EUR-USD EUR-SEK GBP-SEK NOK-SEK NOK-ISK XAU-XAG EUR-EUR"
    provenances = (
        None,
        '{"source": "Pan',
        '{"source": null, "rate_type": "Cl\\u00f4ture"}',
        "[]",
    )
    return [
        rate(
            day,
            _maybe_corrupt(rng, rng.uniform(0.7, 1.1), None, 0.0, float("nan"), 0.5),
            *reversed(pair.split("-")),
            provenance=_maybe_corrupt(
                rng, '{"a": {"source": "x"}, "source": "Panel"}', *provenances
            ),
        )
        for day in (-20, *range(6, 150))
        for pair in pairs.split()
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]


def _dirty_load_runs(rng: random.Random, raw_trades: list[dict]) -> list[dict]:
    files_by_run = {}
    for row in raw_trades:
        files_by_run.setdefault(row["_load_run_id"], []).append(row["_source_file"])
    return [
        {
            "run_id": run_id,
            "started_at": evening_timestamp(rng.randint(180, 188)),
            "finished_at": rng.choice([None, evening_timestamp(188)]),
            "status": rng.choice(["SUCCEEDED", "FAILED"]),
            "copy_results": _maybe_corrupt(
                rng,
                [
                    {
                        "file": _maybe_corrupt(rng, name, None, "trades_gone.csv"),
                        "status": _maybe_corrupt(
                            rng, "LOADED", "partially_loaded", "LOAD_FAILED"
                        ),
                        "rows_loaded": _maybe_corrupt(rng, files.count(name), None, 99),
                    }
                    for name in sorted(set(files))
                ],
                None,
                [],
                [None],
            ),
        }
        for run_id, files in files_by_run.items()
    ]
