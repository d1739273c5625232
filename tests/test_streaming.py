"""Streaming output must match the batch result regardless of batching, ordering and restarts."""

import os
import random
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from daymark.models.graph import Models
from daymark.models.positions import POSITION_KEY
from daymark.sources.landing import LandingFolder
from daymark.sources.storage import scratch_folder
from daymark.sources.tables import Table
from daymark.streaming import alerts, files
from daymark.streaming.runtime import Sink, read_stream
from tests.datasets import (
    dirty_inputs,
    clean_inputs,
    trade,
    trade_file,
    values,
    write_inputs,
    write_table,
)


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Run a stream, inject a failure right after its nth table write, then restart it."""

    def run(start_query, after_writes: int = 1) -> None:
        original_publish = Table.publish
        published_tables = []

        def publish_then_fail(table, version):
            original_publish(table, version)
            published_tables.append(table)
            if len(published_tables) == after_writes:
                raise ConnectionError("the cluster went away")

        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(Table, "publish", publish_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def replay(spark, warehouse, tmp_path, crash_and_restart):
    """Stream randomly ordered rows in three micro-batches, replaying the second after a crash."""

    def run(
        stream, name: str = "raw_trades", rows: list[dict] | None = None, **crash_kwargs
    ) -> None:
        rows = rows or dirty_inputs()[name]
        random.Random(2).shuffle(rows)
        folder = tmp_path / "arrivals"

        def start_query():
            stream_df = read_stream(spark, folder, name, files_per_batch=1)
            return stream(stream_df, Sink(warehouse, partitions=3))

        write_table(folder / "0.parquet", name, rows[0::3])
        start_query().awaitTermination()
        write_table(folder / "1.parquet", name, rows[1::3])
        write_table(folder / "2.parquet", name, rows[2::3])
        crash_and_restart(start_query, **crash_kwargs)

    return run


@pytest.fixture
def arrived(spark, tmp_path):
    """Return a function that builds the batch models from the stream's full input."""
    folder = str(tmp_path / "arrivals")
    return lambda name: Models(spark, "unused", **{name: spark.read.parquet(folder)})


def get_state_schema(stream, warehouse, folder: Path) -> str:
    """Run a stream on a single trade and return its state store schema."""
    write_table(folder / "0.parquet", "raw_trades", [trade("T1")])
    stream_df = read_stream(warehouse.spark, folder, "raw_trades")
    stream(stream_df, Sink(warehouse, partitions=1)).awaitTermination()
    (checkpoint_dir,) = Path(warehouse.path, "_progress").iterdir()
    return (
        warehouse.spark.read.format("statestore")
        .load(str(checkpoint_dir))
        .schema.simpleString()
    )


def test_file_stream_cleans_up_scratch_data(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(
        files, "LandingFolder", partial(LandingFolder, whole_file_bytes=10)
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "trades_1.csv").write_text(trade_file(trade("T1")))
    folders = []

    def track_scratch_folder(session) -> str:
        folders.append(scratch_folder(session))
        return folders[-1]

    monkeypatch.setattr("daymark.sources.storage.scratch_folder", track_scratch_folder)
    files.stream_trade_files(tmp_path / "landing", Sink(warehouse)).awaitTermination()
    assert warehouse.read("raw_trades").count() == 1
    assert folders and not any(
        Path(urlparse(folder).path).exists() for folder in folders
    )


def test_alert_stream_flags_invalid_trades(spark, warehouse, replay, tmp_path):
    reference_models = Models(
        spark, write_inputs(tmp_path / "inputs", **clean_inputs())
    )
    rows = [
        trade("fine"),
        trade("too new to tell", day=11),
        trade("nulls", book=None, instrument=None, currency=None, trade_date=None),
        trade("cancellation", 2, "CANCEL", book="Nowhere"),
        trade("twice", currency="usd"),
        trade("twice", currency="usd"),
        trade("many", 2, "AMEND", day=4, book="Nowhere", instrument="GONE"),
    ]
    replay(partial(alerts.stream_trade_alerts, models=reference_models), rows=rows)
    assert values(warehouse.read("trade_alerts"), "trade_id", "alert") == [
        ("many", "off_calendar"),
        ("many", "unknown_book"),
        ("many", "unknown_instrument"),
        ("twice", "wrong_currency"),
        ("twice", "wrong_currency"),
    ]


@pytest.mark.parametrize("after_writes", [1, 2, 3])
def test_landing_files_are_processed_exactly_once(
    warehouse, tmp_path, crash_and_restart, after_writes
):
    folder = tmp_path / "landing"
    folder.mkdir()
    start_query = partial(files.stream_trade_files, folder, Sink(warehouse))

    def write_file(name: str, text: str) -> Path:
        (folder / name).write_text(text)
        return folder / name

    write_file("trades_first.csv", trade_file(trade("T1")))
    write_file("trades_short.csv", trade_file(trade("T2")) + "T3,1\n")
    write_file("notes.txt", "not a trade file")
    start_query().awaitTermination()
    os.utime(
        write_file("trades_weeks_late.csv", trade_file(trade("T4"), trade("T5"))),
        (1e9, 1e9),
    )
    crash_and_restart(start_query, after_writes)
    write_file("trades_empty.csv", "")
    start_query().awaitTermination()

    assert values(
        warehouse.read("trade_file_outcomes"), "file_name", "outcome", "verdict"
    ) == [
        ("trades_empty.csv", "refused", "empty"),
        ("trades_first.csv", "loaded", "ok"),
        ("trades_short.csv", "refused", "bad_row"),
        ("trades_weeks_late.csv", "loaded", "ok"),
    ]
    assert values(warehouse.read("raw_trades"), "trade_id") == [
        ("T1",),
        ("T4",),
        ("T5",),
    ]
