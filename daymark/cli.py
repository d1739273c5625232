"""Run the jobs from the command line. The exit code is 1 if a job is refused or a check blocks."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from daymark.analytics import queries as analytics_queries
from daymark.models import queries as model_queries
from daymark.models.graph import MODEL_NAMES, Models, with_dependents
from daymark.operators.frames import create_small_dataframe
from daymark.plans import queries as job_queries
from daymark.plans.build import with_stored_models, build, publish_check_results
from daymark.plans.daily import StaleSourcesError, require_fresh_sources, run_daily
from daymark.plans.file_history import read_file_history
from daymark.plans.load import (
    FilesRefusedError,
    register_existing_tables,
    check_files,
    load_files,
    require_valid_files,
    utc_now,
)
from daymark.plans.position_updates import update_positions
from daymark.plans.purge import purge_deliveries, purge_malformed_deliveries
from daymark.plans.recovery import recover_bad_deliveries
from daymark.plans.status import control_totals
from daymark.quality import queries as quality_queries
from daymark.quality.summary import ASSERTIONS, blocks, run_checks
from daymark.session import get_session
from daymark.settings import Settings
from daymark.sources.landing import LandingFolder
from daymark.sources.storage import materialize
from daymark.sources.tables import ColumnsChangedError, NoSuchVersionError
from daymark.sources.warehouse import Warehouse
from daymark.streaming import aggregates, alerts, files, holdings
from daymark.streaming.runtime import Sink, read_stream

logger = logging.getLogger(__name__)

QUERIES = {
    name: query
    for module in (model_queries, quality_queries, analytics_queries, job_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_LOADER_TABLES = ("raw_trades", "load_runs")
_TRADE_STREAMS = {
    "versions": aggregates.stream_trade_versions,
    "trades": aggregates.stream_trades_current,
    "activity": aggregates.stream_booking_activity,
    "holdings": holdings.stream_positions,
}


class ChecksFailedError(Exception):
    """A blocking data check found failures."""


_HANDLED_ERRORS = (
    FilesRefusedError,
    StaleSourcesError,
    ColumnsChangedError,
    NoSuchVersionError,
    ChecksFailedError,
)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        args.start_date, tuple(args.currencies), args.lookback_days, args.check_days
    )


def _create_models(warehouse: Warehouse, args: argparse.Namespace) -> Models:
    """The inputs in --data, except that the warehouse's own raw table and run log come first."""
    return with_stored_models(
        Models(warehouse.spark, args.data, _build_settings(args)),
        warehouse,
        _LOADER_TABLES,
    )


def _adopt(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Start a warehouse from the raw table and run log in --data, without copying them."""
    register_existing_tables(warehouse, args.data, *_LOADER_TABLES)


def _check_files(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Check the layout of the landed files without loading or logging anything."""
    landing = LandingFolder(warehouse.spark, args.landing)
    checked = materialize(check_files(landing, read_file_history(warehouse)))
    checked.orderBy("verdict", "already_loaded", "file_name").show(
        args.rows, truncate=False
    )
    require_valid_files(checked)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append the new trade files to the raw table."""
    run = load_files(LandingFolder(warehouse.spark, args.landing), warehouse)
    logger.info(
        "run %s loaded %d rows from %d files", run.run_id, run.rows, len(run.new_files)
    )


def _daily_run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load, check freshness, merge the market data, rebuild the reports and check them."""
    options = {"full_refresh": args.full_refresh, "gated": args.gated}
    run = run_daily(
        warehouse,
        args.data,
        args.landing,
        args.run_time,
        _build_settings(args),
        **options
    )
    if run.build.failed:
        raise ChecksFailedError("some models were not published; see check_summary")


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild all models, or one and everything downstream of it."""
    only = with_dependents(args.rebuild_from) if args.rebuild_from else MODEL_NAMES
    if build(
        _create_models(warehouse, args), warehouse, only, args.incremental, args.gated
    ).failed:
        raise ChecksFailedError("some models were not published; see check_summary")


def _freshness(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Tell whether the feeds and the loader are recent enough to build on."""
    require_fresh_sources(
        _create_models(warehouse, args), warehouse, args.at or utc_now()
    )
    warehouse.read("source_freshness").show(truncate=False)


def _check(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run every data check on the published models."""
    checks = run_checks(with_stored_models(_create_models(warehouse, args), warehouse))
    publish_check_results(warehouse, checks)
    if blocks(checks):
        raise ChecksFailedError("see check_summary")


def _violations(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the published rows that fail one check."""
    check = next(check for check in ASSERTIONS if check.name == args.check)
    check.violations(
        with_stored_models(_create_models(warehouse, args), warehouse)
    ).show(args.rows, truncate=False)


def _update_positions(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Apply newly loaded rows and new trading days to the stored trades and positions."""
    models = with_stored_models(
        _create_models(warehouse, args), warehouse, ["prices_daily"]
    )
    update_positions(warehouse, models.trading_days)


def _purge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Remove one delivery from the raw table, or all that brought malformed values."""
    if args.malformed:
        purged = purge_malformed_deliveries(warehouse, args.keep_out).where(
            "bad_rows > 0"
        )
        purged.show(args.rows, truncate=False)
    else:
        schema = "_load_run_id string, _source_file string"
        delivery = create_small_dataframe(warehouse.spark, [args.delivery], schema)
        purge_deliveries(warehouse, delivery, args.keep_out)


def _recover(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Purge the files with malformed values for good, and load their corrected resends."""
    counts = recover_bad_deliveries(warehouse, args.landing)
    changed = counts.where(
        "rows_before <> rows_after OR versions_before <> versions_after"
    )
    changed.orderBy("_source_file").show(args.rows, truncate=False)


def _status(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show the rows and a control total of each published model."""
    control_totals(warehouse, args.currencies[0]).show(len(MODEL_NAMES), truncate=False)


def _restore(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Bring back an earlier version of a table."""
    warehouse.table(args.table).restore(args.version)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rewrite a table that many small appends have scattered."""
    warehouse.table(args.table).compact()


def _expired(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the folders that only old table versions use, for a retention job to remove."""
    for name in warehouse.names():
        for folder in warehouse.table(name).expired_folders(args.keep):
            print(folder)


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep a table current from the files that appear in a folder."""
    spark = warehouse.spark
    sink = Sink(warehouse, args.interval, args.partitions)
    if args.name == "files":
        query = files.stream_trade_files(args.source, sink)
    elif args.name == "prices":
        feed = read_stream(spark, args.source, "price_feed")
        query = aggregates.stream_prices_daily(feed, sink, args.start_date)
    elif args.name == "alerts":
        rows = read_stream(spark, args.source, "raw_trades")
        query = alerts.stream_trade_alerts(rows, sink, _create_models(warehouse, args))
    else:
        query = _TRADE_STREAMS[args.name](
            read_stream(spark, args.source, "raw_trades"), sink
        )
    query.awaitTermination()


def _query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compute one model, check or analysis straight from the input tables."""
    result = QUERIES[args.name](warehouse.spark, _create_models(warehouse, args))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a SQL statement on the published tables."""
    warehouse.register_for_sql()
    warehouse.spark.sql(args.statement).show(args.rows, truncate=False)


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    warehouse, data, landing, settings, gated, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    landing.add_argument(
        "--landing", required=True, help="folder in which trade files land"
    )
    settings.add_argument(
        "--start-date", type=date.fromisoformat, default=Settings.start_date
    )
    settings.add_argument("--currencies", nargs="+", default=Settings.report_currencies)
    settings.add_argument("--lookback-days", type=int, default=Settings.lookback_days)
    settings.add_argument(
        "--check-days", type=int, default=Settings.restatement_check_days
    )
    gated.add_argument(
        "--gated", action="store_true", help="publish only models that pass checks"
    )
    shown.add_argument("--rows", type=int, default=50, help="how many rows to print")

    parser = argparse.ArgumentParser(prog="daymark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        new = commands.add_parser(
            name, parents=options, help=run.__doc__, description=run.__doc__
        )
        new.set_defaults(run=run)
        return new

    daily = command(_daily_run, warehouse, data, landing, settings, gated)
    daily.add_argument(
        "--run-time", type=_utc_time, help="ISO time, UTC unless it says otherwise"
    )
    daily.add_argument(
        "--full-refresh", action="store_true", help="rebuild instead of merging"
    )

    command(_adopt, warehouse, data)
    command(_check_files, warehouse, landing, shown)
    command(_load, warehouse, landing)

    rebuild = command(_build, warehouse, data, settings, gated)
    rebuild.add_argument(
        "--from", dest="rebuild_from", choices=MODEL_NAMES, metavar="MODEL"
    )
    rebuild.add_argument(
        "--incremental", action="store_true", help="merge the market tables"
    )

    command(_update_positions, warehouse, data, settings)

    freshness = command(_freshness, warehouse, data, settings)
    freshness.add_argument("--at", type=_utc_time, help="ISO time; by default now")
    command(_check, warehouse, data, settings)
    violations = command(_violations, warehouse, data, settings, shown)
    violations.add_argument("check", choices=[check.name for check in ASSERTIONS])

    purge = command(_purge, warehouse, shown)
    purge.add_argument(
        "--keep-out", action="store_true", help="never load these names again"
    )
    purged = purge.add_mutually_exclusive_group(required=True)
    purged.add_argument("--delivery", nargs=2, metavar=("RUN_ID", "FILE"))
    purged.add_argument("--malformed", action="store_true")
    command(_recover, warehouse, landing, shown)
    command(_status, warehouse, settings)

    restore = command(_restore, warehouse)
    restore.add_argument("table")
    restore.add_argument(
        "--version", type=int, help="by default the one before the current"
    )

    command(_compact, warehouse).add_argument("table")
    expired = command(_expired, warehouse)
    expired.add_argument("--keep", type=int, default=7, help="versions to keep")

    stream = command(_stream, warehouse, data, settings)
    stream.add_argument("name", choices=["files", "prices", "alerts", *_TRADE_STREAMS])
    stream.add_argument(
        "--source", required=True, help="folder of trade files, or else of Parquet"
    )
    stream.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )
    stream.add_argument(
        "--partitions", type=int, help="of the state; fixed by the first run"
    )

    query = command(_query, data, settings, shown)
    query.add_argument(
        "--warehouse", help="read the raw table and the run log from here"
    )
    query.add_argument("name", choices=sorted(QUERIES), metavar="NAME")
    query.add_argument(
        "--output", help="new folder to write Parquet to, instead of printing"
    )
    command(_sql, warehouse, shown).add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daymark").setLevel(logging.INFO)
    try:
        args.run(Warehouse(get_session(), args.warehouse), args)
    except _HANDLED_ERRORS as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    return 0
