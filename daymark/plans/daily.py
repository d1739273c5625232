"""The daily production pipeline, from landing files and market feeds to published reports."""

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import functions as F

from daymark.models.graph import Inputs, Models
from daymark.plans.build import BuildResult, build, publish_check_results
from daymark.plans.file_history import read_or_empty
from daymark.plans.load import LoadRun, load_files, utc_now
from daymark.quality.freshness import source_freshness
from daymark.quality.restatements import price_restatements, restatement_depth
from daymark.quality.summary import CheckResult, run_checks
from daymark.settings import Settings
from daymark.sources.landing import LandingFolder
from daymark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class StaleSourcesError(Exception):
    """A source failed its freshness check, so the published tables were left unchanged."""


@dataclass(frozen=True)
class DailyRun:
    load: LoadRun
    build: BuildResult
    checks: list[CheckResult]


def run_daily(
    warehouse: Warehouse,
    inputs: Inputs,
    landing_dir: str,
    run_time: datetime | None = None,
    settings: Settings | None = None,
    full_refresh: bool = False,
    gated: bool = False,
) -> DailyRun:
    """Load trade files, check freshness, measure restatements, build models and run data checks.

    Every step is idempotent, so an interrupted run can be recovered by rerunning it.

    Args:
        warehouse: Holds the raw table, the run log and all published tables.
        inputs: The directory with the price feed, FX feed and books, or models built on them.
        landing_dir: The landing directory for trade files.
        run_time: The timestamp for logging and freshness checks. Defaults to the current time.
        settings: Start date, report currencies and lookback.
        full_refresh: Rebuild the market tables from the full history instead of merging.
        gated: Block publication on failed checks instead of only reporting them.
    """
    clock = (lambda: run_time) if run_time else utc_now
    load_run = load_files(LandingFolder(warehouse.spark, landing_dir), warehouse, clock)
    load_tables = {
        name: read_or_empty(warehouse, name) for name in ("raw_trades", "load_runs")
    }
    models = Models.of(warehouse.spark, inputs).using(**load_tables)
    if settings:
        models = models.with_settings(**asdict(settings))

    require_fresh_sources(models, warehouse, clock())
    _record_restatement_depth(models, warehouse, clock())

    build_result = build(models, warehouse, incremental=not full_refresh, gated=gated)
    if gated:
        return DailyRun(load_run, build_result, build_result.checks)
    checks = run_checks(build_result.models)
    publish_check_results(warehouse, checks)
    return DailyRun(load_run, build_result, checks)


def require_fresh_sources(models: Models, warehouse: Warehouse, now: datetime) -> None:
    """Publish `source_freshness` and raise StaleSourcesError if any source is too old."""
    table = warehouse.table("source_freshness")
    table.replace(
        source_freshness(models.price_feed, models.fx_feed, models.load_runs, [now])
    )
    lagging_sources = table.read().where(F.col("status") != "pass").collect()
    for row in lagging_sources:
        logger.warning("%s is behind, at an age of %s hours", row.source, row.age_hours)
    if stale_sources := sorted(
        row.source for row in lagging_sources if row.status == "error"
    ):
        raise StaleSourcesError(f"too old to build on: {', '.join(stale_sources)}")


def _record_restatement_depth(
    models: Models, warehouse: Warehouse, now: datetime
) -> None:
    """Record how far back prices were restated, before the merge overwrites the old values.

    Only the first measurement of each day is kept. A rerun would double-count restatements outside
    the merge window and miss those that have already been merged.
    """
    table = warehouse.table("restatement_depth")
    today = now.astimezone(UTC).date().isoformat()
    try:
        if not warehouse.has("prices_daily") or table.note("measured_on", "") >= today:
            return
        restatements_df = price_restatements(
            warehouse.read("prices_daily"),
            models.feed_measures,
            models.settings.restatement_check_days,
        )
        depth_df = restatement_depth(restatements_df).withColumn(
            "measured_at", F.lit(now)
        )
        table.append(depth_df, measured_on=today)
    except Exception:
        logger.exception("restatement depth could not be measured; the run goes on")
