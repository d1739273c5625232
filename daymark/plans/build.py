"""Build models into a warehouse: stage each one, optionally validate it, and then publish it."""

import logging
from collections.abc import Collection
from concurrent.futures import Future
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame

from daymark.models.graph import MODEL_NAMES, Models, ancestors, with_dependents
from daymark.plans.merges import MERGES
from daymark.quality.summary import (
    CheckResult,
    blocks,
    get_check_dependencies,
    run_checks,
    build_summary_df,
)
from daymark.session import JobPool
from daymark.sources.storage import COMPACT_WRITE_OPTIONS, Scratch
from daymark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PUBLISHED = "published"
FAILED = "failed"
SKIPPED = "skipped"

# Both models explode the same running totals, which are computed once when they are built together.
_NON_INLINED_MODELS = {"daily_positions", "position_pnl"}


@dataclass(frozen=True)
class ModelResult:
    """The result of building one model. A failed model has `rows`, but they are not published."""

    status: str
    rows: DataFrame | None = None
    checks: list[CheckResult] = field(default_factory=list)


@dataclass(frozen=True)
class BuildResult:
    """The result of a build. In `models`, every model the build wrote is read back from storage."""

    outcomes: dict[str, ModelResult]
    models: Models

    @property
    def failed(self) -> bool:
        return any(outcome.status == FAILED for outcome in self.outcomes.values())

    @property
    def checks(self) -> list[CheckResult]:
        return [check for outcome in self.outcomes.values() for check in outcome.checks]


def with_stored_models(
    models: Models, warehouse: Warehouse, names: Collection[str] = MODEL_NAMES
) -> Models:
    """Return `models` with each named model read from the warehouse if it exists there."""
    return models.using(
        **{name: warehouse.read(name) for name in names if warehouse.has(name)}
    )


def build(
    models: Models,
    warehouse: Warehouse,
    only: Collection[str] = MODEL_NAMES,
    incremental: bool = False,
    gated: bool = False,
) -> BuildResult:
    """Build models in dependency order, running independent models concurrently.

    Args:
        models: The inputs and settings to build from.
        warehouse: The warehouse to publish to.
        only: The models to build. Others are read from storage unless this build makes them stale.
        incremental: Merge recent days into the stored market tables instead of replacing them.
        gated: Validate each model before publishing it. A model that fails a blocking check keeps
            its last published version, and all downstream models are skipped.
    """
    stale_models = {dependent for name in only for dependent in with_dependents(name)}
    models = with_stored_models(models, warehouse, set(MODEL_NAMES) - stale_models)
    futures: dict[str, Future[ModelResult]] = {}
    scratch = Scratch(models.spark)
    cache_lock = Lock()
    cache = {}

    def with_shared_spans(upstream: Models) -> Models:
        with cache_lock:
            if not cache:
                cache["position_spans"] = scratch.materialize(
                    upstream.position_spans, **COMPACT_WRITE_OPTIONS
                )
        return upstream.using(**cache)

    def build_model(name: str) -> ModelResult:
        dep_results = {
            dep: futures[dep].result()
            for dep in _get_dependencies(name, gated) & set(only)
        }
        if any(
            dep_results[dep].status != PUBLISHED
            for dep in ancestors(name) & dep_results.keys()
        ):
            return ModelResult(SKIPPED)
        upstream = _with_written_models(models, dep_results)
        if name in _NON_INLINED_MODELS and _NON_INLINED_MODELS <= set(only):
            upstream = with_shared_spans(upstream)

        table = warehouse.table(name)
        merge = MERGES.get(name) if incremental and table.exists() else None
        staged_version = (
            merge(table, upstream) if merge else table.stage(upstream[name])
        )
        staged_df = table.read(staged_version)

        skipped = [
            dep for dep, outcome in dep_results.items() if outcome.status == SKIPPED
        ]
        checks = (
            run_checks(upstream.using(**{name: staged_df}), [name], skipped)
            if gated
            else []
        )
        if blocks(checks):
            return ModelResult(FAILED, staged_df, checks)
        table.publish(staged_version)
        return ModelResult(PUBLISHED, staged_df, checks)

    with scratch, JobPool(models.spark, len(MODEL_NAMES)) as pool:
        for name in MODEL_NAMES:
            if name in only:
                futures[name] = pool.submit(build_model, name)
    outcomes = {name: future.result() for name, future in futures.items()}
    for name, outcome in outcomes.items():
        logger.info("%s: %s", name, outcome.status)
    result = BuildResult(outcomes, _with_written_models(models, outcomes))
    if gated:
        publish_check_results(warehouse, result.checks)
    return result


def publish_check_results(warehouse: Warehouse, checks: list[CheckResult]) -> None:
    """Publish a run's check results as `check_summary` and log any failures."""
    warehouse.table("check_summary").replace(build_summary_df(warehouse.spark, checks))
    for check in checks:
        if check.failures:
            logger.warning("%s of %s: %s, %d failures", *check)
    logger.info("data checks %s", "failed" if blocks(checks) else "passed")


def _get_dependencies(name: str, gated: bool) -> set[str]:
    """Return the models that must finish before `name` is built."""
    if gated:
        return ancestors(name) | get_check_dependencies(name)
    # No model reads these two tables: the pivot reads the feed, and the PnL fact reads the trades.
    return ancestors(name) - {"staged_prices", "daily_positions"}


def _with_written_models(models: Models, outcomes: dict[str, ModelResult]) -> Models:
    return models.using(
        **{name: o.rows for name, o in outcomes.items() if o.rows is not None}
    )
