"""Run all checks of a model or a build, and sum up which pass, warn or block."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.models.graph import MODEL_NAMES, Models
from daymark.operators.frames import create_small_dataframe
from daymark.quality import market, reconciliations, restatements, trades
from daymark.quality.declared import DeclaredCheck, checks_for
from daymark.quality.expectations import ERROR, WARN, get_expectations
from daymark.session import JobPool


class CheckResult(NamedTuple):
    check_name: str
    model: str
    severity: str
    failures: int

    @property
    def status(self) -> str:
        return self.severity if self.failures else "pass"


class Assertion(NamedTuple):
    """A check of `model` that lists its violations. It may need models that aren't upstream."""

    name: str
    model: str
    severity: str
    violations: Callable[[Models], DataFrame]
    also_needs: tuple[str, ...] = ()


ASSERTIONS = (
    Assertion(
        "replay_conflicts",
        "trade_versions",
        ERROR,
        lambda m: trades.replay_conflicts(m.raw_trades),
    ),
    Assertion(
        "version_sequence_breaks",
        "trade_versions",
        ERROR,
        lambda m: trades.version_sequence_breaks(m.trade_versions),
    ),
    Assertion(
        "orphan_trades",
        "trades_current",
        ERROR,
        lambda m: trades.orphan_trades(m.trades_current, m.books, m.prices_daily),
        also_needs=("prices_daily",),
    ),
    Assertion(
        "trades_off_calendar",
        "trades_current",
        ERROR,
        lambda m: trades.trades_off_calendar(m.trades_current, m.trading_days),
        also_needs=("trading_calendar",),
    ),
    Assertion(
        "currency_mismatches",
        "trades_current",
        ERROR,
        lambda m: trades.currency_mismatches(m.trades_current, m.books),
    ),
    Assertion(
        "treasury_reconciliation",
        "treasury_cash",
        ERROR,
        lambda m: reconciliations.treasury_reconciliation(
            m.trades_current, m.treasury_cash, m.trading_days
        ).where("is_break"),
    ),
    Assertion(
        "finance_reconciliation",
        "finance_book_pnl",
        ERROR,
        lambda m: reconciliations.finance_reconciliation(
            m.finance_book_pnl, m.treasury_cash
        ).where("is_break"),
        also_needs=("treasury_cash",),
    ),
    Assertion(
        "risk_share_totals",
        "risk_exposure",
        ERROR,
        lambda m: reconciliations.risk_share_totals(m.risk_exposure).where("is_break"),
    ),
    Assertion(
        "trades_beyond_market",
        "trades_current",
        WARN,
        lambda m: trades.trades_beyond_market(m.trades_current, m.trading_days),
        also_needs=("trading_calendar",),
    ),
    Assertion(
        "price_jumps",
        "prices_filled",
        WARN,
        lambda m: market.price_jumps(m.prices_filled),
    ),
    Assertion(
        "restatements_outside_lookback",
        "prices_daily",
        WARN,
        lambda m: restatements.restatements_outside_lookback(
            m.maintained_prices, m.feed_measures, m.settings
        ),
    ),
)


def get_check_dependencies(model: str) -> set[str]:
    """The models, other than its upstream ones, that a model's checks read."""
    return {
        name
        for check in ASSERTIONS
        if check.model == model
        for name in check.also_needs
    }


def run_checks(
    models: Models,
    names: Collection[str] = MODEL_NAMES,
    unavailable: Collection[str] = (),
) -> list[CheckResult]:
    """Run the checks of the named models side by side, except those that need an unavailable one.

    Each check is its own Spark job and sends back only its counts.
    """
    expected = get_expectations(models.settings)

    def count_declared(
        check: DeclaredCheck, name: str, subject: Sequence
    ) -> list[tuple[str, int]]:
        return check(models[name], subject).select("severity", "failures").collect()

    def count_violations(check: Assertion) -> list[tuple[str, int]]:
        return (
            check.violations(models).agg(F.lit(check.severity), F.count("*")).collect()
        )

    with JobPool(models.spark) as pool:
        running = [
            (check.name, check.model, pool.submit(count_violations, check))
            for check in ASSERTIONS
            if check.model in names and set(check.also_needs).isdisjoint(unavailable)
        ]
        running += [
            (check.__name__, name, pool.submit(count_declared, check, name, subject))
            for name in names
            for check, subject in checks_for(expected[name]).items()
        ]
    failures = Counter()
    for check_name, model, counts in running:
        for severity, count in counts.result():
            failures[check_name, model, severity] += count
    return [CheckResult(*check, count) for check, count in failures.items()]


def blocks(results: Iterable[CheckResult]) -> bool:
    """The overall verdict: any error fails, warnings never do."""
    return any(result.status == ERROR for result in results)


def build_summary_df(spark: SparkSession, results: Iterable[CheckResult]) -> DataFrame:
    return create_small_dataframe(
        spark,
        ((*result, result.status) for result in results),
        "check_name string, model string, severity string, failures bigint, status string",
    )
