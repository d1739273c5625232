"""Configuration shared by all jobs."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Shared job settings. Changing the start date or report currencies requires a full refresh.

    Attributes:
        start_date: First date of the calendar and of the market data to read.
        report_currencies: Currencies other than USD that prices are converted to.
        lookback_days: Number of days before the latest stored date that a merge reprocesses.
        restatement_check_days: Number of days of stored price history to compare with the feed.
    """

    start_date: date = date(2025, 1, 1)
    report_currencies: tuple[str, ...] = ("EUR", "GBP")
    lookback_days: int = 30
    restatement_check_days: int = 90

    def __post_init__(self) -> None:
        currencies = self.report_currencies
        if (
            not currencies
            or len(set(currencies)) < len(currencies)
            or "USD" in currencies
        ):
            raise ValueError(
                "report_currencies must list distinct currencies other than USD"
            )
        if min(self.lookback_days, self.restatement_check_days) < 0:
            raise ValueError(
                "lookback_days and restatement_check_days cannot be negative"
            )
