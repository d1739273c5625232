"""Row counts and control totals of published tables, for comparison across runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.decimals import AMOUNT
from daymark.models.graph import MODEL_NAMES
from daymark.operators.frames import create_small_dataframe, union_all
from daymark.sources.warehouse import Warehouse

# The column summed as a control total to detect changed values. Not every model has one.
CONTROL_COLUMNS = {
    "prices_daily": "close_price",
    "stock_history": "close_price_{currency}",
    "trades_current": "signed_quantity",
    "daily_positions": "shares_held",
    "position_pnl": "pnl",
    "treasury_cash": "cash_balance",
    "finance_book_pnl": "pnl",
    "risk_exposure": "shares_held",
}


def control_totals(warehouse: Warehouse, currency: str) -> DataFrame:
    """Return each model's `visible_rows` and `visible_total`; both null if it was never published.

    The stock history is totalled in `currency`, one of the report currencies.
    """

    def compute_totals(name: str) -> DataFrame:
        column = CONTROL_COLUMNS.get(name, "").format(currency=currency.lower())
        total = F.sum(column) if column else F.lit(None)
        return warehouse.read(name).agg(
            F.lit(name).alias("model"),
            F.count("*").alias("visible_rows"),
            total.cast(AMOUNT).alias("visible_total"),
        )

    published = list(filter(warehouse.has, MODEL_NAMES))
    missing = [(name, None, None) for name in MODEL_NAMES if name not in published]
    schema = "model string, visible_rows bigint, visible_total decimal(38,6)"
    return union_all(
        [
            create_small_dataframe(warehouse.spark, missing, schema),
            *map(compute_totals, published),
        ]
    )
