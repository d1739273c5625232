"""Access stored tables by name under the warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from daymark.sources.storage import Folder, scratch_folder
from daymark.sources.tables import Table

# Tables that jobs update by period, mapped to the date column used for monthly partitioning.
_PARTITION_DATE_COLUMNS = {"prices_daily": "trade_date", "stock_history": "trade_date"}


class Warehouse:
    """Catalog of the tables under `path`, by default a scratch folder deleted on application exit.

    No table state is held in memory, so any session that opens the same path sees the same tables.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or scratch_folder(spark))

    def table(self, name: str) -> Table:
        # The price pivot spreads each day across all tasks. `stock_history` inherits the layout
        # of `prices_daily`, so it needs no rebalance.
        rebalance = name == "prices_daily"
        return Table(
            self.spark,
            f"{self.path}/{name}",
            _PARTITION_DATE_COLUMNS.get(name),
            rebalance,
        )

    def has(self, name: str) -> bool:
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read the table's latest published version."""
        return self.table(name).read()

    def names(self) -> list[str]:
        return list(filter(self.has, Folder(self.spark, self.path).names()))

    def register_for_sql(self) -> None:
        """Register the current version of each published table as a temp view for `spark.sql`."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)
