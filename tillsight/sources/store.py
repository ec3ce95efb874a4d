"""The shop's data store: the tables written by loads and read by reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight import schemas
from tillsight.functions.times import month_label
from tillsight.sources.tables import UnreadableInputError, create_empty_df
from tillsight.sources.versioned import VersionedTable, table_exists


class Store:
    """Tables for customers, orders (partitioned by month), KPI snapshots and rejected input, under one folder.

    A new store starts empty or is seeded from the given DataFrames, which must satisfy the key constraints. Seed
    data is never modified: it is copied on the first write to its table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        customers: DataFrame | None = None,
        orders: DataFrame | None = None,
    ):
        customers = (
            create_empty_df(spark, schemas.STORED_CUSTOMERS)
            if customers is None
            else customers
        )
        orders = (
            create_empty_df(spark, schemas.STORED_ORDERS) if orders is None else orders
        )
        self.spark, self.path = spark, path
        self.customers = VersionedTable(
            spark, f"{path}/customers", customers, key="customer_id"
        )
        self.orders = VersionedTable(
            spark,
            f"{path}/orders",
            with_order_month(orders),
            "order_month",
            key="order_id",
        )
        self.kpi_summary = VersionedTable(
            spark, f"{path}/kpi_summary", create_empty_df(spark, schemas.KPI_SUMMARY)
        )
        self.kpi_entries = VersionedTable(
            spark,
            f"{path}/kpi_entries",
            create_empty_df(spark, schemas.KPI_ENTRIES),
            "snapshot",
        )
        self.rejections = VersionedTable(
            spark,
            f"{path}/rejections",
            create_empty_df(spark, schemas.STORED_REJECTIONS),
        )

    @property
    def tables(self) -> dict[str, VersionedTable]:
        """The store's tables, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, VersionedTable)
        }

    def require(self, *names: str) -> "Store":
        """Raise ``UnreadableInputError`` unless all the named tables have been written."""
        missing = [name for name in names if not self.tables[name].exists]
        if missing:
            raise UnreadableInputError(
                f"The store at {self.path} lacks these tables: {', '.join(missing)}."
            )
        return self

    def create_views(self) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def refresh(self) -> None:
        """Refresh all tables to pick up commits made by other jobs since the store was opened."""
        for table in self.tables.values():
            table.refresh()


def is_store(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains a store with an orders table."""
    return table_exists(spark, f"{path}/orders")


def with_order_month(orders: DataFrame) -> DataFrame:
    """Add ``order_month``, the partition column of order tables."""
    return orders.withColumn("order_month", month_label(col("order_date_time")))
