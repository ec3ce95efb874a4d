"""Input tables and default as-of times for the named queries."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillsight.kpis.buyers import buyer_totals
from tillsight.operators.enrichment import (
    customers_by_mobile,
    with_known_customer,
    with_customer,
)
from tillsight.operators.periods import Lookback
from tillsight.operators.validation import (
    validate_customers,
    validate_orders,
    filter_valid,
)
from tillsight.plans.intake import Intake
from tillsight.runtime.sizes import repartition_if_needed
from tillsight.runtime.workspace import new_folder_path, stage
from tillsight.sources.store import Store, is_store
from tillsight.sources.tables import read_table

# The morning after the last stored order, and the morning of the last file drop.
STORE_AS_OF = datetime(2025, 4, 1, 6)
DROPS_AS_OF = datetime(2025, 10, 1, 6)
STORE_PERIOD = Lookback(STORE_AS_OF, days=30)
DROPS_PERIOD = Lookback(DROPS_AS_OF, days=30)


@dataclass(frozen=True)
class ShopTables:
    """Provides the raw tables of a data folder and the derived DataFrames that queries build on.

    The folder may also be a store, in which case the stored customers and orders are read from it.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name, without transformations."""
        return read_table(self.spark, self.folder, name)

    def checked_customers(self) -> DataFrame:
        """Return the customer feed with validation results."""
        return validate_customers(self.table("customer_feed"))

    def checked_orders(self) -> DataFrame:
        """Return the order feed with validation results."""
        return validate_orders(
            repartition_if_needed(self.table("order_feed"), "record_id")
        )

    def feed_customers(self) -> DataFrame:
        """Return the latest valid customer feed record for each mobile number."""
        return customers_by_mobile(filter_valid(self.checked_customers()))

    def feed_orders(self) -> DataFrame:
        """Return the valid records of the order feed."""
        return filter_valid(self.checked_orders())

    def recent_feed_orders(self, period: Lookback) -> DataFrame:
        """Return the valid order feed records dated on or after the period's first day."""
        return filter_valid(
            validate_orders(self.table("order_feed"), since=period.first_midnight)
        )

    def feeds(self) -> Intake:
        """Return both feeds with validation results."""
        return Intake(self.checked_customers(), self.checked_orders())

    def files(self) -> Intake:
        """Parse and validate the records of the delivered files."""
        return Intake.from_files(
            self.table("customer_files"), self.table("order_files")
        )

    def customers(self) -> DataFrame:
        """Read the stored customers."""
        return (
            self._store.customers.read()
            if self._store
            else self.table("stored_customers")
        )

    def orders(self) -> DataFrame:
        """Read the stored orders."""
        return self._store.orders.read() if self._store else self.table("stored_orders")

    def buyers(self) -> DataFrame:
        """Return stored order totals per mobile number, with customer details where available."""
        return with_customer(buyer_totals(self.orders()), self.customers())

    def known_buyers(self) -> DataFrame:
        """Return the order totals of every stored customer with orders."""
        return with_known_customer(buyer_totals(self.orders()), self.customers())

    def recent_buyers(self, period: Lookback, *columns: str) -> DataFrame:
        """Stage the period's stored order totals per mobile number, keeping only ``columns`` and ``total_spent``."""
        return stage(
            buyer_totals(period.select(self.orders())).select(*columns, "total_spent")
        )

    def store_copy(self, path: str | None) -> Store:
        """Return a writable store seeded with the stored tables."""
        return Store(
            self.spark,
            path or new_folder_path(self.spark, "store"),
            self.customers(),
            self.orders(),
        )

    @cached_property
    def _store(self) -> Store | None:
        return (
            Store(self.spark, self.folder)
            if is_store(self.spark, self.folder)
            else None
        )
