"""Ingestion, the first step of every job: parse and validate input files or feeds."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tillsight.operators.enrichment import customers_by_mobile
from tillsight.operators.summaries import union_with_labels
from tillsight.operators.validation import (
    DERIVED_ORDER_COLUMNS,
    validate_customers,
    validate_orders,
    error_counts,
    filter_valid,
)
from tillsight.plans.rejections import invalid_records
from tillsight.runtime.concurrency import run_concurrently
from tillsight.runtime.workspace import stage
from tillsight.sources.customer_csv import split_customer_files
from tillsight.sources.order_xml import split_order_files
from tillsight.sources.tables import UnreadableInputError


@dataclass(frozen=True)
class Intake:
    """The validated customer and order records of one delivery."""

    checked_customers: DataFrame
    checked_orders: DataFrame
    is_staged: bool = False

    @classmethod
    def from_files(
        cls, customer_files_df: DataFrame, order_files_df: DataFrame
    ) -> "Intake":
        """Parse and validate whole CSV and XML files, as read by ``sources.deliveries``."""
        tasks = partial(split_customer_files, customer_files_df), partial(
            split_order_files, order_files_df
        )
        return cls.from_records(*run_concurrently(order_files_df.sparkSession, *tasks))

    @classmethod
    def from_records(
        cls, raw_customers_df: DataFrame, raw_orders_df: DataFrame
    ) -> "Intake":
        """Validate records that are already split into string fields."""
        return cls(validate_customers(raw_customers_df), validate_orders(raw_orders_df))

    def staged(self, keep_derived: bool = True) -> "Intake":
        """Return a staged intake, so that repeated reads do not parse and validate the records again."""
        if self.is_staged:
            return self
        orders_df = (
            self.checked_orders
            if keep_derived
            else self.checked_orders.drop(*DERIVED_ORDER_COLUMNS)
        )
        staged_dfs = run_concurrently(
            self.spark, lambda: stage(self.checked_customers), lambda: stage(orders_df)
        )
        return Intake(*staged_dfs, is_staged=True)

    def tally(self, *group_cols: str) -> DataFrame:
        """Count valid records, invalid records and rejected files by ``source`` and any ``group_cols``."""
        is_record = col("record_id").isNotNull()
        is_valid = col("is_valid")
        counts = (
            count_if(is_valid).alias("valid_records"),
            count_if(is_record & ~is_valid).alias("invalid_records"),
            count_if(~is_record).alias("faulty_files"),
        )
        return union_with_labels(
            "source",
            customers=self.checked_customers.groupBy(*group_cols).agg(*counts),
            orders=self.checked_orders.groupBy(*group_cols).agg(*counts),
        )

    def require_records(self) -> "Intake":
        """Raise if either source has no valid records, for example because its files have the wrong format."""
        for source, validated_df in (
            ("customer", self.checked_customers),
            ("order", self.checked_orders),
        ):
            if filter_valid(validated_df).isEmpty():
                errors = (
                    dict(error_counts(validated_df).collect())
                    or "none, as there are no records"
                )
                raise UnreadableInputError(
                    f"The {source} files hold no valid record. Errors: {errors}."
                )
        return self

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrames."""
        return self.checked_orders.sparkSession

    @property
    def customers(self) -> DataFrame:
        """The valid customer records."""
        return filter_valid(self.checked_customers)

    @property
    def orders(self) -> DataFrame:
        """The valid order records."""
        return filter_valid(self.checked_orders)

    @property
    def customers_by_mobile(self) -> DataFrame:
        """The latest valid customer record for each mobile number."""
        return customers_by_mobile(self.customers)

    @property
    def rejections(self) -> DataFrame:
        """The rejected files and invalid records from both sources."""
        invalid_customers_df = invalid_records(self.checked_customers, "customers")
        return invalid_customers_df.unionByName(
            invalid_records(self.checked_orders, "orders")
        )
