"""Incrementally load daily customer and order files into the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, collect_set, size, when

from tillsight.operators.keys import arrival_order, get_latest_records
from tillsight.operators.merge import UNKNOWN_CUSTOMER, filter_accepted, filter_refused
from tillsight.operators.sieve import prefilter_for_join
from tillsight.operators.skew import skew_aware_left_join
from tillsight.operators.summaries import nest_as_struct, union_by_name
from tillsight.operators.tenures import NEVER, is_assigned_on, resolve_daily_claims
from tillsight.plans.intake import Intake
from tillsight.plans.rejections import with_load_time, refused_records
from tillsight.runtime.concurrency import run_concurrently
from tillsight.runtime.workspace import stage
from tillsight.schemas import (
    CUSTOMERS,
    ORDER_FIELDS,
    ORDERS,
    STORED_CUSTOMERS,
    STORED_ORDERS,
)
from tillsight.sources.store import Store, with_order_month
from tillsight.sources.tables import create_empty_df
from tillsight.sources.updates import Update, get_last_update_name
from tillsight.sources.versioned import VersionedTable
from tillsight.streaming.job import StreamJob
from tillsight.streaming.journal import Replay


class DailyDropLoader(StreamJob):
    """Ingest streams of CSV and XML files into a store, as if each delivery day were loaded in sequence.

    Each day's customers are merged first, subject to the key constraints, followed by its orders. Rejected records
    have no effect, so no customer is lost and mobile numbers stay unique. The result is independent of batching:
    the customer and order journals let a late-arriving file roll back and replay all days from its delivery day
    onward. Once another load writes to the store, earlier days are finalized and later files start from that state.

    Invalid files and records go to the store's ``rejections``, as do key violations from finalized days.
    ``created_at`` and ``updated_at`` are the delivery times of the records that first and last wrote a row.
    """

    def __init__(self, customer_files: DataFrame, order_files: DataFrame, store: Store):
        files = union_by_name(
            [
                nest_as_struct(customer_files, "customer"),
                nest_as_struct(order_files, "order"),
            ]
        )
        super().__init__(files, f"{store.path}/daily_drops")
        self.store = store
        self._file_id = _file_id_column(order_files)
        self.customer_journal = self._journal(
            "customer_journal", customer_files, CUSTOMERS, STORED_CUSTOMERS
        )
        self.order_journal = self._journal(
            "order_journal", order_files, ORDERS, f"{STORED_ORDERS}, {self._file_id}"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        store, journals = self.store, (self.customer_journal, self.order_journal)
        store.refresh()
        update = self._update(
            batch_id, store.customers, store.orders, store.rejections, *journals
        )
        files = [
            batch.filter(col(source).isNotNull()).select(f"{source}.*")
            for source in ("customer", "order")
        ]
        intake = Intake.from_files(*files).staged(keep_derived=False)

        rejections, journals = intake.rejections, [
            update.before(journal) for journal in journals
        ]
        snapshots = update.before(store.customers), update.before(store.orders)
        last_updates = {
            get_last_update_name(table) for table in (*journals, *snapshots)
        }
        if should_finalize := len(last_updates) > 1:
            rejections = union_by_name([rejections, _get_rejections(*journals)])
            journals = [journal.at(0) for journal in journals]
        run_concurrently(
            self.spark,
            lambda: self._take_in(
                update, *self._replays(update, intake, *journals), should_finalize
            ),
            lambda: update.once(
                store.rejections.append, with_load_time(rejections, update.time)
            ),
        )

    def result(self) -> DataFrame:
        return self._with_file_id(self.store.orders).select(*ORDER_FIELDS, "file_id")

    def refusals(self) -> DataFrame:
        """Return otherwise valid records that currently violate a key constraint, in the store's rejections format."""
        return _get_rejections(self.customer_journal, self.order_journal)

    def _journal(
        self, name: str, files: DataFrame, fields: str, stored_schema: str
    ) -> VersionedTable:
        lineage_fields = f"{_file_id_column(files)}, record_id bigint, source_file string, delivered_at timestamp_ntz"
        outcome_fields = (
            f"refusal string, has_won boolean, former struct<{stored_schema}>"
        )
        return self._table(
            name,
            f"{fields}, {lineage_fields}, day string, {outcome_fields}",
            partition_by="day",
        )

    def _replays(
        self,
        update: Update,
        intake: Intake,
        customer_journal: VersionedTable,
        order_journal: VersionedTable,
    ) -> tuple[Replay, Replay]:
        day = col("delivered_at").cast("date").cast("string")
        customers = intake.customers.withColumn("day", day)
        orders = intake.orders.withColumn("day", day)
        first_day = (
            union_by_name([customers, orders]).agg(F.min("day")).first()[0] or NEVER
        )
        return (
            Replay(
                update.before(self.store.customers).read(),
                "customer_id",
                customer_journal,
                customers,
                first_day,
            ),
            Replay(
                self._with_file_id(update.before(self.store.orders)),
                "order_id",
                order_journal,
                orders,
                first_day,
            ),
        )

    def _take_in(
        self, update: Update, customers: Replay, orders: Replay, should_finalize: bool
    ) -> None:
        """Write customers while computing the order changes, then write the orders once both have finished."""
        candidates, assignments = _validate_customers(customers)

        def write_customers() -> None:
            rejections = filter_refused(candidates).select(
                "file_id", "record_id", "refusal"
            )
            validated = customers.records.join(
                rejections, ["file_id", "record_id"], "left"
            )
            rows, replaced, entries = customers.outcome(
                validated, filter_accepted(candidates)
            )
            update.once(self.store.customers.upsert, rows, replaced)
            update.once(
                self.customer_journal.replace,
                entries,
                partitions=None if should_finalize else customers.days,
            )

        def prepare_orders() -> tuple[DataFrame, DataFrame, DataFrame]:
            validated = _validate_orders(orders.records, customers.opening, assignments)
            return orders.outcome(validated, filter_accepted(validated))

        _, (rows, replaced, entries) = run_concurrently(
            self.spark, write_customers, prepare_orders
        )
        run_concurrently(
            self.spark,
            lambda: update.once(
                self.store.orders.upsert,
                with_order_month(rows),
                with_order_month(replaced),
            ),
            lambda: update.once(
                self.order_journal.replace,
                entries,
                partitions=None if should_finalize else orders.days,
            ),
        )

    def _with_file_id(self, orders: VersionedTable) -> DataFrame:
        """Read the orders with the ``file_id`` that last wrote each, or null for orders from other loads."""
        return union_by_name(
            [orders.read(), create_empty_df(self.spark, self._file_id)]
        )


def _validate_customers(replay: Replay) -> tuple[DataFrame, DataFrame]:
    """Return the latest record per customer and day with its ``refusal``, and the mobile number assignment periods."""
    records = replay.records
    by_id, by_mobile = (
        prefilter_for_join(replay.opening, records, key).join(
            records.select(key).distinct(), key, "left_semi"
        )
        for key in ("customer_id", "mobile_number")
    )
    return resolve_daily_claims(
        get_latest_records(records, ["customer_id", "day"]),
        stage(by_id.unionByName(by_mobile).distinct()),
    )


def _validate_orders(
    records: DataFrame, initial_customers: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return all records, setting ``refusal`` where the mobile number was unassigned at the end of that day.

    Only mobile numbers with unassigned days are joined back to the records.
    """
    known_mobiles = prefilter_for_join(
        initial_customers, records, "mobile_number"
    ).select("mobile_number", "customer_id")
    # A number with no assignment periods is unchanged by these days: it is assigned on all of them or on none.
    was_assigned = col("customer_id").isNotNull()
    unassigned_days = F.filter(
        "days", lambda day: ~coalesce(is_assigned_on(col("tenures"), day), was_assigned)
    )
    unassigned_mobiles = stage(
        records.groupBy("mobile_number")
        .agg(collect_set("day").alias("days"))
        .join(known_mobiles, "mobile_number", "left")
        .join(assignments, "mobile_number", "left")
        .select("mobile_number", unassigned_days.alias("free_days"))
        .filter(size("free_days") > 0)
    )
    rejection_reason = when(
        array_contains("free_days", col("day")), UNKNOWN_CUSTOMER
    ).alias("refusal")
    return skew_aware_left_join(
        records, unassigned_mobiles, "mobile_number", spread_by=arrival_order(records)
    ).select(*records.columns, rejection_reason)


def _get_rejections(
    customer_journal: VersionedTable, order_journal: VersionedTable
) -> DataFrame:
    customer_rejections = refused_records(customer_journal.read(), "customers")
    return customer_rejections.unionByName(
        refused_records(order_journal.read(), "orders")
    )


def _file_id_column(files: DataFrame) -> str:
    """Return the DDL for the ``file_id`` column, whose type depends on the source."""
    return f"file_id {files.schema['file_id'].dataType.simpleString()}"
