"""Load delivered records into the store, as an incremental merge or a full refresh.

Each table is updated atomically. A load interrupted between tables is safe to retry: it is identified by its
records and produces the same result as an uninterrupted run. A merge writes only changed rows.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_if, lit, xxhash64

from tillsight.functions.money import money_sum
from tillsight.functions.ratios import coalesce_zero
from tillsight.operators import merge
from tillsight.operators.keys import get_latest_records
from tillsight.operators.periods import Lookback
from tillsight.operators.sieve import prefilter_for_join, anti_join
from tillsight.operators.summaries import (
    union_with_labels,
    combine_columns,
    union_by_name,
)
from tillsight.operators.validation import DERIVED_ORDER_COLUMNS, filter_valid
from tillsight.plans.intake import Intake
from tillsight.plans.rejections import with_load_time, invalid_records, refused_records
from tillsight.plans.snapshots import kpi_entries
from tillsight.runtime.concurrency import run_concurrently
from tillsight.runtime.workspace import stage
from tillsight.schemas import CUSTOMER_FIELDS, ORDER_FIELDS
from tillsight.sources.store import Store, with_order_month
from tillsight.sources.updates import Update
from tillsight.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _LoadResult:
    """The result of a load for one table: the changed rows with their ``action``, and the rejected records."""

    changes: DataFrame
    refusals: DataFrame


def load(
    store: Store, intake: Intake, load_time: datetime, incremental: bool = True
) -> DataFrame:
    """Load a delivery and return the ``inserted``, ``updated`` and ``refused`` counts for customers and orders.

    Customers are loaded first so that their orders in the same delivery are accepted. All rejected input is
    recorded in ``store.rejections``. If ``incremental`` is false, the store's entire contents are replaced.
    """
    load_fn = _merge_tables if incremental else _full_refresh
    customer_result, order_result = load_fn(
        store, intake.staged(keep_derived=False), load_time
    )
    log.info("Loaded the delivery into %s as of %s.", store.path, load_time)
    row_count = F.count("*").alias("total_rows")
    revenue = coalesce_zero(money_sum("total_amount")).alias("total_revenue")
    return union_with_labels(
        "entity",
        customers=_summarise_load(
            customer_result, store.customers.read().agg(row_count)
        ),
        orders=_summarise_load(
            order_result, store.orders.read().agg(row_count, revenue)
        ),
    )


def upsert_customers(
    store: Store, validated_df: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert validated customer records and return the merged table with each row's ``action``."""
    validated_df = stage(validated_df)
    update = _build_update(store, load_time, customers=validated_df)
    result = _compute_customer_changes(store, update, filter_valid(validated_df))
    _finalise_load(
        store,
        update,
        store.customers,
        result,
        invalid_records(validated_df, "customers"),
    )
    return merge.with_merge_action(
        store.customers.read(), result.changes, "customer_id", update.time
    )


def upsert_orders(
    store: Store, validated_df: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert validated order records and return the merged table with each row's ``action``."""
    validated_df = stage(validated_df.drop(*DERIVED_ORDER_COLUMNS))
    update = _build_update(store, load_time, orders=validated_df)
    result = _compute_order_changes(
        store, update, filter_valid(validated_df), store.customers.read()
    )
    _finalise_load(
        store, update, store.orders, result, invalid_records(validated_df, "orders")
    )
    merged_df = store.orders.read().select(*ORDER_FIELDS, "created_at", "updated_at")
    return merge.with_merge_action(merged_df, result.changes, "order_id", update.time)


def table_stats(store: Store) -> DataFrame:
    """Return the row count of each table in the store."""
    return _row_counts(
        "table", {name: table.read() for name, table in store.tables.items()}
    )


def verify_store(store: Store, as_of: datetime) -> None:
    """Raise unless the required tables exist and the four KPIs run on them. Log table and KPI row counts."""
    store.require("customers", "orders", "kpi_summary")
    table_counts, kpi_counts = run_concurrently(
        store.spark,
        lambda: dict(table_stats(store).collect()),
        lambda: dict(_row_counts("kpi", kpi_entries(store, Lookback(as_of))).collect()),
    )
    log.info(
        "Verified the store at %s. Rows per table: %s. Entries per KPI: %s.",
        store.path,
        table_counts,
        kpi_counts,
    )


def _build_update(
    store: Store, load_time: datetime, **validated_dfs: DataFrame
) -> Update:
    """Build the update that merges staged records, keyed by table name. It is identified by a hash of the records."""
    hashes_df = union_by_name(
        df.select(xxhash64("*").alias("hash")) for df in validated_dfs.values()
    )
    count, digest = hashes_df.agg(F.count("*"), bit_xor("hash")).first()
    tables = [store.tables[name] for name in (*validated_dfs, "rejections")]
    update = Update(
        f"merge of {count} {' and '.join(validated_dfs)}, {digest}", load_time, *tables
    )
    if update.is_complete and update.time != load_time:
        update.start_anew()
    return update


def _merge_tables(
    store: Store, intake: Intake, load_time: datetime
) -> tuple[_LoadResult, _LoadResult]:
    """Write the customers while computing the order changes, then write the orders."""
    update = _build_update(
        store,
        load_time,
        customers=intake.checked_customers,
        orders=intake.checked_orders,
    )
    customer_result = _compute_customer_changes(store, update, intake.customers)
    unchanged_df = anti_join(
        update.before(store.customers).read(), customer_result.changes, "customer_id"
    )
    _, order_result = run_concurrently(
        store.spark,
        lambda: _write(update, store.customers, customer_result),
        lambda: _compute_order_changes(
            store,
            update,
            intake.orders,
            union_by_name([unchanged_df, customer_result.changes]),
        ),
    )
    _finalise_load(
        store,
        update,
        store.orders,
        order_result,
        intake.rejections,
        customer_result.refusals,
    )
    return customer_result, order_result


def _compute_customer_changes(
    store: Store, update: Update, incoming_df: DataFrame
) -> _LoadResult:
    existing_df = update.before(store.customers).read()
    evaluated_df = merge.check_customer_constraints(incoming_df, existing_df)
    affected_df = prefilter_for_join(existing_df, incoming_df, "customer_id")
    changes_df = stage(
        merge.compute_upserts(
            affected_df,
            _prepare_customer_rows(evaluated_df, update.time),
            "customer_id",
        )
    )
    return _LoadResult(changes_df, refused_records(evaluated_df, "customers"))


def _compute_order_changes(
    store: Store, update: Update, incoming_df: DataFrame, customers_df: DataFrame
) -> _LoadResult:
    evaluated_df = merge.check_order_constraints(incoming_df, customers_df)
    affected_df = prefilter_for_join(
        update.before(store.orders).read(), incoming_df, "order_id"
    )
    changes_df = stage(
        merge.compute_upserts(
            affected_df,
            _prepare_order_rows(evaluated_df, update.time),
            "order_id",
            "order_month",
        )
    )
    return _LoadResult(changes_df, refused_records(evaluated_df, "orders"))


def _write(update: Update, table: VersionedTable, result: _LoadResult) -> None:
    update.once(
        table.upsert,
        merge.drop_change_metadata(result.changes),
        merge.get_replaced_keys(result.changes, table.key),
    )


def _finalise_load(
    store: Store,
    update: Update,
    table: VersionedTable,
    result: _LoadResult,
    *rejection_dfs: DataFrame,
) -> None:
    """Write a load's last table while appending its rejected records and ``rejection_dfs`` to the rejections table."""
    all_rejections_df = with_load_time(
        union_by_name([*rejection_dfs, result.refusals]), update.time
    )
    run_concurrently(
        store.spark,
        lambda: _write(update, table, result),
        lambda: update.once(store.rejections.append, all_rejections_df),
    )


def _full_refresh(
    store: Store, intake: Intake, load_time: datetime
) -> tuple[_LoadResult, _LoadResult]:
    customers_df = merge.check_customer_constraints(
        intake.customers, store.customers.read().limit(0)
    )
    store.customers.replace(_prepare_customer_rows(customers_df, load_time), update={})
    orders_df = merge.check_order_constraints(intake.orders, store.customers.read())
    rejected_customers_df = refused_records(customers_df, "customers")
    rejected_orders_df = refused_records(orders_df, "orders")
    all_rejections_df = union_by_name(
        [intake.rejections, rejected_customers_df, rejected_orders_df]
    )
    run_concurrently(
        store.spark,
        lambda: store.orders.replace(
            _prepare_order_rows(orders_df, load_time), update={}
        ),
        lambda: store.rejections.replace(
            with_load_time(all_rejections_df, load_time), update={}
        ),
        store.kpi_summary.clear,
        store.kpi_entries.clear,
    )
    verify_store(store, load_time)
    insert_action = {"action": lit("inserted")}
    return (
        _LoadResult(
            store.customers.read().withColumns(insert_action), rejected_customers_df
        ),
        _LoadResult(store.orders.read().withColumns(insert_action), rejected_orders_df),
    )


def _prepare_customer_rows(evaluated_df: DataFrame, load_time: datetime) -> DataFrame:
    return merge.with_audit_timestamps(
        merge.filter_accepted(evaluated_df).select(*CUSTOMER_FIELDS), load_time
    )


def _prepare_order_rows(evaluated_df: DataFrame, load_time: datetime) -> DataFrame:
    latest_df = get_latest_records(
        merge.filter_accepted(evaluated_df), "order_id", ORDER_FIELDS
    )
    return with_order_month(merge.with_audit_timestamps(latest_df, load_time))


def _summarise_load(result: _LoadResult, totals_df: DataFrame) -> DataFrame:
    actions_df = result.changes.select("action").union(
        result.refusals.select(lit("refused"))
    )
    counts = [
        count_if(col("action") == action).alias(action)
        for action in ("inserted", "updated", "refused")
    ]
    return combine_columns(actions_df.agg(*counts), totals_df)


def _row_counts(label_col: str, tables: dict[str, DataFrame]) -> DataFrame:
    return union_with_labels(
        label_col,
        **{
            name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
        },
    )
