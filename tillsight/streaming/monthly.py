"""Incrementally aggregates monthly orders and revenue, with corrections replacing previously counted values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, zeroifnull

from tillsight.functions.times import month_label
from tillsight.operators.sieve import prefilter_for_join
from tillsight.operators.validation import validate_orders, filter_valid
from tillsight.runtime.workspace import stage
from tillsight.schemas import MONEY_DECIMAL_TYPE
from tillsight.streaming.corrections import upsert_orders
from tillsight.streaming.job import StreamJob

_MONTHLY_TRENDS_SCHEMA = f"period string, order_count bigint, total_revenue {MONEY_DECIMAL_TYPE}, unique_customers bigint"


class MonthlyTrends(StreamJob):
    """Aggregates order count, revenue and unique buyers per month, using the latest record for each order.

    Spark's streaming aggregations do not support retractions, so the job stores each order's latest record and
    each buyer's monthly order count. It writes only the rows that a batch changes and applies the deltas to the
    monthly totals.
    """

    def __init__(self, order_feed: DataFrame, folder: str):
        period = month_label(col("order_date_time")).alias("period")
        columns = "order_id", "record_id", period, "mobile_number", "total_amount"
        orders = filter_valid(validate_orders(order_feed)).select(*columns)
        super().__init__(orders, folder)
        self.orders = self._table("orders", orders.schema, key="order_id")
        self.buyers = self._table(
            "buyers", "buyer_month string, orders bigint", key="buyer_month"
        )
        self.months = self._table("months", _MONTHLY_TRENDS_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        update = self._update(batch_id, self.orders, self.buyers, self.months)
        changes = stage(
            _compute_buyer_changes(
                upsert_orders(update, self.orders, batch),
                update.before(self.buyers).read(),
            )
        )
        had_orders = col("former_orders") > 0
        has_orders = col("orders") > 0
        order_counts = changes.filter(has_orders).select("buyer_month", "orders")
        update.once(self.buyers.upsert, order_counts, changes.filter(had_orders))

        previous_totals = update.before(self.months).read()
        deltas = changes.select(
            "period",
            "added",
            "spent",
            has_orders.cast("bigint") - had_orders.cast("bigint"),
        )
        agg_exprs = (
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in previous_totals.dtypes[1:]
        )
        monthly_totals = previous_totals.union(deltas).groupBy("period").agg(*agg_exprs)
        update.once(self.months.replace, monthly_totals.filter("order_count > 0"))

    def result(self) -> DataFrame:
        return self.months.read().withColumn(
            "total_revenue", col("total_revenue").cast("double")
        )


def _compute_buyer_changes(order_changes: DataFrame, buyers: DataFrame) -> DataFrame:
    """Return order and revenue deltas (``added``, ``spent``) and old and new order counts per changed buyer-month."""
    keyed_changes = order_changes.withColumn(
        "buyer_month", concat_ws(" ", "period", "mobile_number")
    )
    signed_amount = (col("total_amount") * col("sign")).cast(MONEY_DECIMAL_TYPE)
    deltas = keyed_changes.groupBy("buyer_month", "period").agg(
        F.sum("sign").alias("added"), F.sum(signed_amount).alias("spent")
    )
    previous_count = zeroifnull("orders")
    joined_df = deltas.join(
        prefilter_for_join(buyers, keyed_changes, "buyer_month"), "buyer_month", "left"
    )
    return joined_df.withColumns(
        {"former_orders": previous_count, "orders": previous_count + col("added")}
    )
