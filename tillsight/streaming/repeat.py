"""Identifies buyers as repeat customers from the drop date of their second order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    get,
    least,
    lit,
    sort_array,
    struct,
)

from tillsight.operators.sieve import prefilter_for_join
from tillsight.operators.summaries import union_by_name
from tillsight.operators.validation import validate_orders, filter_valid
from tillsight.runtime.concurrency import run_concurrently
from tillsight.runtime.workspace import stage
from tillsight.streaming.job import StreamJob

_BUYERS_SCHEMA = "mobile_number string, order_count bigint, first_seen date, first_order_id string, repeat_since date"


class RepeatCustomers(StreamJob):
    """Reports the order count and first two orders' drop dates for each mobile number with multiple distinct orders.

    One table stores the orders seen for each mobile number and another has one row per buyer. A batch writes only
    its new orders and the affected buyers, and executors hold no state between batches.
    """

    def __init__(self, order_feed: DataFrame, folder: str):
        super().__init__(
            filter_valid(validate_orders(order_feed)).select(
                "mobile_number", "order_id", "drop_date"
            ),
            folder,
        )
        self.orders = self._table("orders", "mobile_order string", key="mobile_order")
        self.buyers = self._table("buyers", _BUYERS_SCHEMA, key="mobile_number")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        update = self._update(batch_id, self.orders, self.buyers)
        batch_orders = batch.groupBy("mobile_number", "order_id").agg(
            F.min("drop_date").alias("seen")
        )
        batch_orders = stage(
            batch_orders.withColumn(
                "mobile_order", concat_ws(" ", "mobile_number", "order_id")
            )
        )
        existing_orders = prefilter_for_join(
            update.before(self.orders).read(), batch_orders, "mobile_order"
        )
        buyers = prefilter_for_join(
            update.before(self.buyers).read(), batch_orders, "mobile_number"
        )
        new_orders, affected_buyers = run_concurrently(
            self.spark,
            lambda: stage(
                batch_orders.join(existing_orders, "mobile_order", "left_anti")
            ),
            lambda: stage(
                buyers.join(
                    batch_orders.select("mobile_number").distinct(),
                    "mobile_number",
                    "left_semi",
                )
            ),
        )
        previous_state = affected_buyers.withColumnsRenamed(
            {"first_seen": "seen", "first_order_id": "order_id"}
        )
        order_events = union_by_name(
            [previous_state, batch_orders, new_orders.withColumn("order_count", lit(1))]
        )
        update.once(
            self.orders.upsert, new_orders.select("mobile_order"), new_orders.limit(0)
        )
        update.once(
            self.buyers.upsert, _aggregate_buyers(order_events), affected_buyers
        )

    def result(self) -> DataFrame:
        return self.buyers.read().filter(col("order_count") > 1).drop("first_order_id")


def _aggregate_buyers(order_events: DataFrame) -> DataFrame:
    """Aggregate order events per buyer. ``repeat_since`` is the earliest day with an order other than the first."""
    agg_exprs = F.sum("order_count").alias("order_count"), F.min("repeat_since").alias(
        "repeat_since"
    )
    daily_orders = order_events.groupBy("mobile_number", "seen").agg(
        F.min("order_id").alias("low_id"),
        F.max("order_id").alias("high_id"),
        *agg_exprs
    )
    # The array is bounded to one entry per day, regardless of the mobile number's order count.
    days = sort_array(collect_list(struct("seen", "low_id", "high_id"))).alias("days")
    first_day = col("days")[0]
    repeat_days = F.filter(
        "days",
        lambda day: (day["low_id"] != first_day["low_id"])
        | (day["high_id"] != first_day["low_id"]),
    )
    return (
        daily_orders.groupBy("mobile_number")
        .agg(days, *agg_exprs)
        .select(
            "mobile_number",
            "order_count",
            first_day["seen"].alias("first_seen"),
            first_day["low_id"].alias("first_order_id"),
            least("repeat_since", get(repeat_days, 0)["seen"]).alias("repeat_since"),
        )
    )
