"""Raise an alert for every order that completes a burst of orders from one mobile number."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    floor,
    inline,
    lit,
    struct,
    timestamp_diff,
)

from tillsight.functions.times import timestamp_ntz_lit
from tillsight.operators.ordering import with_running_totals
from tillsight.operators.sieve import prefilter_for_join
from tillsight.operators.skew import skew_aware_left_join
from tillsight.operators.summaries import union_by_name
from tillsight.operators.validation import validate_orders, filter_valid
from tillsight.runtime.workspace import stage
from tillsight.schemas import MONEY_DECIMAL_TYPE
from tillsight.streaming.corrections import upsert_orders
from tillsight.streaming.job import StreamJob

_ALERTS_SCHEMA = (
    "order_id string, mobile_number string, order_date_time timestamp_ntz, window_orders bigint, window_amount double, "
    "cell string"
)


class OrderAlerts(StreamJob):
    """Flag orders whose mobile number has at least ``min_orders`` in the trailing ``window_hours``, bounds inclusive.

    Orders are deduplicated to their latest record, so a correction can raise, change or retract alerts. Each mobile
    number's orders are grouped into time buckets (``cell``) as long as the window. A changed order can only affect
    alerts in its own bucket and the next, so a batch recomputes only those.
    """

    def __init__(
        self,
        order_feed: DataFrame,
        folder: str,
        window_hours: int = 24,
        min_orders: int = 3,
    ):
        if window_hours < 1:
            raise ValueError(
                f"The window must be at least an hour long, not {window_hours}."
            )
        self.window = timedelta(hours=window_hours)
        self.min_orders = min_orders
        fields = (
            "order_id",
            "record_id",
            "mobile_number",
            "order_date_time",
            "total_amount",
        )
        super().__init__(
            filter_valid(validate_orders(order_feed)).select(
                *fields, self._cell().alias("cell")
            ),
            folder,
        )
        self.orders = self._table("orders", self.stream.schema, key="order_id")
        self.alerts = self._table("alerts", _ALERTS_SCHEMA, key="order_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        update = self._update(batch_id, self.orders, self.alerts)
        nearby_buckets = [
            struct(
                self._cell(offset).alias("cell"), lit(offset >= 0).alias("is_redrawn")
            )
            for offset in (-1, 0, 1)
        ]
        affected_buckets = upsert_orders(update, self.orders, batch).select(
            inline(array(*nearby_buckets))
        )
        buckets = stage(
            affected_buckets.groupBy("cell").agg(
                F.max("is_redrawn").alias("is_redrawn")
            )
        )

        def filter_to_buckets(df: DataFrame) -> DataFrame:
            joined = skew_aware_left_join(
                prefilter_for_join(df, buckets, "cell"),
                buckets,
                "cell",
                spread_by="order_id",
            )
            return stage(joined.filter("is_redrawn IS NOT NULL"))

        window_totals = with_window_totals(
            filter_to_buckets(self.orders.read()), self.window
        )
        new_alerts = window_totals.filter(
            col("is_redrawn") & (col("window_orders") >= self.min_orders)
        )
        previous_alerts = update.before(self.alerts).read()
        update.once(
            self.alerts.upsert,
            new_alerts.select(*previous_alerts.columns),
            filter_to_buckets(previous_alerts).filter("is_redrawn"),
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("cell")

    def _cell(self, offset: int = 0) -> Column:
        """Return the key of the order's time bucket, shifted forward by ``offset`` buckets."""
        hours = timestamp_diff(
            "HOUR", timestamp_ntz_lit(datetime.min), col("order_date_time")
        )
        return concat_ws(
            " ",
            "mobile_number",
            floor(hours / (self.window / timedelta(hours=1))) + offset,
        )


def with_window_totals(orders: DataFrame, window: timedelta) -> DataFrame:
    """Add the mobile number's order count and total amount over the trailing window ending at each order.

    Orders are added to running totals at their timestamp and subtracted when the window expires. A sliding window
    frame would put a hot key in a single task and re-aggregate the whole window for every order.
    """
    order_time = col("order_date_time")
    amount = col("total_amount").cast(MONEY_DECIMAL_TYPE)
    deltas = orders.groupBy("mobile_number", order_time).agg(
        count("*").alias("orders"), F.sum(amount).alias("amount")
    )
    expiry = order_time + (window + timedelta.resolution)
    expiry_columns = {
        "order_date_time": expiry,
        "orders": -col("orders"),
        "amount": -col("amount"),
    }
    # Delta rows have a null order ID, so they sort before orders with the same timestamp.
    events = union_by_name([orders, deltas, deltas.withColumns(expiry_columns)])
    sum_columns = {"window_orders": "orders", "window_amount": "amount"}
    totals = with_running_totals(
        events, "mobile_number", "order_date_time", "order_id", **sum_columns
    ).dropna(subset="order_id")
    return totals.select(
        *orders.columns, "window_orders", col("window_amount").cast("double")
    )
