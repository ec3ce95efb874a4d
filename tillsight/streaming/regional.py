"""Incrementally aggregates daily revenue per region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillsight.functions.money import money_sum
from tillsight.operators.enrichment import fill_unknown_customer_details
from tillsight.operators.sieve import prefilter_for_join
from tillsight.operators.validation import validate_orders, filter_valid
from tillsight.runtime.workspace import stage
from tillsight.streaming.job import StreamJob

_DAILY_REVENUE_SCHEMA = "order_date date, region string, total_orders bigint, total_revenue double, total_items bigint"


class DailyRegionalRevenue(StreamJob):
    """Aggregates orders, revenue and items per order date and region, including arbitrarily late records.

    The region lookup is written once from the static ``customers``, on the first batch. Each batch is pre-aggregated
    by mobile number before the join, which a stream-static join would not allow, and then merged into the totals.
    """

    def __init__(self, order_feed: DataFrame, customers: DataFrame, folder: str):
        orders = filter_valid(validate_orders(order_feed)).select(
            "mobile_number",
            col("order_date_time").cast("date").alias("order_date"),
            lit(1).alias("total_orders"),
            col("total_amount").alias("total_revenue"),
            col("sku_count").alias("total_items"),
        )
        super().__init__(orders, folder)
        self.customers, self.days = customers, self._table(
            "days", _DAILY_REVENUE_SCHEMA
        )
        self.regions = self._table("regions", "mobile_number string, region string")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.regions.exists:
            self.regions.replace(self.customers.select("mobile_number", "region"))
        update = self._update(batch_id, self.days)
        previous_totals = update.before(self.days).read()
        buyer_totals = stage(batch.groupBy("mobile_number", "order_date").agg(*_sums()))
        regions = prefilter_for_join(self.regions.read(), buyer_totals, "mobile_number")
        deltas = fill_unknown_customer_details(
            buyer_totals.join(regions, "mobile_number", "left")
        ).select(*previous_totals.columns)
        update.once(
            self.days.replace,
            previous_totals.union(deltas).groupBy("order_date", "region").agg(*_sums()),
        )

    def result(self) -> DataFrame:
        return self.days.read()


def _sums() -> list[Column]:
    agg_funcs = {
        "total_orders": F.sum,
        "total_revenue": money_sum,
        "total_items": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
