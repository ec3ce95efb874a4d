"""Monitor whether each daily drop meets its SLA: valid orders from the previous day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_diff, when

from tillsight.operators.validation import validate_orders
from tillsight.streaming.job import StreamJob


class DropFreshness(StreamJob):
    """Count rejected, on-time, late and early records per drop date. Streaming state is one row per day."""

    output_mode = "complete"

    def __init__(self, order_feed: DataFrame, folder: str):
        delay = when(
            col("is_valid"), date_diff("drop_date", col("order_date_time").cast("date"))
        )
        metrics = (
            validate_orders(order_feed)
            .groupBy("drop_date")
            .agg(
                count("*").alias("total_records"),
                count_if(~col("is_valid")).alias("rejected_records"),
                count_if(delay == 1).alias("on_time_records"),
                count_if(delay > 1).alias("late_records"),
                count_if(delay < 1).alias("early_records"),
                F.max(delay).alias("max_delay_days"),
            )
        )
        super().__init__(metrics, folder)
        self.drops = self._table("drops", metrics.schema.toDDL())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.drops.replace(batch)

    def result(self) -> DataFrame:
        return self.drops.read()
