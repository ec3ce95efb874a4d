"""Publishes the top spenders over a rolling window for every daily drop."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from tillsight.functions.times import month_label
from tillsight.operators.validation import validate_orders, filter_valid
from tillsight.runtime.workspace import stage
from tillsight.schemas import MONEY_DECIMAL_TYPE
from tillsight.sources.versioned import collect_partition_values
from tillsight.streaming.job import StreamJob

# The time of day at which a drop's ranking is evaluated.
RANKING_TIME = timedelta(hours=6)

_SPANS_SCHEMA = f"mobile_number string, drop_date date, last_date date, spent {MONEY_DECIMAL_TYPE}, orders bigint, last_month string"
_RANKINGS_SCHEMA = "drop_date date, spend_rank int, mobile_number string, total_spent double, order_count bigint"


class DailyTopSpenders(StreamJob):
    """Ranks the top ``count`` mobile numbers by spend over the preceding ``days``, as known on each drop date.

    A record contributes to rankings from its drop date to the last date whose lookback window includes it.
    Records are aggregated per mobile number and date span, and partitioned by the span's end month, so a
    new drop reads only active spans. A late drop also recomputes the rankings after its date.
    """

    def __init__(
        self, order_feed: DataFrame, folder: str, days: int = 30, count: int = 10
    ):
        last_date = date_add(
            (col("order_date_time") - lit(RANKING_TIME)).cast("date"), days
        )
        orders = filter_valid(validate_orders(order_feed)).withColumn(
            "last_date", least(last_date, _date_literal("9999-12-31"))
        )
        super().__init__(
            orders.select("mobile_number", "drop_date", "last_date", "total_amount"),
            folder,
        )
        self.count = count
        self.spans = self._table("spans", _SPANS_SCHEMA, partition_by="last_month")
        self.lists = self._table("lists", _RANKINGS_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        amount = col("total_amount").cast(MONEY_DECIMAL_TYPE)
        spans = stage(
            batch.groupBy("mobile_number", "drop_date", "last_date").agg(
                F.sum(amount).cast(MONEY_DECIMAL_TYPE).alias("spent"),
                F.count("*").alias("orders"),
            )
        )
        new_dates = {
            date.isoformat() for date in collect_partition_values(spans, "drop_date")
        }
        if not new_dates:
            return
        active_spans = spans.filter("drop_date <= last_date").withColumn(
            "last_month", month_label(col("last_date"))
        )
        all_dates = sorted(
            new_dates.union(self.spans.version.notes.get("drop_dates", []))
        )
        self._update(batch_id, self.spans).once(
            self.spans.append, active_spans, drop_dates=all_dates
        )
        start_date = min(new_dates)
        new_rankings = self._draw_up([date for date in all_dates if date >= start_date])
        self.lists.replace(
            self.lists.read()
            .filter(col("drop_date") < _date_literal(start_date))
            .unionByName(new_rankings)
        )

    def result(self) -> DataFrame:
        return self.lists.read()

    def _draw_up(self, dates: list[str]) -> DataFrame:
        """Compute the rankings for ``dates``, which must be sorted.

        Among mobile numbers with constant spend over the same interval, only the top spenders can rank on any
        day in that interval, so only those are exploded into daily rows.
        """
        spans = self.spans.read(
            {month for month in self.spans.partitions if month >= dates[0][:7]}
        )
        candidates = self._best(
            _compute_spend_intervals(
                spans, _date_literal(dates[0]), _date_literal(dates[-1])
            ),
            "first_day",
            "last_day",
        )
        daily_spend = candidates.withColumn(
            "drop_date", explode(sequence("first_day", "last_day"))
        )
        return self._best(
            daily_spend.filter(col("drop_date").isin(dates)), "drop_date"
        ).drop("first_day", "last_day")

    def _best(self, spend_df: DataFrame, *group_cols: str) -> DataFrame:
        """Return the top spenders in each group. Spark applies the limit within each task before the shuffle."""
        rank = row_number().over(
            Window.partitionBy(*group_cols).orderBy(
                desc("total_spent"), "mobile_number"
            )
        )
        return spend_df.withColumn("spend_rank", rank).filter(
            col("spend_rank") <= self.count
        )


def _compute_spend_intervals(
    spans: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Return each mobile number's spend for every date interval in which its active spans do not change."""
    span_start = greatest("drop_date", start_date)
    span_end = least("last_date", end_date)
    deltas = [
        struct(
            day.alias("day"),
            (col("spent") * sign).alias("spent"),
            (col("orders") * sign).alias("orders"),
        )
        for day, sign in ((span_start, 1), (date_add(span_end, 1), -1))
    ]
    # The number of spans per mobile number is bounded by the date range, regardless of order volume.
    buyer_window = Window.partitionBy("mobile_number").orderBy("day")
    cumulative_window = buyer_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.filter(span_start <= span_end)
        .select("mobile_number", inline(array(*deltas)))
        .select(
            "mobile_number",
            col("day").alias("first_day"),
            date_sub(lead("day").over(buyer_window), 1).alias("last_day"),
            F.sum("spent").over(cumulative_window).cast("double").alias("total_spent"),
            F.sum("orders").over(cumulative_window).alias("order_count"),
        )
        .filter("first_day <= last_day AND order_count > 0")
    )


def _date_literal(date_str: str) -> Column:
    return lit(date_str).cast("date")
