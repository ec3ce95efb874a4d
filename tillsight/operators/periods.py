"""Lookback windows for filtering recent orders."""

from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillsight.functions.times import (
    timestamp_ntz_lit,
    format_month_label,
    to_naive_utc,
)


@dataclass(frozen=True)
class Lookback:
    """A window of ``days`` days before ``as_of``. The reference time is required so that reruns are reproducible."""

    as_of: datetime
    days: int = 30

    def __post_init__(self) -> None:
        if self.days < 0:
            raise ValueError(f"The number of days cannot be negative: {self.days}")

    @property
    def cutoff(self) -> datetime:
        """The inclusive start of the rolling window."""
        return to_naive_utc(self.as_of) - timedelta(days=self.days)

    @property
    def first_midnight(self) -> datetime:
        """The inclusive start of the calendar window: 00:00 on the cutoff date."""
        return datetime.combine(self.cutoff, time.min)

    def in_rolling(self, timestamp: Column) -> Column:
        """Check whether a timestamp is at or after the cutoff. There is no upper bound."""
        return timestamp >= timestamp_ntz_lit(self.cutoff)

    def in_calendar(self, timestamp: Column) -> Column:
        """Check whether a timestamp's date is between the cutoff date and the ``as_of`` date, inclusive."""
        return timestamp.between(
            timestamp_ntz_lit(self.first_midnight),
            timestamp_ntz_lit(datetime.combine(to_naive_utc(self.as_of), time.max)),
        )

    def select(self, orders_df: DataFrame) -> DataFrame:
        """Filter orders to the rolling window, pruning older partitions if the table is partitioned by month."""
        if "order_month" in orders_df.columns:
            orders_df = orders_df.filter(
                col("order_month") >= format_month_label(self.cutoff)
            )
        return orders_df.filter(self.in_rolling(col("order_date_time")))

    def flag(self, orders_df: DataFrame) -> DataFrame:
        """Return the orders in either window, with ``in_rolling`` and ``in_calendar`` flags."""
        order_time = col("order_date_time")
        flagged_df = orders_df.withColumns(
            {
                "in_rolling": self.in_rolling(order_time),
                "in_calendar": self.in_calendar(order_time),
            }
        )
        return flagged_df.filter(col("in_rolling") | col("in_calendar"))
