"""Intermediate results shared by the KPIs in a report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, inline

from tillsight.kpis import regional, repeat, spending, trends
from tillsight.kpis.buyers import (
    buyer_totals,
    buyer_totals_with_months,
    combined_figures,
)
from tillsight.operators.enrichment import fill_unknown_customer_details, with_customer
from tillsight.operators.periods import Lookback
from tillsight.runtime.concurrency import shared_property
from tillsight.runtime.workspace import stage, stage_summary


@dataclass(frozen=True)
class Analysis:
    """Lazily computed, staged metrics over all orders, including those with no matching customer.

    ``customers`` has one row per mobile number. Buyer, monthly and regional metrics share one scan of the orders.
    Top customers, controlled by ``lookback`` and ``top_n``, rescan the recent orders, so stage expensive inputs.
    """

    customers: DataFrame
    orders: DataFrame
    lookback: Lookback
    top_n: int = 10

    def __post_init__(self) -> None:
        if self.top_n < 0:
            raise ValueError(
                f"The length of a top list cannot be negative: {self.top_n}"
            )

    @shared_property
    def buyers(self) -> DataFrame:
        """Lifetime and monthly totals per mobile number, with customer details where available."""
        return stage(
            with_customer(buyer_totals_with_months(self.orders), self.customers)
        )

    @shared_property
    def plain_buyers(self) -> DataFrame:
        """``buyers`` without the monthly breakdown, which halves the cost for reports without seasonality."""
        return stage(with_customer(buyer_totals(self.orders), self.customers))

    @shared_property
    def repeat_customers(self) -> DataFrame:
        """Buyers with more than one order, ranked by spend."""
        return repeat.repeat_customers_by_spend(self.buyers)

    @shared_property
    def months(self) -> DataFrame:
        """Metrics aggregated by month."""
        return stage_summary(trends.monthly_trends_from_partials(self._cells))

    @shared_property
    def regions(self) -> DataFrame:
        """Metrics aggregated by region."""
        return stage_summary(regional.regional_revenue(self.buyers))

    @property
    def region_months(self) -> DataFrame:
        """Revenue and order count per region and month."""
        return self._cells.selectExpr(
            "region", "month", "total_spent AS revenue", "order_count AS orders"
        )

    @shared_property
    def recent_buyers(self) -> DataFrame:
        """Spending profile for each mobile number with orders in the lookback period."""
        profiles_df = spending.spending_profiles(self.lookback.select(self.orders))
        return stage(
            fill_unknown_customer_details(with_customer(profiles_df, self.customers))
        )

    @shared_property
    def top_customers(self) -> DataFrame:
        """The ``top_n`` recent buyers by spend."""
        return stage_summary(spending.top_spenders(self.recent_buyers, self.top_n))

    @shared_property
    def spend_at(self) -> dict[int, float]:
        """Spend percentiles across recent buyers."""
        return spending.spend_percentiles(self.recent_buyers)

    @shared_property
    def _cells(self) -> DataFrame:
        """Order metrics and buyer count per region and month."""
        monthly_df = fill_unknown_customer_details(self.buyers).select(
            "region", inline("months")
        )
        return stage_summary(
            monthly_df.groupBy("region", "month").agg(
                *combined_figures(), count("*").alias("buyers")
            )
        )
