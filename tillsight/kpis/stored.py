"""The store's four main KPIs. Orders with no matching customer are included only in the monthly trends."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsight.kpis import overview, regional, spending, trends
from tillsight.kpis.analysis import Analysis
from tillsight.kpis.buyers import buyer_totals
from tillsight.kpis.repeat import repeat_customers_by_orders
from tillsight.operators.enrichment import with_known_customer
from tillsight.operators.periods import Lookback
from tillsight.operators.summaries import collect_sorted_list, combine_columns
from tillsight.runtime.workspace import stage_summary
from tillsight.schemas import CUSTOMER_FIELDS


@dataclass(frozen=True)
class Kpi:
    """A KPI definition: a ``compute`` function for its full result, and metadata for reading that result.

    ``item`` and ``revenue`` are column names. ``details`` nests all rows of a small result into a single row.
    Results that grow with data volume have no ``details`` and are paginated by the column named in ``rank``.
    """

    compute: Callable[[Analysis], DataFrame]
    item: str
    revenue: str
    details: Callable[[DataFrame], DataFrame] | None = None
    rank: str | None = None

    def entries(self, df: DataFrame) -> DataFrame:
        """Project the KPI result to ``item``, ``order_count`` and ``revenue``."""
        return overview.entries(df, self.item, revenue=self.revenue)


def top_stored_spenders(
    customers: DataFrame, orders: DataFrame, lookback: Lookback, limit: int = 10
) -> DataFrame:
    """Return the top known customers, ranked by spend in the lookback period."""
    buyers = with_known_customer(buyer_totals(lookback.select(orders)), customers)
    metric_columns = ("order_count", "total_spent", "avg_order_value", "last_order")
    return spending.top_spenders(buyers, limit).select(
        "spend_rank", *CUSTOMER_FIELDS, *metric_columns
    )


def _known_buyers(analysis: Analysis) -> DataFrame:
    return analysis.plain_buyers.filter(col("customer_id").isNotNull())


def _repeat_customers(analysis: Analysis) -> DataFrame:
    return repeat_customers_by_orders(_known_buyers(analysis))


def _monthly_trends(analysis: Analysis) -> DataFrame:
    return stage_summary(trends.monthly_trends(analysis.orders)).withColumnRenamed(
        "total_orders", "order_count"
    )


def _monthly_details(months: DataFrame) -> DataFrame:
    growth = trends.growth_metrics(
        months.withColumnRenamed("order_count", "total_orders")
    )
    return combine_columns(
        collect_sorted_list(months, "months", "period"),
        collect_sorted_list(growth, "growth", "measure"),
    )


def _regional_standings(analysis: Analysis) -> DataFrame:
    return stage_summary(
        regional.regional_standings(regional.regional_revenue(_known_buyers(analysis)))
    )


def _regional_details(regions: DataFrame) -> DataFrame:
    return collect_sorted_list(regions, "regions", -col("total_revenue"), "region")


def _top_spenders(analysis: Analysis) -> DataFrame:
    return stage_summary(
        top_stored_spenders(
            analysis.customers, analysis.orders, analysis.lookback, analysis.top_n
        )
    )


def _top_details(top_list: DataFrame) -> DataFrame:
    by_region = collect_sorted_list(
        spending.top_spenders_by_region(top_list), "by_region", "region"
    )
    return combine_columns(
        collect_sorted_list(top_list, "spenders", "spend_rank"), by_region
    )


STORE_KPIS = {
    "repeat_customers": Kpi(
        _repeat_customers, "customer_id", "total_spent", rank="order_rank"
    ),
    "monthly_trends": Kpi(_monthly_trends, "period", "total_revenue", _monthly_details),
    "regional_revenue": Kpi(
        _regional_standings, "region", "total_revenue", _regional_details
    ),
    "top_spenders": Kpi(_top_spenders, "customer_id", "total_spent", _top_details),
}
