"""The four main KPIs with all their lists and summary blocks, as one nested document.

All parts of the document are short but one: the list of repeat customers grows with the shop. So the
document has pages of the same shape. Page 1 holds everything, up to ``page_size`` repeat customers; for
a larger shop the further pages continue that list, and no page is too large for a task or for a reader.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, greatest, lit, struct

from tillsight.functions.times import timestamp_ntz_lit
from tillsight.kpis import regional, repeat, segments, spending, trends
from tillsight.kpis.analysis import Analysis
from tillsight.operators.periods import Lookback
from tillsight.operators.summaries import (
    PAGE_SIZE,
    nest_as_struct,
    collect_sorted_list,
    paginate,
    as_first_page,
    merge_paged_documents,
    combine_columns,
)
from tillsight.runtime.concurrency import run_concurrently
from tillsight.runtime.workspace import stage, stage_summary


def build_sections(
    analysis: Analysis, page_size: int = PAGE_SIZE
) -> dict[str, DataFrame]:
    """Each KPI's own document, staged, with one row per ``page``."""
    steps = {
        "repeat_customers": lambda: stage(_repeat_section(analysis, page_size)),
        "monthly_trends": lambda: stage_summary(
            as_first_page(_monthly_section(analysis))
        ),
        "regional_revenue": lambda: stage_summary(
            as_first_page(_regional_section(analysis))
        ),
        "top_customers": lambda: stage_summary(as_first_page(_top_section(analysis))),
    }
    return dict(
        zip(steps, run_concurrently(analysis.orders.sparkSession, *steps.values()))
    )


def build_document(parts: dict[str, DataFrame], lookback: Lookback) -> DataFrame:
    """The ``sections`` nested under their names, with one row per ``page``."""
    return merge_paged_documents(**parts).withColumn(
        "calculation_date", timestamp_ntz_lit(lookback.as_of)
    )


def _repeat_section(analysis: Analysis, page_size: int) -> DataFrame:
    pages = paginate(analysis.repeat_customers, "customers", "spend_rank", page_size)
    summary = repeat.repeat_summary(
        analysis.buyers, analysis.customers, known_only=False
    )
    head = nest_as_struct(summary.drop("single_order_customers"), "summary").withColumn(
        "page_count",
        greatest(ceil(col("summary.repeat_customers") / page_size), lit(1)),
    )
    return combine_columns(as_first_page(head), pages, per=["page"])


def _monthly_section(analysis: Analysis) -> DataFrame:
    months = analysis.months
    return combine_columns(
        collect_sorted_list(months, "months", "period"),
        collect_sorted_list(trends.trend_summary(months), "trend_summary", "extreme"),
        collect_sorted_list(trends.growth_metrics(months), "growth_metrics", "measure"),
    )


def _regional_section(analysis: Analysis) -> DataFrame:
    peaks = regional.seasonal_peaks(analysis.region_months)
    regions = analysis.regions
    return combine_columns(
        collect_sorted_list(regions, "regions", -col("total_revenue"), "region"),
        collect_sorted_list(
            regional.top_regions(regions), "top_regions", "metric", "region_rank"
        ),
        nest_as_struct(regional.regional_metrics(regions), "regional_metrics"),
        collect_sorted_list(peaks, "seasonal_peaks", "region"),
    )


def _top_section(analysis: Analysis) -> DataFrame:
    buyers = analysis.recent_buyers
    lookback = analysis.lookback
    summary, spend_at = run_concurrently(
        buyers.sparkSession,
        lambda: spending.spending_summary(buyers, analysis.customers),
        lambda: analysis.spend_at,
    )
    segmented = segments.with_segment(buyers, spend_at)
    period = struct(
        lit(lookback.days).alias("days"),
        timestamp_ntz_lit(lookback.cutoff).alias("cutoff"),
    )
    return combine_columns(
        collect_sorted_list(analysis.top_customers, "customers", "spend_rank"),
        nest_as_struct(summary, "spending_summary"),
        nest_as_struct(
            spending.spending_distribution(buyers, spend_at), "spending_distribution"
        ),
        collect_sorted_list(
            segments.segment_stats(segmented),
            "segments",
            -col("avg_revenue_per_customer"),
        ),
        collect_sorted_list(
            segments.segment_by_region(segmented),
            "segments_by_region",
            "region",
            "segment",
        ),
    ).withColumn("period", period)
