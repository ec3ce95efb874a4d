"""Export KPIs, cleaned data and data quality reports directly from a delivery, without a store."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillsight import schemas
from tillsight.functions.times import timestamp_ntz_lit
from tillsight.kpis import document
from tillsight.kpis.analysis import Analysis
from tillsight.kpis.overview import data_summary, entries, key_insights
from tillsight.operators.enrichment import enrich_orders, with_calendar
from tillsight.operators.periods import Lookback
from tillsight.operators.summaries import (
    nest_as_struct,
    union_with_labels,
    combine_columns,
)
from tillsight.plans.intake import Intake
from tillsight.plans.rejections import quarantine
from tillsight.quality.reports import processing_summary, assess_quality, with_advice
from tillsight.runtime.concurrency import run_concurrently
from tillsight.runtime.workspace import stage
from tillsight.sources.exports import (
    read_csv,
    require_empty_folder,
    write_csv,
    write_json,
)

log = logging.getLogger(__name__)


def report_kpis(
    intake: Intake, output_dir: str, lookback: Lookback, top_n: int = 10
) -> DataFrame:
    """Export the four KPIs to the new directory ``output_dir`` and return their entries.

    Each KPI is written as a CSV of its entries and a JSON document. ``kpi_results.json`` combines all four.
    ``summary.json``, ``data_quality_report.json`` and ``rejections`` are written alongside it.
    """
    require_empty_folder(intake.spark, output_dir)
    intake = intake.staged(keep_derived=False)
    analysis = Analysis(
        stage(intake.customers_by_mobile), intake.orders, lookback, top_n
    )
    run_concurrently(
        intake.spark,
        lambda: _write_documents(analysis, output_dir),
        lambda: write_csv(
            analysis.repeat_customers, f"{output_dir}/repeat_customers.csv"
        ),
        lambda: write_csv(analysis.months, f"{output_dir}/monthly_trends.csv"),
        lambda: write_csv(analysis.regions, f"{output_dir}/regional_revenue.csv"),
        lambda: write_csv(analysis.top_customers, f"{output_dir}/top_customers.csv"),
        lambda: write_json(
            _build_summary(intake, analysis), f"{output_dir}/summary.json"
        ),
        lambda: report_quality(
            intake.customers, intake.orders, f"{output_dir}/data_quality_report.json"
        ),
        lambda: quarantine(intake.rejections, f"{output_dir}/rejections"),
    )
    log.info("Exported the KPIs to %s.", output_dir)
    return union_with_labels(
        "kpi",
        repeat_customers=entries(analysis.repeat_customers, "mobile_number"),
        monthly_trends=entries(
            analysis.months, "period", "total_orders", "total_revenue"
        ),
        regional_revenue=entries(
            analysis.regions, "region", "total_orders", "total_revenue"
        ),
        top_customers=entries(analysis.top_customers, "mobile_number"),
    )


def report_quality(
    customers_df: DataFrame, orders_df: DataFrame, path: str
) -> DataFrame:
    """Write a JSON data quality report for valid, staged records and return the assessment."""
    assessment_df = assess_quality(customers_df, orders_df)
    write_json(with_advice(assessment_df), path)
    return assessment_df


def export_cleaned(intake: Intake, output_dir: str, as_of: datetime) -> DataFrame:
    """Export cleaned records as CSV to the new directory ``output_dir`` and read back the enriched orders.

    ``processing_summary.json`` reports data quality and consistency, and ``rejections`` lists the excluded input.
    """
    require_empty_folder(intake.spark, output_dir)
    intake = intake.staged()

    def write_enriched() -> None:
        enriched_df = enrich_orders(intake.orders, intake.customers_by_mobile, as_of)
        write_csv(
            enriched_df, f"{output_dir}/enriched_orders.csv", schemas.ENRICHED_ORDERS
        )

    def write_summary() -> None:
        summary_df = processing_summary(intake.checked_customers, intake.checked_orders)
        write_json(
            summary_df.withColumn("processed_at", timestamp_ntz_lit(as_of)),
            f"{output_dir}/processing_summary.json",
        )

    run_concurrently(
        intake.spark,
        write_enriched,
        write_summary,
        lambda: write_csv(
            intake.customers, f"{output_dir}/cleaned_customers.csv", schemas.CUSTOMERS
        ),
        lambda: write_csv(
            with_calendar(intake.orders),
            f"{output_dir}/cleaned_orders.csv",
            schemas.CLEANED_ORDERS,
        ),
        lambda: quarantine(intake.rejections, f"{output_dir}/rejections"),
    )
    log.info("Exported the cleaned records to %s.", output_dir)
    return read_csv(
        intake.spark, f"{output_dir}/enriched_orders.csv", schemas.ENRICHED_ORDERS
    )


def _write_documents(analysis: Analysis, output_dir: str) -> None:
    sections = document.build_sections(analysis)
    documents = {
        "results": document.build_document(sections, analysis.lookback),
        **sections,
    }
    tasks = [
        partial(write_json, df, f"{output_dir}/kpi_{name}.json")
        for name, df in documents.items()
    ]
    run_concurrently(analysis.orders.sparkSession, *tasks)


def _build_summary(intake: Intake, analysis: Analysis) -> DataFrame:
    recent_spend_args = analysis.recent_buyers, analysis.spend_at
    insights_df = key_insights(
        analysis.customers, analysis.buyers, analysis.months, *recent_spend_args
    )
    data_summary_df = data_summary(intake.customers, analysis.buyers)
    summary_df = combine_columns(
        nest_as_struct(data_summary_df, "data_processed"),
        nest_as_struct(insights_df, "key_insights"),
    )
    return summary_df.withColumn(
        "calculation_date", timestamp_ntz_lit(analysis.lookback.as_of)
    )
