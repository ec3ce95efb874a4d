"""The KPI report from the store: one CSV per KPI, and a JSON document with a summary of the run.

The document holds every entry, one page per line. The first line contains all summaries and small results. If the
repeat customers exceed one page, their list continues on further lines with the same schema.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct

from tillsight.functions.times import timestamp_ntz_lit, utc_now
from tillsight.kpis.analysis import Analysis
from tillsight.kpis.overview import data_summary, entry_totals
from tillsight.kpis.stored import STORE_KPIS, Kpi
from tillsight.operators.summaries import (
    PAGE_SIZE,
    paginate,
    as_first_page,
    union_with_labels,
    merge_paged_documents,
    combine_columns,
)
from tillsight.runtime.concurrency import run_concurrently
from tillsight.runtime.workspace import stage, stage_summary
from tillsight.sources.exports import require_empty_folder, write_csv, write_json

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoreReport:
    """The entries of the successful KPIs, and the error message for each failed section."""

    entries: DataFrame
    errors: dict[str, str]


@dataclass(frozen=True)
class _ReportSection:
    """One report section: its document block and entries on success, or an error message on failure."""

    block: DataFrame | None = None
    entries: DataFrame | None = None
    error: str | None = None


def report_store(
    analysis: Analysis,
    output: str,
    kpis: Mapping[str, Kpi] = STORE_KPIS,
    page_size: int = PAGE_SIZE,
) -> StoreReport:
    """Compute the KPIs of the stored tables concurrently and export them to the new folder ``output``.

    A failed KPI is recorded in the document and does not affect the others. Raises ``RuntimeError`` if all fail.
    """
    spark = analysis.orders.sparkSession
    started_at = utc_now()
    require_empty_folder(spark, output)
    steps = {
        name: partial(_export_kpi, kpi, analysis, f"{output}/{name}.csv", page_size)
        for name, kpi in kpis.items()
    }
    steps["store_summary"] = partial(_summarise_store, analysis)
    sections = dict(
        zip(
            steps,
            run_concurrently(
                spark,
                *[
                    partial(_try_compute_section, name, step)
                    for name, step in steps.items()
                ],
            ),
        )
    )
    errors = {
        name: section.error for name, section in sections.items() if section.error
    }
    entries = {name: sections[name].entries for name in kpis if name not in errors}
    if not entries:
        raise RuntimeError(f"No KPI could be computed: {errors}")

    blocks = merge_paged_documents(
        **{
            name: section.block
            for name, section in sections.items()
            if not section.error
        }
    )
    error_columns = {
        name: struct(lit(error).alias("error")) for name, error in errors.items()
    }
    document = blocks.withColumns(error_columns).select(
        "page",
        _run_summary(
            analysis, started_at, len(entries), len(kpis) - len(entries)
        ).alias("run_summary"),
        "store_summary",
        struct(*kpis).alias("kpi_results"),
    )
    write_json(document, f"{output}/kpi_results.json")
    log.info("Exported %d of %d KPIs to %s.", len(entries), len(kpis), output)
    return StoreReport(union_with_labels("kpi", **entries), errors)


def _export_kpi(
    kpi: Kpi, analysis: Analysis, path: str, page_size: int
) -> _ReportSection:
    kpi_df = kpi.compute(analysis)
    entries = kpi.entries(kpi_df)
    totals = entry_totals(entries)

    def build_pages() -> DataFrame:
        if kpi.details:
            return stage_summary(
                as_first_page(combine_columns(totals, kpi.details(kpi_df)))
            )
        return stage(
            combine_columns(
                as_first_page(totals),
                paginate(kpi_df, "customers", kpi.rank, page_size),
                per=["page"],
            )
        )

    block, _ = run_concurrently(
        kpi_df.sparkSession, build_pages, lambda: write_csv(kpi_df, path)
    )
    return _ReportSection(block, entries)


def _summarise_store(analysis: Analysis) -> _ReportSection:
    return _ReportSection(
        stage_summary(
            as_first_page(data_summary(analysis.customers, analysis.plain_buyers))
        )
    )


def _try_compute_section(
    name: str, step: Callable[[], _ReportSection]
) -> _ReportSection:
    try:
        return step()
    except Exception as error:
        log.exception("Could not compute %s.", name)
        return _ReportSection(error=f"{type(error).__name__}: {error}".splitlines()[0])


def _run_summary(
    analysis: Analysis, started_at: datetime, success_count: int, failure_count: int
) -> Column:
    ended_at = utc_now()
    return struct(
        timestamp_ntz_lit(analysis.lookback.as_of).alias("as_of"),
        lit(analysis.lookback.days).alias("days"),
        lit(analysis.top_n).alias("limit"),
        timestamp_ntz_lit(started_at).alias("started_at"),
        timestamp_ntz_lit(ended_at).alias("ended_at"),
        lit((ended_at - started_at).total_seconds()).alias("run_seconds"),
        lit(success_count).alias("kpis_successful"),
        lit(failure_count).alias("kpis_failed"),
    )
