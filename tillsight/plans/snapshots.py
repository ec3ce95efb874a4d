"""Timestamped snapshots of the four KPIs, persisted in the store so that readers need not recompute them.

``kpi_summary`` has one summary row per KPI and snapshot time. The underlying entries are in ``kpi_entries``.
"""

import json
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when

from tillsight.functions.times import timestamp_ntz_lit, to_naive_utc
from tillsight.kpis.analysis import Analysis
from tillsight.kpis.overview import entry_totals
from tillsight.kpis.stored import STORE_KPIS
from tillsight.operators.periods import Lookback
from tillsight.operators.summaries import union_with_labels
from tillsight.runtime.concurrency import run_concurrently
from tillsight.sources.store import Store


def kpi_entries(
    store: Store, lookback: Lookback, limit: int = 10
) -> dict[str, DataFrame]:
    """Compute the store's four KPIs concurrently and return their entries keyed by KPI name."""
    analysis = Analysis(store.customers.read(), store.orders.read(), lookback, limit)
    results = run_concurrently(
        store.spark, *[partial(kpi.compute, analysis) for kpi in STORE_KPIS.values()]
    )
    return {
        name: kpi.entries(kpi_df)
        for (name, kpi), kpi_df in zip(STORE_KPIS.items(), results)
    }


def take_snapshot(store: Store, lookback: Lookback, limit: int = 10) -> DataFrame:
    """Write every entry of the four KPIs, then write their summary rows and return the stored summary.

    An existing snapshot with the same timestamp is replaced, so reruns create no duplicates. Others are preserved.
    """
    label = _snapshot_label(lookback.as_of)
    snapshot_time = timestamp_ntz_lit(lookback.as_of)
    entries = union_with_labels("kpi_name", **kpi_entries(store, lookback, limit))
    store.kpi_entries.replace(
        entries.withColumns(
            {"calculation_date": snapshot_time, "snapshot": lit(label)}
        ),
        [label],
    )

    table = store.kpi_summary
    summary = _build_summary(
        read_snapshot_entries(store, lookback.as_of), lookback, limit
    )
    is_current_snapshot = col("calculation_date") == snapshot_time
    if table.read().filter(is_current_snapshot).isEmpty():
        return table.append(summary)
    table.replace(table.read().filter(~is_current_snapshot).unionByName(summary))
    return table.read().filter(is_current_snapshot)


def read_snapshot_entries(store: Store, as_of: datetime) -> DataFrame:
    """Read all entries of the ``as_of`` snapshot: every repeat customer, month, region and top spender."""
    return store.kpi_entries.read([_snapshot_label(as_of)]).drop("snapshot")


def _snapshot_label(as_of: datetime) -> str:
    return "at-" + to_naive_utc(as_of).isoformat().replace(":", "-")


def _build_summary(entries: DataFrame, lookback: Lookback, limit: int) -> DataFrame:
    """Build one row per KPI. ``result_json`` has a fixed schema: the totals and the location of the entries."""
    kpi_name = col("kpi_name")
    totals = union_with_labels(
        "kpi_name",
        **{kpi: entry_totals(entries.filter(kpi_name == kpi)) for kpi in STORE_KPIS}
    )
    location = struct(
        lit("kpi_entries").alias("table"),
        lit(_snapshot_label(lookback.as_of)).alias("snapshot"),
    )
    top_spender_params = json.dumps(
        {"since": lookback.cutoff.isoformat(), "days": lookback.days, "limit": limit}
    )
    return totals.select(
        kpi_name,
        timestamp_ntz_lit(lookback.as_of).alias("calculation_date"),
        when(kpi_name == "top_spenders", top_spender_params)
        .otherwise(json.dumps({"since": None}))
        .alias("parameters"),
        col("entries").alias("result_count"),
        col("revenue").alias("result_value"),
        to_json(struct(*totals.columns[1:], location.alias("stored_in"))).alias(
            "result_json"
        ),
    )
