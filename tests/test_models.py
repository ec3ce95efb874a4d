"""Tests for ML models and approximate queries, evaluated against ground truth."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.shops import make_customer_row, make_order_row
from tests.support import (
    assert_rows_equal,
    check_concurrently,
    create_df,
    settings,
    read_table_rows,
    write_tables,
)
from tillsight.models import history
from tillsight.models.clusters import RFM_COLUMNS
from tillsight.queries import models, regional, spending
from tillsight.queries.inputs import STORE_AS_OF
from tillsight.schemas import STORED_ORDERS


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def stored_orders(folder: str) -> pd.DataFrame:
    """Read the stored orders and add ``region`` and ``period`` columns."""
    orders, customers = (
        pd.read_parquet(f"{folder}/stored_{name}.parquet")
        for name in ("orders", "customers")
    )
    region_by_mobile = dict(zip(customers.mobile_number, customers.region))
    regions = [
        region_by_mobile.get(mobile, "Unknown") for mobile in orders.mobile_number
    ]
    return orders.assign(
        region=regions, period=orders.order_date_time.dt.strftime("%Y-%m")
    )


def read_orders_before(folder: str, cutoff: datetime) -> pd.DataFrame:
    orders = stored_orders(folder)
    return orders[orders.order_date_time < cutoff]


def reference_buyer_features(orders: pd.DataFrame, as_of: datetime) -> pd.DataFrame:
    by_mobile = orders.assign(age=(as_of - orders.order_date_time).dt.days).groupby(
        "mobile_number"
    )
    return by_mobile.agg(
        orders=("age", "size"),
        spent=("total_amount", "sum"),
        days_inactive=("age", "min"),
    )


def get_spend_after(folder: str, cutoff: datetime, days: int) -> pd.Series:
    orders = stored_orders(folder)
    holdout_orders = orders[
        orders.order_date_time.between(
            cutoff, cutoff + timedelta(days=days), inclusive="left"
        )
    ]
    return holdout_orders.groupby("mobile_number").total_amount.sum()


def assert_good_clusters(buyers: pd.DataFrame) -> None:
    log_features = np.log1p(buyers[list(RFM_COLUMNS)].clip(lower=0))
    points = ((log_features - log_features.mean()) / log_features.std(ddof=0)).loc[
        :, log_features.nunique() > 1
    ]
    centroids = points.groupby(buyers.cluster_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == buyers.cluster_id).mean() >= 0.98
    assert (
        sq_distances[np.arange(len(buyers)), buyers.cluster_id].sum()
        <= 0.35 * (points.to_numpy() ** 2).sum()
    )


def test_churn_prediction_meets_auc_and_calibration_thresholds(spark, folder):
    buyers = models.churn_prediction(spark, folder).toPandas()
    churned = ~buyers.mobile_number.isin(
        get_spend_after(folder, models.CHURN_CUTOFF, 45).index
    )
    area_under_roc = (
        buyers.churn_probability.rank()[churned].mean() - (churned.sum() + 1) / 2
    ) / (~churned).sum()
    assert buyers.churn_probability.between(0, 1).all()
    assert area_under_roc >= 0.80
    assert buyers.churn_probability.mean() == pytest.approx(churned.mean(), abs=0.06)


def test_predicted_spend_meets_rank_correlation_and_calibration_thresholds(
    spark, folder
):
    buyers = models.customer_value_prediction(spark, folder).toPandas()
    actual = buyers.mobile_number.map(
        get_spend_after(folder, models.VALUE_CUTOFF, 90)
    ).fillna(0)
    assert buyers.predicted_spend.rank().corr(actual.rank()) >= 0.45
    assert 0.5 <= buyers.predicted_spend.sum() / actual.sum() <= 2


def test_predicted_spend_tracks_run_rate_of_high_frequency_buyer(
    spark, sample, tmp_path
):
    order_times = [
        models.VALUE_CUTOFF - step * timedelta(minutes=30) for step in range(1, 30_000)
    ]
    frequent_orders = [
        make_order_row(n, "6000000000", time, 100.0)
        for n, time in enumerate(order_times)
    ]
    folder = write_tables(
        tmp_path,
        stored_orders=[*read_table_rows(sample, "stored_orders"), *frequent_orders],
    )
    prediction = (
        models.customer_value_prediction(spark, folder)
        .where("mobile_number = '6000000000'")
        .first()
    )
    assert 0.5 <= prediction.predicted_spend / (90 * 48 * 100.0) <= 2


def test_forecast_error_is_within_tolerance(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    actual = (
        stored_orders(folder)
        .groupby(["region", "period"], as_index=False)
        .agg(actual=("total_amount", "sum"))
    )
    joined = (
        models.revenue_forecast(spark, folder)
        .toPandas()
        .merge(actual, how="left")
        .fillna(0)
    )
    assert (
        joined.forecast_revenue - joined.actual
    ).abs().sum() <= 0.25 * joined.actual.sum()


def test_forecast_extrapolates_linear_trend(spark, tmp_path):
    orders = [
        make_order_row(month, "9876500000", datetime(2024, month, 15), 100.0 * month)
        for month in range(1, 13)
    ]
    folder = write_tables(
        tmp_path,
        stored_orders=orders,
        stored_customers=[make_customer_row(1, "9876500000")],
    )
    expected = [
        ("North", f"2025-0{month}", 12, 1200.0 + 100 * month) for month in (1, 2, 3)
    ]
    assert_rows_equal(
        models.revenue_forecast(spark, folder, date(2025, 1, 1)), expected
    )


def test_forecast_uses_full_history_and_fits_no_trend_to_two_months(spark, tmp_path):
    def run_forecast(name: str, amounts: list[float]) -> float:
        months = pd.date_range(end="2024-12-01", periods=len(amounts), freq="MS")
        north_orders = [
            make_order_row(n, "9876500000", month, amounts[n])
            for n, month in enumerate(months)
        ]
        # Offsetting orders keep total monthly revenue constant, so there is no seasonality.
        other_orders = [
            make_order_row(100 + n, "9876500001", month, 1000 - amounts[n])
            for n, month in enumerate(months)
        ]
        customers = [make_customer_row(1, "9876500000")]
        folder = write_tables(
            tmp_path / name,
            stored_orders=north_orders + other_orders,
            stored_customers=customers,
        )
        return (
            models.revenue_forecast(spark, folder, count=1)
            .where("region = 'North'")
            .first()
            .forecast_revenue
        )

    assert run_forecast("weak start", [10.0] + [100.0] * 35) != pytest.approx(100)
    assert 150 < run_forecast("two months", [100.0, 200.0]) < 155


def test_training_data_covers_every_horizon_since_first_order(spark):
    times = [models.VALUE_CUTOFF - timedelta(days=days) for days in (85, 20, 10, 0)]
    orders_df = create_df(
        spark,
        STORED_ORDERS,
        [make_order_row(n, "9876500000", time, 10.0) for n, time in enumerate(times)],
    )

    def collect_training_rows(limit: int | None) -> list:
        training_df = history.build_buyer_history(
            orders_df, models.VALUE_CUTOFF, 10, limit
        ).past
        return sorted(
            training_df.select("days_back", "order_count", "later_orders").collect()
        )

    assert collect_training_rows(None) == [
        (10, 2, 1),
        (20, 1, 1),
        *[(days, 1, 0) for days in range(30, 90, 10)],
    ]
    assert collect_training_rows(2) == collect_training_rows(None)[:2]


def test_fit_raises_when_not_converged(spark, sample, monkeypatch):
    monkeypatch.setattr(history, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        models.churn_prediction(spark, sample)


def test_clusters_are_compact_and_converged(spark, folder):
    assert_good_clusters(models.customer_clusters(spark, folder).toPandas())


def test_extreme_outlier_leaves_no_empty_clusters(spark, tmp_path):
    amounts = [100 + n / 1000 for n in range(150)] + [1e9]
    orders = [
        make_order_row(n, f"98765{n:05d}", datetime(2025, 3, 1), amount)
        for n, amount in enumerate(amounts)
    ]
    assert_good_clusters(
        models.customer_clusters(
            spark, write_tables(tmp_path, stored_orders=orders)
        ).toPandas()
    )


def test_clusters_do_not_depend_on_partitioning(spark, sample):
    baseline = models.customer_clusters(spark, sample).collect()
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_rows_equal(models.customer_clusters(spark, sample), baseline)


@pytest.mark.parametrize(
    ("query", "cutoff"),
    [
        (models.churn_prediction, models.CHURN_CUTOFF),
        (models.customer_value_prediction, models.VALUE_CUTOFF),
        (models.revenue_forecast, models.VALUE_CUTOFF),
    ],
)
def test_no_data_leakage_from_orders_at_or_after_cutoff(
    spark, sample, tmp_path, query, cutoff
):
    prior_orders = [
        row for row in read_table_rows(sample, "stored_orders") if row[2] < cutoff
    ]
    order_at_cutoff = make_order_row(0, prior_orders[0][1], cutoff, 1e9)
    customers = read_table_rows(sample, "stored_customers")
    modified_folder = write_tables(
        tmp_path,
        stored_orders=[*prior_orders, order_at_cutoff],
        stored_customers=customers,
    )
    assert_rows_equal(query(spark, modified_folder), query(spark, sample))


def test_churn_prediction_returns_valid_probability_for_every_buyer(spark, all_shops):
    def check(folder: str) -> None:
        rows = models.churn_prediction(spark, folder).collect()
        expected = reference_buyer_features(
            read_orders_before(folder, models.CHURN_CUTOFF), models.CHURN_CUTOFF
        )
        assert_rows_equal(
            [row[:3] for row in rows],
            expected[["orders", "days_inactive"]].itertuples(),
        )
        assert all(0 <= row.churn_probability <= 1 for row in rows)

    check_concurrently(all_shops, check)


def test_predicted_spend_is_finite_and_non_negative_for_every_buyer(spark, all_shops):
    def check(folder: str) -> None:
        rows = models.customer_value_prediction(spark, folder).collect()
        expected = reference_buyer_features(
            read_orders_before(folder, models.VALUE_CUTOFF), models.VALUE_CUTOFF
        )
        assert_rows_equal(
            [row[:3] for row in rows], expected[["orders", "spent"]].itertuples()
        )
        assert all(0 <= row.predicted_spend < float("inf") for row in rows)

    check_concurrently(all_shops, check)


def test_clusters_cover_every_buyer(spark, all_shops):
    def check(folder: str) -> None:
        rows = models.customer_clusters(spark, folder).collect()
        expected = reference_buyer_features(stored_orders(folder), STORE_AS_OF)
        assert_rows_equal(
            [row[:4] for row in rows],
            expected[["days_inactive", "orders", "spent"]].itertuples(),
        )
        assert all(row.cluster_id in range(5) for row in rows)

    check_concurrently(all_shops, check)


def test_forecast_is_finite_and_non_negative_for_every_region(spark, all_shops):
    def check(folder: str) -> None:
        month_counts = (
            read_orders_before(folder, models.VALUE_CUTOFF)
            .groupby("region")
            .period.nunique()
        )
        rows = models.revenue_forecast(spark, folder).collect()
        expected = [
            (region, f"2025-0{month}", count)
            for region, count in month_counts.items()
            for month in (1, 2, 3)
        ]
        assert_rows_equal([row[:3] for row in rows], expected)
        assert all(0 <= row.forecast_revenue < float("inf") for row in rows)

    check_concurrently(all_shops, check)


def test_approx_unique_customers_is_within_five_percent(spark, all_shops, data_dir):
    def check(folder: str) -> None:
        orders = stored_orders(folder)
        for dimension in ("region", "period"):
            orders = pd.concat([orders, orders.assign(**{dimension: "ALL"})])
        groups = orders.groupby(["region", "period"]).mobile_number
        rows = regional.approx_unique_customers(spark, folder).collect()
        exact_counts = groups.nunique()
        assert_rows_equal(
            [row[:3] for row in rows],
            [(*key, count) for key, count in groups.size().items()],
        )
        assert all(
            row.approx_customers
            == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)
            for row in rows
        )

    check_concurrently([*all_shops, str(data_dir / "sf0.1")], check)


def test_approx_percentile_rank_error_is_within_one_point(spark, all_shops, data_dir):
    def check(folder: str) -> None:
        buyer_spend = (
            stored_orders(folder)
            .groupby(["period", "mobile_number"])
            .total_amount.sum()
        )
        estimates = spending.approx_spending_percentiles(spark, folder).collect()
        assert len(estimates) == 8 * len(buyer_spend.index.levels[0])
        for period, pct, count, estimate in estimates:
            amounts = buyer_spend[period]
            assert count == len(amounts)
            assert (
                100 * (amounts < estimate).mean() <= pct + 1
                and 100 * (amounts <= estimate).mean() >= pct - 1
            )

    check_concurrently([*all_shops, str(data_dir / "sf0.1")], check)
