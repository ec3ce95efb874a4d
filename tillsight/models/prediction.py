"""Churn and spend predictions per buyer."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, lit

from tillsight.models.history import build_buyer_history, fit_linear_predictor

# A buyer's average order value is smoothed with a prior of this many orders at the shop-wide average.
_PRIOR_ORDERS = 3


def predict_churn(
    orders: DataFrame,
    cutoff: datetime,
    horizon_days: int = 45,
    past_horizons: int | None = None,
) -> DataFrame:
    """Predict each buyer's probability of placing no order within ``horizon_days`` of the cutoff.

    A logistic regression is trained on every horizon since the first order. If buying behaviour has changed,
    set ``past_horizons`` to train on only that many recent horizons.
    """
    history = build_buyer_history(orders, cutoff, horizon_days, past_horizons)
    log_odds = fit_linear_predictor(history.past, col("later_orders") == 0, "binomial")
    probability = (1 / (1 + exp(-log_odds))).alias("churn_probability")
    return history.current.select(
        "mobile_number", "order_count", "days_inactive", probability
    )


def predict_spend(
    orders: DataFrame,
    cutoff: datetime,
    horizon_days: int = 90,
    orders_of_a_regular: int = 30,
) -> DataFrame:
    """Predict each buyer's spend within ``horizon_days`` of the cutoff: expected orders times expected order value.

    Order counts come from a Poisson regression over every horizon since the first order. A mobile number with more than
    ``orders_of_a_regular`` orders is modelled as several buyers with that many each, and their spend is summed.
    """
    history = build_buyer_history(orders, cutoff, horizon_days)
    log_expected_orders = fit_linear_predictor(
        _normalise_high_volume_buyers(history.past, orders_of_a_regular),
        col("later_orders"),
        "poisson",
    )
    prior_order_value = history.current.agg(
        F.round(avg(col("past_spend") / col("order_count")), 2)
    ).scalar()
    smoothed_order_value = (col("past_spend") + _PRIOR_ORDERS * prior_order_value) / (
        col("all_orders") + _PRIOR_ORDERS
    )
    predicted_spend = (
        col("regulars")
        * exp(log_expected_orders)
        * greatest(smoothed_order_value, lit(0.0))
    )
    return _normalise_high_volume_buyers(history.current, orders_of_a_regular).select(
        "mobile_number",
        col("all_orders").alias("order_count"),
        "past_spend",
        predicted_spend.alias("predicted_spend"),
    )


def _normalise_high_volume_buyers(
    history_df: DataFrame, orders_of_a_regular: int
) -> DataFrame:
    """Divide high-volume buyers' counts by the scale factor ``regulars``, keeping the original count in ``all_orders``.

    The placeholder mobile number used at the till has thousands of times more orders than any other. Treated as
    one buyer, it would either dominate the fit or receive an extreme extrapolation.
    """
    scale_factor = greatest(col("order_count") / orders_of_a_regular, lit(1.0))
    count_cols = (
        "order_count",
        "quarter_orders",
        "three_quarter_orders",
        "later_orders",
    )
    scaled_counts = {name: col(name) / scale_factor for name in count_cols}
    return history_df.withColumns(
        {"all_orders": col("order_count"), "regulars": scale_factor, **scaled_counts}
    )
