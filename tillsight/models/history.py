"""Point-in-time buyer features, and a regression that predicts future outcomes from them.

The model is trained on earlier cutoffs whose outcomes are fully observed by the prediction cutoff, so no
data at or after that cutoff can leak into a prediction.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from tillsight.functions.money import money_sum
from tillsight.functions.times import elapsed_days, timestamp_ntz_lit
from tillsight.runtime.workspace import stage

_METRIC_COLUMNS = (
    "order_count",
    "days_inactive",
    "days_known",
    "quarter_orders",
    "three_quarter_orders",
)
_LINK_FUNCTIONS = {"binomial": lambda p: math.log(p / (1 - p)), "poisson": math.log}

# Buyers are grouped for training when each of their metrics falls in the same log-scale bin of this width.
_FEATURE_BIN_WIDTH = 0.2
_RIDGE_PENALTY = 1e-4
_MAX_PASSES = 100
# Floating-point sums across partitions vary slightly between runs; rounding keeps the coefficients reproducible.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class BuyerHistory:
    """One row per buyer at the cutoff (``current``), and one per buyer and earlier cutoff (``past``).

    Past rows also have ``later_orders``: the number of orders in the horizon that followed.
    """

    current: DataFrame
    past: DataFrame


def build_buyer_history(
    orders: DataFrame,
    cutoff: datetime,
    horizon_days: int,
    max_past_cutoffs: int | None = None,
) -> BuyerHistory:
    """Aggregate each buyer's orders as of the cutoff, and as of earlier cutoffs one horizon apart, in a single pass.

    The earlier cutoffs go back to the first order, unless limited by ``max_past_cutoffs``.
    """
    order_time = col("order_date_time")
    age_days = col("age") - col("days_back")
    # Cutoffs are exclusive: an order placed exactly at a cutoff belongs to the following horizon.
    days_ahead = col("days_ahead") + col("days_back")
    is_before_cutoff = days_ahead < 0
    max_days_back = least(
        -col("days_ahead") + horizon_days - 1,
        lit(max_past_cutoffs).cast("bigint") * horizon_days,
    )
    snapshots_df = stage(
        orders.filter(order_time < timestamp_ntz_lit(cutoff))
        .withColumns(
            {
                "age": elapsed_days(order_time, timestamp_ntz_lit(cutoff)),
                "days_ahead": elapsed_days(timestamp_ntz_lit(cutoff), order_time),
            }
        )
        .withColumn(
            "days_back", explode(sequence(lit(0), max_days_back, lit(horizon_days)))
        )
        .groupBy("mobile_number", "days_back")
        .agg(
            count_if(is_before_cutoff).alias("order_count"),
            money_sum(when(is_before_cutoff, col("total_amount"))).alias("past_spend"),
            F.min(when(is_before_cutoff, age_days)).alias("days_inactive"),
            F.max(age_days).alias("days_known"),
            count_if(is_before_cutoff & (age_days < 90)).alias("quarter_orders"),
            count_if(is_before_cutoff & (age_days < 270)).alias("three_quarter_orders"),
            count_if(~is_before_cutoff).alias("later_orders"),
        )
        .filter(col("order_count") > 0)
    )
    return BuyerHistory(
        snapshots_df.filter("days_back = 0"), snapshots_df.filter("days_back > 0")
    )


def fit_linear_predictor(training_df: DataFrame, label: Column, family: str) -> Column:
    """Fit a ``binomial`` or ``poisson`` regression with Spark ML and return its linear predictor as an expression.

    Similar buyers are binned into one weighted example, so every buyer contributes while iterations stay
    cheap at any scale. If the labels are constant there is nothing to fit, and the predictor corresponds
    to their mean, Laplace-smoothed towards 0.5. Raises ``RuntimeError`` if the fit does
    not converge.
    """
    bin_cols = [
        F.round(log1p(metric) / _FEATURE_BIN_WIDTH).alias(f"{metric}_pool")
        for metric in _METRIC_COLUMNS
    ]
    binned_df = stage(
        training_df.groupBy(*bin_cols).agg(
            *[avg(metric).alias(metric) for metric in _METRIC_COLUMNS],
            count("*").alias("weight"),
            avg(label.cast("double")).alias("label"),
        )
    )
    mean_expr = (F.sum(col("label") * col("weight")) + 1) / (F.sum("weight") + 2)
    smoothed_mean, has_variance = binned_df.agg(
        coalesce(mean_expr, lit(0.5)), F.max("label") > F.min("label")
    ).first()
    if not has_variance:
        return lit(_LINK_FUNCTIONS[family](smoothed_mean))
    features = _feature_columns()
    regression = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        regParam=_RIDGE_PENALTY,
        maxIter=_MAX_PASSES,
        tol=1e-3,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = regression.fit(assembler.transform(binned_df.withColumns(features)))
    if model.summary.numIterations >= _MAX_PASSES:
        raise RuntimeError(
            f"The {family} regression did not settle in {_MAX_PASSES} passes."
        )
    terms = zip([*features.values(), lit(1.0)], [*model.coefficients, model.intercept])
    return sum(
        value * round(float(coefficient), _WEIGHT_DECIMALS)
        for value, coefficient in terms
    )


def _feature_columns() -> dict[str, Column]:
    """Return recency and frequency features, log-scaled so that high-volume buyers are not extreme outliers."""
    order_count = col("order_count")
    days_inactive = col("days_inactive")
    tenure_days = col("days_known")
    order_rate = order_count / (tenure_days - days_inactive + 60)
    return {
        "recency": log1p(days_inactive),
        "long_absence": log(days_inactive + 60),
        "frequency": log(order_count),
        "tenure": log(tenure_days + 30),
        "pace": log(order_rate),
        "missed_orders": log1p(order_rate * days_inactive),
        "last_quarter": log1p("quarter_orders"),
        "last_three_quarters": log1p("three_quarter_orders"),
    }
