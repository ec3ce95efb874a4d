"""Cluster buyers by recency, frequency and monetary value (RFM) with k-means.

Spark ML's k-means samples its initial centroids per partition, so its clusters depend on how the data is
partitioned, and it needs dozens of iterations. This module first bins all buyers into a fixed grid.
Clustering the grid gives deterministic, nearly converged initial centroids, which a few iterations over
all buyers then refine.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillsight.functions.times import elapsed_days, timestamp_ntz_lit
from tillsight.kpis.buyers import buyer_totals
from tillsight.runtime.workspace import stage

RFM_COLUMNS = ("days_inactive", "order_count", "total_spent")

_FEATURE_COLUMNS = tuple(f"_{metric}" for metric in RFM_COLUMNS)
# The grid spans +/- 6 standard deviations in steps of 0.5: at most 25 ** 3 cells.
_GRID_STEP = 0.5
_GRID_RADIUS = 12
_RESTARTS = 12
# Clustering has converged when at most this fraction of buyers would be reassigned.
_CONVERGENCE_FRACTION = 0.005


def cluster_buyers(
    orders: DataFrame, as_of: datetime, num_clusters: int = 5
) -> DataFrame:
    """Return each buyer's RFM metrics and ``cluster_id``. Clusters are numbered by ascending spend."""
    days_inactive = elapsed_days(F.col("last_order"), timestamp_ntz_lit(as_of))
    buyers = stage(
        buyer_totals(orders)
        .withColumn("days_inactive", days_inactive)
        .select("mobile_number", *RFM_COLUMNS)
    )
    features_df = _standardise_features(buyers)
    centroids = _refine_centroids(
        features_df, _init_centroids_from_grid(features_df, num_clusters), num_clusters
    )
    centroids_by_spend = sorted(centroids, key=lambda centroid: centroid[::-1])
    return features_df.select(
        *buyers.columns,
        _nearest_centroid(centroids_by_spend)["index"].alias("cluster_id"),
    )


def _standardise_features(buyers: DataFrame) -> DataFrame:
    """Add the feature columns: each metric log-transformed and scaled to zero mean and unit variance."""
    log_cols = [log1p(greatest(F.col(metric), lit(0))) for metric in RFM_COLUMNS]
    stats = buyers.agg(
        *[
            struct(avg(col), stddev_pop(col), F.max(col) > F.min(col))
            for col in log_cols
        ]
    ).first()
    scaled_cols = [
        (col - mean) / std if has_variance else lit(0.0)
        for col, (mean, std, has_variance) in zip(log_cols, stats)
    ]
    return buyers.withColumns(dict(zip(_FEATURE_COLUMNS, scaled_cols)))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``index``."""
    squared_diffs = [
        [
            f"pow({feature} - {coord:.17e}, 2)"
            for feature, coord in zip(_FEATURE_COLUMNS, centroid)
        ]
        for centroid in centroids
    ]
    distances = array(*[expr(" + ".join(terms)) for terms in squared_diffs])
    index = (array_position(distances, array_min(distances)) - 1).cast("int")
    return struct(array_min(distances).alias("distance"), index.alias("index"))


def _refine_centroids(
    features_df: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm until few buyers are reassigned.

    Every iteration that reassigns a buyer lowers the sum of squared distances, so the loop terminates.
    """
    previous_centroids = None
    while True:
        cluster = _nearest_centroid(centroids)["index"]
        is_reassigned = (
            cluster != _nearest_centroid(previous_centroids)["index"]
            if previous_centroids
            else lit(True)
        )
        mean = array(*[F.round(avg(feature), 9) for feature in _FEATURE_COLUMNS])
        agg_exprs = (
            mean.alias("mean"),
            count("*").alias("size"),
            count_if(is_reassigned).alias("moved"),
        )
        cluster_stats = sorted(
            features_df.groupBy(cluster.alias("cluster")).agg(*agg_exprs).collect()
        )
        means = [row.mean for row in cluster_stats]
        if 0 < len(cluster_stats) < num_clusters:
            # Reinitialise an empty cluster at the buyer farthest from its nearest centroid.
            distance, *farthest_point = features_df.agg(
                F.max(struct(_nearest_centroid(means)["distance"], *_FEATURE_COLUMNS))
            ).first()[0]
            if distance > 1e-15:
                previous_centroids = None
                centroids = [*means, farthest_point]
                continue
        if sum(row.moved for row in cluster_stats) <= _CONVERGENCE_FRACTION * sum(
            row.size for row in cluster_stats
        ):
            return previous_centroids or centroids
        previous_centroids, centroids = centroids, means


def _init_centroids_from_grid(
    features_df: DataFrame, num_clusters: int
) -> list[list[float]]:
    """Return the lowest-cost centroids from several k-means runs over the grid cells, weighted by buyer count."""
    radius = lit(_GRID_RADIUS)
    cell_coords = [
        greatest(least(F.round(F.col(feature) / _GRID_STEP), radius), -radius)
        * _GRID_STEP
        for feature in _FEATURE_COLUMNS
    ]
    grid = np.array(
        sorted(features_df.groupBy(*cell_coords).count().collect())
        or [(0.0, 0.0, 0.0, 1)]
    )
    cells, weights = grid[:, :-1], grid[:, -1]
    rng = np.random.default_rng(0)
    runs = [
        _weighted_kmeans(cells, weights, min(num_clusters, len(cells)), rng)
        for _ in range(_RESTARTS)
    ]
    return min(runs)[1]


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Return the cost and centroids of one run with k-means++ initialisation (Arthur and Vassilvitskii, 2007)."""

    def squared_distances() -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids = cells[rng.choice(len(cells), 1, p=weights / weights.sum())]
    while len(centroids) < num_clusters:
        sampling_weights = weights * squared_distances().min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    labels = None
    while not np.array_equal(labels, labels := squared_distances().argmin(axis=1)):
        for label in np.unique(labels):
            centroids[label] = np.average(
                cells[labels == label], axis=0, weights=weights[labels == label]
            )
    return float(weights @ squared_distances().min(axis=1)), centroids.tolist()
