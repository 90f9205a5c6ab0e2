"""Peer search, style clustering and PCA. All use ranks to limit the influence of outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.functions.arrays import literal_array
from sharesift.operators.correlation import varies
from sharesift.operators.frames import create_small_df
from sharesift.operators.lineage import materialize
from sharesift.operators.neighbours import nearest_neighbours
from sharesift.operators.ranking import Ranking, smallest_first
from sharesift.operators.selection import top_per_key

PEER_METRICS = ("market_cap_m", "roce_pct", "gross_gearing_pct", "dividend_yield_pct")
STYLE_AXES = {
    "value_coord": "earnings_yield",
    "quality_coord": "roce_pct",
    "gearing_coord": "gross_gearing_pct",
    "income_coord": "dividend_yield_pct",
}
FACTOR_RATIOS = (
    "roce_pct",
    "pe_ratio",
    "price_to_book",
    "dividend_yield_pct",
    "net_gearing_pct",
    "eps_growth_pct",
)
KMEANS_TRIALS = 8
MAX_ITERATIONS = 25
# K-means has converged when centroids move less than this along each axis, scaled to unit length.
CONVERGENCE_TOLERANCE = 0.01


def rank_metrics(
    df: DataFrame, metrics: Sequence[str], keep: Sequence[str] = ()
) -> Ranking:
    """Drop rows with nulls in the selected columns and replace each metric with its rank."""
    complete_df = df.select(*keep, *metrics).dropna()
    return Ranking.of(complete_df).rank(
        **{name: smallest_first(name) for name in metrics}
    )


def find_sector_peers(snapshots: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each company's nearest neighbours within its sector, using ranks scaled to a maximum of 1."""
    ranked = rank_metrics(snapshots, PEER_METRICS, keep=["ticker", "sector"])
    peers = nearest_neighbours(
        ranked.rows, "ticker", "sector", PEER_METRICS, ranked.size, num_peers
    )
    return peers.select(
        "ticker",
        F.col("position").alias("peer_pos"),
        "sector",
        F.col("neighbour").alias("peer_ticker"),
        (F.col("distance") / ranked.size).alias("distance"),
    )


def assign_style_clusters(
    companies: DataFrame, num_clusters: int = 8, axes: Mapping[str, str] = STYLE_AXES
) -> DataFrame:
    """Assign each company to a k-means cluster and compute its distance to the cluster centroid.

    Several trials share each pass over the data, and the one with the lowest inertia is selected. Each is
    seeded with the points that hash lowest for that trial. Unlike MLlib's initialization, this does not
    depend on partitioning. Rank sums are also exact, so the clustering is deterministic.
    """
    ranked = rank_metrics(companies, list(axes.values()), keep=["ticker"])
    points = materialize(
        ranked.rows.select("ticker", F.array(*axes.values()).alias("point"))
    )
    trial_points = points.withColumn(
        "trial", F.explode(F.sequence(F.lit(0), F.lit(KMEANS_TRIALS - 1)))
    )
    candidates = trial_points.select("trial", "point").distinct()
    seeds = top_per_key(
        candidates, ["trial"], [F.xxhash64("trial", "point")], num_clusters, "place"
    )
    initial_centroids = [
        point for *_, point in sorted(seeds.select("trial", "place", "point").collect())
    ]
    centroids = np.reshape(initial_centroids, (KMEANS_TRIALS, -1, len(axes)))
    for _ in range(MAX_ITERATIONS):
        assignments = trial_points.withColumn(
            "cluster_id", _nearest_centroid(centroids)
        )
        new_centroids, costs = _update_centroids(assignments, centroids)
        if np.allclose(
            new_centroids, centroids, rtol=0, atol=CONVERGENCE_TOLERANCE * ranked.size
        ):
            break
        centroids = new_centroids
    squared_distance = F.get(_squared_distances(new_centroids), "cluster_id")
    return assignments.where(F.col("trial") == int(costs.argmin())).select(
        "ticker",
        *((F.col("point")[i] / ranked.size).alias(axis) for i, axis in enumerate(axes)),
        "cluster_id",
        (F.sqrt(squared_distance) / ranked.size).alias("distance"),
    )


def compute_principal_components(
    snapshots: DataFrame, ratios: Sequence[str] = FACTOR_RATIOS
) -> DataFrame:
    """Return the eigenvectors of the ratios' rank correlation matrix, by descending eigenvalue.

    Each is oriented so that its largest-magnitude loading is positive. The result is empty if a
    ratio is constant or there are no more companies than ratios.
    """
    ranked = rank_metrics(snapshots, ratios)
    covariance_sql = ", ".join(
        f"covar_pop({left}, {right})" for left in ratios for right in ratios
    )
    covariances, *has_variance = ranked.rows.agg(
        F.expr(f"array({covariance_sql})"), *map(varies, ratios)
    ).first()
    loadings = []
    if ranked.size > len(ratios) and all(has_variance):
        cov_matrix = np.reshape(covariances, (len(ratios), -1))
        stddevs = np.sqrt(cov_matrix.diagonal())
        eigenvalues, eigenvectors = np.linalg.eigh(
            cov_matrix / np.outer(stddevs, stddevs)
        )
        for component, index in enumerate(np.argsort(-eigenvalues), 1):
            eigenvalue = float(eigenvalues[index])
            eigenvector = eigenvectors[:, index]
            oriented_vector = (
                eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            ).tolist()
            for ratio, loading in zip(ratios, oriented_vector, strict=True):
                loadings.append((component, ratio, loading, eigenvalue))
    schema = "component int, metric string, loading double, eigenvalue double"
    components = create_small_df(snapshots.sparkSession, schema, loadings)
    return components.withColumn("variance_share", F.col("eigenvalue") / len(ratios))


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return the squared distance from a row's point to each centroid in its trial."""
    trial_centroids = F.get(
        literal_array(centroids.tolist(), "array<array<array<double>>>"), "trial"
    )
    axes = range(centroids.shape[2])
    return F.transform(
        trial_centroids,
        lambda centroid: sum((F.col("point")[i] - centroid[i]) ** 2 for i in axes),
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    squared_distances = _squared_distances(centroids)
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)).cast("int")
        - 1
    )


def _update_centroids(
    assignments: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated centroids and each trial's cost: its inertia minus a constant shared by all trials."""
    new_centroids = centroids.copy()
    costs = np.zeros(KMEANS_TRIALS)
    averages = (F.avg(F.col("point")[i]) for i in range(centroids.shape[2]))
    cluster_stats = assignments.groupBy("trial", "cluster_id").agg(
        F.count("*"), *averages
    )
    for trial, cluster, cluster_size, *mean in sorted(cluster_stats.collect()):
        new_centroids[trial, cluster] = mean
        costs[trial] -= cluster_size * np.square(mean).sum()
    return new_centroids, costs
