"""K-means clustering of communes by their age-at-death distribution.

Results are independent of row order and partitioning: centroids are initialized from a fixed-size
grid summary of all profiles, and all sums use fixed-point arithmetic.
"""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeledger.functions.ages import fractional_age
from lifeledger.functions.places import has_place
from lifeledger.workspace import materialize

AGE_GROUPS = tuple(pairwise((0, 45, 70, 85, math.inf)))

GRID_STEPS = 16
RESTARTS = 20
MAX_PASSES = 1000
CONVERGENCE_THRESHOLD = 0.995

_FIXED_POINT_SCALE = 2**32


def age_profiles(deaths: DataFrame, threshold: int = 10) -> DataFrame:
    """Compute each commune's `profile`: its share of deaths in each of `AGE_GROUPS`.

    Only communes with more than `threshold` records with a valid age are included.
    """
    age = fractional_age()
    shares = [
        F.count_if((age >= low) & (age < high)) / F.count("*")
        for low, high in AGE_GROUPS
    ]
    return (
        deaths.filter(has_place() & (age >= 0))
        .groupBy("code_lieu_deces")
        .agg(F.count("*").alias("dated_records"), F.array(*shares).alias("profile"))
        .filter(F.col("dated_records") > threshold)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a zero-based `cluster` label to each profile."""
    materialized = materialize(profiles, "age-profiles")
    points, weights = _summarize_grid(materialized)
    if not len(points):
        return materialized.withColumn("cluster", F.lit(0))
    rng = np.random.default_rng(0)
    runs = (
        _fit_weighted_k_means(points, weights, num_clusters, rng)
        for _ in range(RESTARTS)
    )
    _, initial_centroids = min(runs, key=lambda run: run[0])
    centroids = _refine_centres(
        materialized, sorted(initial_centroids.tolist()), num_clusters
    )
    return materialized.withColumn("cluster", _nearest_centre(centroids)["cluster"])


def _age_group_shares() -> list[Column]:
    return [F.col("profile")[i] for i in range(len(AGE_GROUPS))]


def _mean_profile() -> Column:
    totals = (
        F.sum(F.floor(share * _FIXED_POINT_SCALE)) for share in _age_group_shares()
    )
    return F.array(
        *(total / F.count("*") / _FIXED_POINT_SCALE for total in totals)
    ).alias("mean")


def _nearest_centre(centroids: list[list[float]]) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and `cluster` index."""

    def candidate(index: int, centroid: list[float]) -> Column:
        distance = sum(
            (share - mean) ** 2 for share, mean in zip(_age_group_shares(), centroid)
        )
        return F.struct(distance.alias("distance"), F.lit(index).alias("cluster"))

    return F.array_min(F.array(*(candidate(*item) for item in enumerate(centroids))))


def _summarize_grid(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bucket profiles into a grid spanning their range and return each cell's mean and count."""
    ranges = profiles.agg(
        *(F.array(F.min(share), F.max(share)) for share in _age_group_shares())
    ).first()
    buckets = [
        F.width_bucket(share, F.lit(low), F.lit(high), GRID_STEPS)
        for share, (low, high) in zip(_age_group_shares(), ranges)
    ]
    cells = profiles.groupBy(*buckets).agg(_mean_profile(), F.count("*").alias("size"))
    summary = sorted(cells.select("mean", "size").collect())
    return np.array([row.mean for row in summary]), np.array(
        [row.size for row in summary], float
    )


def _fit_weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means once on the grid summary with k-means++ seeding; return cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, scores = points[:0], weights
    while len(centroids) < num_clusters and scores.any():
        centroids = np.vstack([centroids, rng.choice(points, p=scores / scores.sum())])
        scores = weights * squared_distances(centroids).min(axis=1)
    for _ in range(MAX_PASSES):
        labels = squared_distances(centroids).argmin(axis=1)
        membership = weights * (labels == np.unique(labels)[:, None])
        previous, centroids = centroids, membership @ points / membership.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(previous, centroids):
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _refine_centres(
    profiles: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all profiles until almost no cluster assignments change."""
    previous = None
    for _ in range(MAX_PASSES):
        is_unchanged = (
            F.col("cluster") == _nearest_centre(previous)["cluster"]
            if previous
            else F.lit(False)
        )
        groups = sorted(
            profiles.select("profile", F.inline(F.array(_nearest_centre(centroids))))
            .groupBy("cluster")
            .agg(
                _mean_profile(),
                F.count("*").alias("size"),
                F.count_if(is_unchanged).alias("stayed"),
                F.max(F.struct("distance", "profile")).alias("farthest"),
            )
            .collect()
        )
        means = [group.mean for group in groups]
        outlier = max(group.farthest for group in groups)
        if (
            len(groups) < num_clusters
            and outlier.distance > len(AGE_GROUPS) / _FIXED_POINT_SCALE**2
        ):
            previous = None
            centroids = [*means, outlier.profile]
        elif sum(g.stayed for g in groups) >= CONVERGENCE_THRESHOLD * sum(
            g.size for g in groups
        ):
            return previous
        else:
            previous, centroids = centroids, means
    raise RuntimeError(f"age profiles have not settled after {MAX_PASSES} passes")
