"""Lloyd's k-means from given initial centroids, with one aggregation scan per iteration.

MLlib's k-means initialises from a random sample, so its results depend on the input partitioning.
This implementation is deterministic: it uses no randomness and sums coordinates as fixed-point
integers, so summation order does not matter and the same points always give the same clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[tuple[float, ...]]

_STEPS_PER_UNIT = 1 << 20


def nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    distances = _squared_distances(features, centroids)
    min_distance = F.array_min(F.array(*distances))
    return F.coalesce(
        *[F.when(dist == min_distance, i) for i, dist in enumerate(distances)]
    )


def fit_centroids(
    points_df: DataFrame,
    features: Sequence[str],
    initial_centroids: Centroids,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> Centroids:
    """Update centroids until at most a ``tolerance`` fraction of points would be reassigned.

    Features should be standardised, and ``points_df`` should be cheap to rescan. The centroid of an
    empty cluster is reinitialised to the point farthest from all centroids, provided another
    cluster can be split.
    """
    previous, centroids = None, list(initial_centroids)
    for _ in range(max_iterations):
        cluster = nearest_centroid(features, centroids)
        is_reassigned = (
            F.lit(True)
            if previous is None
            else cluster != nearest_centroid(features, previous)
        )
        cluster_stats = _collect_cluster_stats(
            points_df, features, cluster, is_reassigned
        )
        empty_ids = [i for i in range(len(centroids)) if i not in cluster_stats]
        splittable_ids = [i for i, stats in cluster_stats.items() if stats.mixed]
        if empty_ids and splittable_ids:
            candidates_df = points_df.filter(cluster.isin(splittable_ids))
            previous, centroids = None, _update_centroids(cluster_stats, centroids)
            centroids[empty_ids[0]] = _find_farthest_point(
                candidates_df, features, [centroids[i] for i in cluster_stats]
            )
            continue
        num_points = sum(stats.size for stats in cluster_stats.values())
        if (
            sum(stats.moved for stats in cluster_stats.values())
            <= tolerance * num_points
        ):
            return previous or centroids
        previous, centroids = centroids, _update_centroids(cluster_stats, centroids)
    raise RuntimeError(
        f"The clusters did not settle within {max_iterations} iterations"
    )


def _collect_cluster_stats(
    points_df: DataFrame,
    features: Sequence[str],
    cluster: Column,
    is_reassigned: Column,
) -> dict:
    scaled_sums = [
        F.sum(F.rint(F.col(name) * _STEPS_PER_UNIT).cast("long")) for name in features
    ]
    feature_varies = [F.min(name) < F.max(name) for name in features]
    stats_df = points_df.groupBy(cluster.alias("cluster")).agg(
        F.count("*").alias("size"),
        F.count_if(is_reassigned).alias("moved"),
        F.array(*scaled_sums).alias("steps"),
        F.array_max(F.array(*feature_varies)).alias("mixed"),
    )
    return {row.cluster: row for row in stats_df.collect()}


def _update_centroids(cluster_stats: dict, centroids: Centroids) -> Centroids:
    means = {
        cluster_id: tuple(
            scaled_sum / stats.size / _STEPS_PER_UNIT for scaled_sum in stats.steps
        )
        for cluster_id, stats in cluster_stats.items()
    }
    return [
        means.get(cluster_id, centroid) for cluster_id, centroid in enumerate(centroids)
    ]


def _find_farthest_point(
    points_df: DataFrame, features: Sequence[str], centroids: Centroids
) -> tuple[float, ...]:
    distance = F.array_min(F.array(*_squared_distances(features, centroids)))
    return tuple(
        points_df.orderBy(distance.desc(), *features).select(*features).first()
    )


def _squared_distances(features: Sequence[str], centroids: Centroids) -> list[Column]:
    diffs = [
        [F.col(name) - coord for name, coord in zip(features, centroid)]
        for centroid in centroids
    ]
    return [sum(diff * diff for diff in centroid_diffs) for centroid_diffs in diffs]
