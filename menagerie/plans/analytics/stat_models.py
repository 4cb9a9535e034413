"""Clustering and imputation models for the six main stats."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    struct,
    when,
)

from menagerie.datasets import MAIN_STATS
from menagerie.plans.warehouse.stats import read_current_stats, pivot_stats
from menagerie.sources.workspace import materialize

# Stats outside this range are treated as load errors.
PLAUSIBLE_POWER_RANGE = (1, 255)

NUM_BUILD_CLUSTERS = 5

# K-means convergence tolerances (maximum centroid shift, in power points) for initialization and for the final fit.
_SEED_TOLERANCE, _BUILD_TOLERANCE = 1.0, 1e-3
_NO_LIMIT = 2**31 - 1

Point = Sequence[float]


def stat_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creatures with six plausible main stats into five typical builds using k-means."""
    return cluster_builds(
        materialize(read_plausible_stats(spark, data_dir).dropna()), NUM_BUILD_CLUSTERS
    )


def impute_missing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a creature's single missing main stat from the other five using least-squares regression."""
    return predict_gaps(materialize(read_plausible_stats(spark, data_dir)))


def read_plausible_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current main stats pivoted to one row per creature, with nulls for missing or out-of-range values."""
    plausible_stats = read_current_stats(spark, data_dir).filter(
        col("power").between(*PLAUSIBLE_POWER_RANGE)
    )
    return pivot_stats(plausible_stats).select("creature_name", *MAIN_STATS)


def cluster_builds(points: DataFrame, num_clusters: int, seed: int = 0) -> DataFrame:
    """Return each creature's ``cluster_id`` and its ``distance`` from the cluster mean."""
    centroids = (
        [np.zeros(len(MAIN_STATS))]
        if points.isEmpty()
        else _fit_centroids(points, num_clusters, seed)
    )

    # K-means may leave a cluster empty. Reseed it with the point farthest from its assigned centroid.
    while True:
        assigned = points.select(
            "*", _nearest_centroid(centroids).alias("nearest")
        ).select(*points.columns, "nearest.*")
        summary = (
            assigned.groupBy("cluster_id")
            .agg(array(*map(avg, MAIN_STATS)))
            .orderBy("cluster_id")
            .collect()
        )
        centroids = [centroids[cluster_id] for cluster_id, _ in summary] or centroids
        means = [mean for _, mean in summary] or centroids
        candidates = (
            assigned.filter(col("distance") > 0)
            .orderBy(desc("distance"), *MAIN_STATS)
            .select(*MAIN_STATS)
        )
        farthest = candidates.first() if len(centroids) < num_clusters else None
        if farthest is None:
            break
        centroids.append(np.array(farthest, dtype=float))

    labelled = points.withColumn(
        "cluster_id", _nearest_centroid(centroids)["cluster_id"]
    )
    distance = get(array(*map(_distance_to, means)), "cluster_id")
    return labelled.select("creature_name", "cluster_id", distance.alias("distance"))


def predict_gaps(stats: DataFrame) -> DataFrame:
    """Return one row per creature missing exactly one stat, predicted by linear regression on the other five.

    All six regressions share one Gram matrix, so a single aggregation suffices and only a 7x7 matrix is collected to
    the driver. Its entries are integer sums and therefore exact.
    """
    terms = [lit(1), *map(col, MAIN_STATS)]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = (
        stats.dropna()
        .agg(*(F.sum(terms[row] * terms[column]) for row, column in index_pairs))
        .first()
    )
    gram = np.zeros((len(terms), len(terms)))
    for (row, column), total in zip(index_pairs, sums):
        gram[row, column] = gram[column, row] = total or 0

    def predict_stat(target: int, name: str) -> Column:
        features = [index for index in range(len(terms)) if index != target]
        weights = np.linalg.lstsq(
            gram[np.ix_(features, features)], gram[features, target], rcond=None
        )[0]
        value = sum(
            terms[index] * float(weight) for index, weight in zip(features, weights)
        )
        prediction = struct(
            lit(name).alias("characteristic"), value.alias("predicted_power")
        )
        return when(terms[target].isNull(), prediction)

    missing_one_stat = stats.filter(
        sum(col(name).isNull().cast("int") for name in MAIN_STATS) == 1
    )
    imputed = coalesce(
        *(predict_stat(target, name) for target, name in enumerate(MAIN_STATS, start=1))
    )
    return missing_one_stat.select("creature_name", imputed.alias("gap")).select(
        "creature_name", "gap.*"
    )


def _fit_centroids(points: DataFrame, num_clusters: int, seed: int) -> list[Point]:
    """Run k-means, initialized by fitting four times as many clusters and merging them with Ward's criterion.

    When run directly with the target number of clusters, k-means often splits one natural cluster and merges two
    others, and takes many more passes over the data to converge.
    """
    vectors = points.select(array_to_vector(array(*MAIN_STATS)).alias("features"))
    model = KMeans(
        k=4 * num_clusters, seed=seed, tol=_SEED_TOLERANCE, maxIter=_NO_LIMIT
    ).fit(vectors)
    clusters = [
        (size, centroid)
        for size, centroid in zip(model.summary.clusterSizes, model.clusterCenters())
        if size
    ]

    def compute_merge_cost(pair: tuple[int, int]) -> float:
        (size, centroid), (other_size, other_centroid) = (
            clusters[index] for index in pair
        )
        return (
            size
            * other_size
            / (size + other_size)
            * np.sum((centroid - other_centroid) ** 2)
        )

    while len(clusters) > num_clusters:
        first, second = min(
            combinations(range(len(clusters)), 2), key=compute_merge_cost
        )
        sizes, centroids = zip(clusters[first], clusters.pop(second))
        clusters[first] = (sum(sizes), np.average(centroids, axis=0, weights=sizes))
    return _refine_centroids(points, [centroid for _, centroid in clusters])


def _refine_centroids(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Update each centroid to the mean of its assigned points until convergence (Lloyd's algorithm)."""
    while True:
        means = dict(
            points.groupBy(_nearest_centroid(centroids)["cluster_id"])
            .agg(array(*map(avg, MAIN_STATS)))
            .collect()
        )
        previous, centroids = centroids, [
            np.array(means.get(index, centroid))
            for index, centroid in enumerate(centroids)
        ]
        if (
            np.linalg.norm(np.subtract(centroids, previous), axis=1).max()
            <= _BUILD_TOLERANCE
        ):
            return centroids


def _distance_to(centre: Point) -> Column:
    squared_diffs = (
        f"pow({name} - ({float(value)}D), 2)" for name, value in zip(MAIN_STATS, centre)
    )
    return expr(f"sqrt({' + '.join(squared_diffs)})")


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    candidates = (
        struct(
            _distance_to(centroid).alias("distance"),
            lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))
