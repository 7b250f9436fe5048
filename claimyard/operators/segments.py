"""Cluster billing providers into peer groups by their mix of code families."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from claimyard.functions.codes import CODE_FAMILIES
from claimyard.functions.sql import literal, to_aliased_columns
from claimyard.operators.peers import sum_payments_by_family
from claimyard.sources.scratch import checkpoint_with_metrics

Centroid = list[float]

# Clustering has converged once every centroid is within this distance of its cluster's mean.
_TOLERANCE = 0.004
_SEED = 1


def compute_service_mixes(claims: DataFrame) -> DataFrame:
    """Sum positive payments per billing NPI, with each code family's share in the ``mix`` array."""
    share_exprs = ", ".join(
        f"sum(if(code_family = {literal(family)}, double(total_paid), 0)) / double(sum(total_paid))"
        for family in CODE_FAMILIES
    )
    agg_exprs = to_aliased_columns(
        total_paid="sum(total_paid)", mix=f"array({share_exprs})"
    )
    return sum_payments_by_family(claims).groupBy("npi").agg(*agg_exprs)


def _assign_clusters(mixes: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest centroid's index as ``segment``, and the Euclidean ``distance`` to it."""
    centroid_arrays = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    squared_diffs = "zip_with(mix, centre, (x, y) -> (x - y) * (x - y))"
    squared_dists = f"transform(array({centroid_arrays}), centre -> aggregate({squared_diffs}, 0D, (a, b) -> a + b))"
    return mixes.selectExpr("*", f"{squared_dists} AS _squared").selectExpr(
        *mixes.columns,
        "int(array_position(_squared, array_min(_squared)) - 1) AS segment",
        "sqrt(array_min(_squared)) AS distance",
    )


def _refine_clusters(
    mixes: DataFrame, centroids: list[Centroid], num_clusters: int
) -> DataFrame:
    """Run Lloyd's algorithm until the centroids converge, reseeding any missing clusters.

    k-means may return fewer clusters than the data allows. In that case, the provider farthest
    from its nearest centroid seeds a new one. Each iteration reduces the sum of squared distances,
    so the loop terminates.
    """
    mean_exprs = ", ".join(f"avg(mix[{index}])" for index in range(len(CODE_FAMILIES)))
    agg_exprs = to_aliased_columns(
        mean=f"array({mean_exprs})", varied="min(xxhash64(mix)) < max(xxhash64(mix))"
    )
    while True:
        assigned = _assign_clusters(mixes, centroids)
        clusters = sorted(assigned.groupBy("segment").agg(*agg_exprs).collect())
        splittable_ids = [str(row.segment) for row in clusters if row.varied]
        if len(clusters) < num_clusters and splittable_ids:
            candidates = assigned.filter(f"segment IN ({', '.join(splittable_ids)})")
            farthest_mix = (
                candidates.orderBy("distance", "mix", ascending=False).first().mix
            )
            centroids = [*(centroids[row.segment] for row in clusters), farthest_mix]
        elif all(
            math.dist(row.mean, centroids[row.segment]) <= _TOLERANCE
            for row in clusters
        ):
            return assigned
        else:
            centroids = [row.mean for row in clusters]


def cluster_by_service_mix(claims: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster billing providers with k-means; ``distance`` measures how atypical each one is.

    Returns fewer than ``num_clusters`` clusters only if there are fewer distinct mixes.
    """
    # k-means samples its initial centroids by row position, so sort to make runs reproducible.
    sorted_mixes = compute_service_mixes(claims).sortWithinPartitions("npi")
    mixes, metrics = checkpoint_with_metrics(sorted_mixes, providers="count(*)")
    centroids = [[0.0] * len(CODE_FAMILIES)]
    if metrics["providers"] > num_clusters > 1:
        features = mixes.select(array_to_vector("mix").alias("features"))
        model = KMeans(k=num_clusters, seed=_SEED, tol=_TOLERANCE / 2, maxIter=100).fit(
            features
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return _refine_clusters(mixes, centroids, num_clusters).drop("mix")
