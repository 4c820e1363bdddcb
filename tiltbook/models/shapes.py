"""Cluster order books by their quantity distribution across the top levels."""

import warnings
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, expr, get, lit, sqrt

from tiltbook.execution import checkpoint_df, run_concurrently
from tiltbook.functions.depth import WEIGHTED_DEPTH, level_shares
from tiltbook.operators.events import filter_quoted_events


def cluster_shapes(
    events: DataFrame,
    n_clusters: int = 3,
    n_init: int = 2,
    depth: int = WEIGHTED_DEPTH,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each quoted book's k-means cluster and its distance to the cluster centroid.

    k-means can converge to a poor local optimum, so ``n_init`` seeds run concurrently and the lowest-cost model is
    used. Warns if that run did not converge within ``max_iterations``.
    """
    shapes = filter_quoted_events(events).select(
        "arrival_seq", "symbol", level_shares("+", depth).alias("shape")
    )
    books = checkpoint_df(shapes.distinct()).withColumn(
        "features", array_to_vector("shape")
    )
    if books.isEmpty():
        return books.select(
            "arrival_seq",
            "symbol",
            lit(0).alias("cluster_id"),
            lit(0.0).alias("distance"),
        )

    params = {
        "k": n_clusters,
        "maxIter": max_iterations,
        "tol": 3e-4,
        "predictionCol": "cluster_id",
    }
    estimators = [KMeans(seed=seed, **params) for seed in range(n_init)]
    models = run_concurrently(
        events.sparkSession,
        *[partial(estimator.fit, books) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        warnings.warn(
            f"the shapes had not converged after {max_iterations} iterations",
            RuntimeWarning,
            stacklevel=2,
        )

    # The model's centroids lag its assignments by one iteration, so recompute them (one row per cluster).
    assignments = best_model.transform(books)
    centroid = array(*[avg(get("shape", level)) for level in range(depth)])
    centroids = assignments.groupBy("cluster_id").agg(centroid.alias("mean"))
    distance = sqrt(
        expr(
            " + ".join(
                f"pow(shape[{level}] - mean[{level}], 2)" for level in range(depth)
            )
        )
    )
    with_centroids = assignments.join(broadcast(centroids), "cluster_id")
    return with_centroids.select(
        "arrival_seq", "symbol", "cluster_id", distance.alias("distance")
    )
