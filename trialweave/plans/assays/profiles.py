"""Clustering samples into immune profiles by their cell markers."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    greatest,
    least,
    lit,
    log1p,
)

from trialweave.plans.assays.results import CELL_MARKERS, is_finite
from trialweave.workspace import materialize

# Convergence tolerance: a fit stops only when no centroid moves further than this, in log space.
_TOLERANCE = 1e-3
_UNLIMITED_ITERATIONS = 2**31 - 1


def cluster_profiles(
    results: DataFrame, n_clusters: int = 4, seed: int = 0, n_init: int = 8
) -> DataFrame:
    """Assign a ``cluster_id`` to each sample that has all markers, using k-means on log(1 + level).

    Trains on every distinct point, weighted by its sample count. A single fit can converge to a
    poor local optimum, so the best of ``n_init`` runs is kept. Clusters are numbered by ascending
    marker levels.
    """
    samples = results.select("vendor_id", "sample_id", *CELL_MARKERS).dropna(
        subset=CELL_MARKERS
    )
    samples = samples.filter(
        (least(*CELL_MARKERS) >= 0) & is_finite(greatest(*CELL_MARKERS))
    )
    log_levels = array(*map(log1p, CELL_MARKERS))
    point_counts = samples.groupBy(log_levels.alias("point")).count()
    points = materialize(point_counts.sortWithinPartitions("point"))
    n_clusters = min(n_clusters, points.count())
    if n_clusters < 2:
        return samples.withColumn("cluster_id", lit(0))

    points = points.withColumn("features", array_to_vector("point"))
    params = {
        "k": n_clusters,
        "weightCol": "count",
        "tol": _TOLERANCE,
        "maxIter": _UNLIMITED_ITERATIONS,
    }
    estimators = [KMeans(seed=seed * n_init + run, **params) for run in range(n_init)]
    with ThreadPoolExecutor(n_init) as pool:
        models = pool.map(lambda kmeans: kmeans.fit(points), estimators)
        best_model = min(models, key=lambda model: model.summary.trainingCost)

    center_sums = [center.sum() for center in best_model.clusterCenters()]
    cluster_order = lit(sorted(range(len(center_sums)), key=center_sums.__getitem__))
    cluster_id = (array_position(cluster_order, col("prediction")) - 1).cast("int")
    clustered = best_model.transform(
        samples.withColumn("features", array_to_vector(log_levels))
    )
    return clustered.select(*samples.columns, cluster_id.alias("cluster_id"))
