"""k-means on the full dataset, with random restarts and a convergence check."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, lit

from tallyhouse.session import map_concurrently

RESTARTS = 8
MAX_PASSES = 100
SEEDING_PASSES = 5
CONVERGENCE_TOLERANCE = 1e-3

# Maximum fraction of rows that may be closer to another cluster's centroid than to their own.
MAX_MISASSIGNED_FRACTION = 0.03


class ConvergenceError(RuntimeError):
    """Raised when the best run leaves too many rows assigned to the wrong cluster."""


@dataclass(frozen=True)
class Clustering:
    """The assignment expression (``cluster``) and each non-empty cluster's centroid (``means``)."""

    cluster: Column
    means: dict[int, list[float]]


def fit_clusters(
    points: DataFrame, feature_cols: Sequence[str], k: int, max_iter: int = MAX_PASSES
) -> Clustering:
    """Run k-means with several seeds and return the clustering with the lowest training cost.

    ``points`` must not be empty. It is read several times; materialize it first if it is expensive.
    """
    feature_array = array(*feature_cols)
    min_point, max_point = points.agg(
        F.min(feature_array), F.max(feature_array)
    ).first()
    if min_point == max_point:
        # Spark's k-means fails on a single distinct point.
        return Clustering(lit(0), {0: min_point})
    vectors = points.select(array_to_vector(feature_array).alias("features"))

    def fit_with_seed(seed: int) -> tuple[float, list[list[float]]]:
        params = {
            "maxIter": max_iter,
            "initSteps": SEEDING_PASSES,
            "tol": CONVERGENCE_TOLERANCE,
        }
        model = KMeans(k=k, seed=seed, **params).fit(vectors)
        return model.summary.trainingCost, [
            center.tolist() for center in model.clusterCenters()
        ]

    _, centers = min(
        map_concurrently(points.sparkSession, fit_with_seed, range(RESTARTS))
    )
    cluster = _nearest_center(feature_cols, dict(enumerate(centers)))
    means = dict(points.groupBy(cluster).agg(array(*map(avg, feature_cols))).collect())
    misassigned_fraction = points.agg(
        avg((_nearest_center(feature_cols, means) != cluster).cast("int"))
    ).first()[0]
    if misassigned_fraction > MAX_MISASSIGNED_FRACTION:
        raise ConvergenceError(
            f"{misassigned_fraction:.1%} of the rows are misplaced after {max_iter} passes."
        )
    return Clustering(cluster, means)


def _nearest_center(
    feature_cols: Sequence[str], centers: dict[int, list[float]]
) -> Column:
    """Return the cluster id of the nearest center by squared Euclidean distance."""
    candidates = []
    for cluster_id, center in centers.items():
        diffs = [f"({name} - {value!r}D)" for name, value in zip(feature_cols, center)]
        squared_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        candidates.append(
            f"struct({squared_distance} AS distance, {cluster_id} AS number)"
        )
    return expr(f"array_min(array({', '.join(candidates)})).number")
