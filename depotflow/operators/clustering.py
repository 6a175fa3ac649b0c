"""K-means clustering, run to convergence with no empty clusters."""

from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.sources.scratch import materialize

_STARTS = 2
_MAX_STARTS = 20
_MAX_ITERATIONS = 300


def assign_clusters(df: DataFrame, features_col: str, k: int) -> DataFrame:
    """Add each row's ``cluster`` id and the Euclidean ``distance`` to that cluster's centroid.

    ``features_col`` holds arrays of doubles. The number of clusters is ``k``, capped at the number
    of distinct points. The lowest-cost model from several seeded restarts is used.
    """
    df = materialize(df, "points")
    k = df.select(features_col).distinct().limit(k).count()
    if k < 2:
        return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    vectors = df.select(array_to_vector(F.col(features_col)).alias("features"))
    kmeans = KMeans(k=k, initSteps=k, maxIter=_MAX_ITERATIONS, tol=0.0)
    models = (kmeans.setSeed(seed).fit(vectors) for seed in range(_MAX_STARTS))
    valid_models = list(
        islice((model for model in models if _n_clusters(model) == k), _STARTS)
    )
    if not valid_models:
        raise RuntimeError(f"Found no split into {k} clusters in {_MAX_STARTS} starts")
    best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
    nearest = F.least(
        *[
            F.struct(
                _euclidean_distance(features_col, centroid.tolist()).alias("distance"),
                F.lit(i).alias("cluster"),
            )
            for i, centroid in enumerate(best_model.clusterCenters())
        ]
    )
    return df.withColumn("_nearest", nearest).select(*df.columns, "_nearest.*")


def _n_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)


def _euclidean_distance(features_col: str, centroid: list[float]) -> Column:
    squared_diffs = F.zip_with(
        features_col, F.lit(centroid), lambda x, y: (x - y) * (x - y)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
