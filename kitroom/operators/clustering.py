"""Cluster teams into signing profiles with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from kitroom.scratch import materialize

FEATURE_COLUMNS = ("prom_edad", "prom_alt", "max_valor")

_SEEDS = range(20)


def cluster_teams(teams: DataFrame, n_clusters: int) -> DataFrame:
    """Add ``cluster_id`` based on standardized mean age, mean height and log of the maximum value."""
    teams = materialize(teams)
    team_features = teams.withColumn("point", _standardize_features(teams))
    # Fit duplicate points as one weighted point, so they cannot initialize two centroids.
    points = materialize(team_features.groupBy("point").count())
    effective_k = points.limit(n_clusters).count()
    if effective_k < 2:
        return teams.withColumn("cluster_id", lit(0))
    model = _fit_kmeans(
        points.withColumn("features", array_to_vector("point")), effective_k
    )
    predictions = model.transform(
        team_features.withColumn("features", array_to_vector("point"))
    )
    return predictions.select(*teams.columns, col("prediction").alias("cluster_id"))


def _standardize_features(teams: DataFrame) -> Column:
    age, height, value = (col(name).cast("double") for name in FEATURE_COLUMNS)
    features = [age, height, log1p(greatest(value, lit(0.0)))]
    stats = teams.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return array(
        *(
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(features, stats)
        )
    )


def _fit_kmeans(points: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with another seed if any cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=n_clusters, weightCol="count", seed=seed, maxIter=100, tol=0.01
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model
    raise RuntimeError(
        f"K-means did not find {n_clusters} clusters from {len(_SEEDS)} seeds"
    )
