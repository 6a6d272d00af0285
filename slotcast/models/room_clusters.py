"""Cluster rooms by their hourly teaching usage with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, hour, lit, map_from_entries, struct

from slotcast.functions.text import name_key_or_null
from slotcast.sources.storage import in_parallel, materialize

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def build_usage_profiles(events: DataFrame) -> DataFrame:
    """Return each room's ``n_events`` and ``profile``, its fraction of events per start hour."""
    hourly_counts = (
        events.groupBy(
            name_key_or_null("room_id").alias("room"), hour("start_time").alias("hour")
        )
        .count()
        .filter("room IS NOT NULL")
    )
    room_counts = hourly_counts.groupBy("room").agg(
        F.sum("count").alias("n_events"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("counts"),
    )
    return room_counts.selectExpr(
        "room",
        "n_events",
        "transform(sequence(0, 23), hour -> coalesce(counts[hour], 0) / n_events) AS profile",
    )


def cluster_rooms(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add a zero-based ``cluster`` id to each room."""
    profiles = materialize(profiles)
    # Spark's k-means fails unless there are at least two distinct points.
    if profiles.agg(F.min("profile") < F.max("profile")).first()[0] is not True:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster")
        for seed in _SEEDS
    ]
    models = in_parallel(
        profiles.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
