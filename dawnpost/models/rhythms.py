"""Cluster users by the hourly distribution of their tracked time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from dawnpost import scratch
from dawnpost.functions.instants import local_time
from dawnpost.operators.activity import local_spans

N_RHYTHMS = 4

_HOURS = range(24)
# K-means can converge to a poor local optimum, so try several seeds and keep the best fit.
_SEEDS = (1, 2, 3)
_USERS_PER_TASK = 200_000
_MIN_TASKS = 8


def build_hourly_profiles(
    activity_log: DataFrame, user_locations: DataFrame
) -> DataFrame:
    """Return `tracked_seconds`, `peak_hour` and a 24-hour share `profile` per user with a span."""
    hour = F.hour(local_time(col("ts_utc"), col("tz")))
    by_hour = col("by_hour")
    tracked_seconds = col("tracked_seconds").cast("double")
    totals = transform(
        lit(list(_HOURS)), lambda h: zeroifnull(try_element_at(by_hour, h))
    )
    return (
        local_spans(activity_log, user_locations)
        .groupBy("user_id", hour.alias("hour"))
        .agg(F.sum(col("seconds").cast("decimal(19,0)")).alias("seconds"))
        .groupBy("user_id")
        .agg(
            F.sum("seconds").alias("tracked_seconds"),
            map_from_entries(collect_list(struct("hour", "seconds"))).alias("by_hour"),
        )
        .withColumn("totals", totals)
        .select(
            "user_id",
            col("tracked_seconds").try_cast("long").alias("tracked_seconds"),
            (array_position("totals", array_max("totals")) - 1).alias("peak_hour"),
            transform("totals", lambda total: total / tracked_seconds).alias("profile"),
        )
    )


def _fit_k_means(profiles: DataFrame, n_clusters: int) -> list[list[float]]:
    # Seeded initialization samples rows by position, so make the row order deterministic first.
    n_partitions = max(profiles.count() // _USERS_PER_TASK, _MIN_TASKS)
    features = scratch.checkpoint(
        profiles.repartition(n_partitions, "user_id")
        .sortWithinPartitions("user_id")
        .select(array_to_vector("profile").alias("features"))
    )
    models = [
        KMeans(k=n_clusters, seed=seed, maxIter=100, tol=1e-5).fit(features)
        for seed in _SEEDS
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.round(9).tolist() for centroid in best_model.clusterCenters()]


def fit(profiles: DataFrame, n_clusters: int = N_RHYTHMS) -> list[list[float]]:
    """Cluster the profiles and return up to `n_clusters` centroids, sorted by peak hour."""
    sample = [
        row.profile
        for row in profiles.select("profile").distinct().take(n_clusters + 1)
    ]
    centroids = (
        sample if len(sample) <= n_clusters else _fit_k_means(profiles, n_clusters)
    )
    return sorted(
        centroids, key=lambda centroid: (centroid.index(max(centroid)), centroid)
    )


def _squared_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def assign_clusters(centroids: list[list[float]], profiles: DataFrame) -> DataFrame:
    """Add the `cluster_id` of each profile's nearest centroid."""
    distances = transform(
        lit(centroids).cast("array<array<double>>"),
        lambda centroid: _squared_distance(col("profile"), centroid),
    )
    nearest = array_position("distances", array_min("distances")) - 1
    distances_df = profiles.withColumn("distances", distances)
    return distances_df.withColumn("cluster_id", nearest).drop("distances")


def mean_profiles(members: DataFrame) -> DataFrame:
    """Return `n_users` and `mean_profile` for each cluster."""
    # Decimal sums are deterministic regardless of task completion order.
    shares = (col("profile")[hour].cast("decimal(19,18)") for hour in _HOURS)
    mean = array(*(avg(share).cast("double") for share in shares))
    return members.groupBy("cluster_id").agg(
        count("*").alias("n_users"), mean.alias("mean_profile")
    )


def with_distances(members: DataFrame, means: DataFrame) -> DataFrame:
    """Replace each member's profile with its squared `distance` from the cluster's mean profile."""
    distance = _squared_distance(col("profile"), col("mean_profile")).alias("distance")
    return members.join(means, "cluster_id").select(
        "user_id", "tracked_seconds", "peak_hour", "cluster_id", distance
    )
