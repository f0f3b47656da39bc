"""Clustering of nodes by their daily noise profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from kerbwatch.analytics.readings import filter_valid_readings
from kerbwatch.functions.columns import all_not_null
from kerbwatch.functions.times import hour_of_day
from kerbwatch.session import checkpoint, create_local_dataframe
from kerbwatch.warehouse.catalog import Warehouse
from kerbwatch.warehouse.table import Table

HOURS = range(24)


def cluster_profiles_table(warehouse: Warehouse) -> Table:
    """Return the table of cluster centroids from the latest run."""
    return warehouse.table(
        "noise_cluster_profiles", "cluster int, nodes bigint, profile array<double>"
    )


def compute_noise_profiles(observations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute each node's mean-centred average noise by hour of day. Nodes missing any hour are excluded."""
    mean = aggregate("levels", lit(0.0), lambda acc, level: acc + level) / len(HOURS)
    return (
        filter_valid_readings(observations, sensors, "noise")
        .filter(all_not_null("vsn"))
        .groupBy("vsn", hour_of_day())
        .agg(avg("value_hrf").alias("level"))
        .groupBy("vsn")
        .agg(
            sort_array(collect_list(struct("hour_of_day", "level")))["level"].alias(
                "levels"
            )
        )
        .filter(size("levels") == len(HOURS))
        .select("vsn", transform("levels", lambda level: level - mean).alias("profile"))
    )


def cluster_nodes(
    observations: DataFrame,
    sensors: DataFrame,
    warehouse: Warehouse,
    num_clusters: int = 4,
    restarts: int = 3,
) -> DataFrame:
    """Cluster the nodes with k-means and store the centroids.

    Keeps the lowest-cost model from several seeded runs. Clusters are numbered by their smallest
    vsn, and ``distance`` is the Euclidean distance from a node's profile to its centroid.
    """
    spark = observations.sparkSession
    # Seeded initialization samples by row position, so fix the partitioning and order for reproducibility.
    profiles = checkpoint(
        compute_noise_profiles(observations, sensors)
        .repartition(spark.sparkContext.defaultParallelism, "vsn")
        .sortWithinPartitions("vsn")
    ).withColumn("features", array_to_vector(col("profile")))
    if profiles.isEmpty():
        return create_local_dataframe(spark, "vsn string, cluster int, distance double")

    models = (
        KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-9).fit(profiles)
        for seed in range(restarts)
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        profiles
    )
    centroids = checkpoint(
        assignments.groupBy("prediction")
        .agg(
            F.min("vsn").alias("first_vsn"),
            count("*").alias("nodes"),
            array(*(avg(col("profile")[hour]) for hour in HOURS)).alias("mean"),
        )
        .agg(
            sort_array(
                collect_list(struct("first_vsn", "prediction", "nodes", "mean"))
            ).alias("ordered")
        )
        .select(posexplode("ordered").alias("cluster", "summary"))
        .select("cluster", "summary.*")
    )
    cluster_profiles_table(warehouse).replace(
        centroids.withColumnRenamed("mean", "profile")
    )

    squared_diffs = zip_with("profile", "mean", lambda level, mean: (level - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(centroids), "prediction").select(
        "vsn", "cluster", distance.alias("distance")
    )
