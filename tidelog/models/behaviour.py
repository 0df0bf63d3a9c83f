"""K-means clustering of devices by volume, burstiness and roaming."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.counts import count_windows
from tidelog.storage.outputs import write_table
from tidelog.storage.scratch import stage

# A device's feature vector consists of the natural logarithms of these columns.
FEATURE_COLUMNS = (
    "event_count",
    "active_minutes",
    "peak_minute_events",
    "distinct_blocks",
)

_MAX_ATTEMPTS = 10
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-3


def device_traits(events: DataFrame) -> DataFrame:
    """Aggregate events into one row of `FEATURE_COLUMNS` per device."""
    window_counts = stage(count_windows(events, ["device_id", "record_key"]))
    activity = (
        window_counts.groupBy("device_id", "window_start")
        .agg(F.sum("count").alias("count"))
        .groupBy("device_id")
        .agg(
            F.sum("count").alias("event_count"),
            F.count("*").alias("active_minutes"),
            F.max("count").alias("peak_minute_events"),
        )
    )
    distinct_blocks = F.count_distinct("record_key").alias("distinct_blocks")
    block_counts = window_counts.groupBy("device_id").agg(distinct_blocks)
    return activity.join(block_counts, "device_id")


def fit_centroids(devices: DataFrame, path: str, num_clusters: int = 4) -> None:
    """Fit and save one centroid (`centre`) per `cluster_id`, numbered by ascending event volume.

    If there are at most `num_clusters` distinct points, each point becomes a centroid.
    """
    points = stage(
        devices.groupBy(F.array(*map(F.log, FEATURE_COLUMNS)).alias("point")).count()
    )
    centroids = [row.point for row in points.take(num_clusters + 1)]
    if len(centroids) > num_clusters:
        centroids = _fit_k_means(points, num_clusters)
    centroid_array = F.lit(sorted(centroids)).cast("array<array<double>>")
    single_row_df = devices.sparkSession.range(1, numPartitions=1)
    write_table(
        single_row_df.select(
            F.posexplode(centroid_array).alias("cluster_id", "centre")
        ),
        path,
    )


def assign_clusters(devices: DataFrame, path: str) -> DataFrame:
    """Add the `cluster_id` of the nearest saved centroid."""
    candidates = [
        F.struct(
            sum(
                (F.log(feature) - value) ** 2
                for feature, value in zip(FEATURE_COLUMNS, centroid)
            ),
            F.lit(cluster_id),
        )
        for cluster_id, centroid in devices.sparkSession.read.parquet(path).collect()
    ]
    distances = F.array(*candidates).cast(
        "array<struct<distance: double, cluster_id: int>>"
    )
    return devices.withColumn("cluster_id", F.array_min(distances)["cluster_id"])


def _fit_k_means(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit weighted k-means, retrying with a new seed in the rare case of an empty cluster."""
    weighted_points = points.select(
        array_to_vector(F.col("point")).alias("features"), "count"
    )
    k_means = KMeans(
        k=num_clusters, weightCol="count", maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = k_means.setSeed(attempt).setInitSteps(2 + attempt).fit(weighted_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} attempts"
    )
