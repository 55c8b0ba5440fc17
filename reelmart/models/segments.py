"""Channel segmentation by subscriber count and video count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    hypot,
    lit,
    log1p,
)

from reelmart.session import materialize
from reelmart.sources.inputs import Inputs

_SEED = 1


def segment_channels(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster channels by k-means on log subscribers and log videos.

    Segments are numbered from 1, from the smallest audience to the largest.
    """
    channels = materialize(
        Inputs(spark, data_dir)
        .latest_channels("subscriber_count", "video_count")
        .filter((col("subscriber_count") >= 0) & (col("video_count") >= 0))
        .select(
            "channel_id",
            log1p("subscriber_count").alias("log_subscribers"),
            log1p("video_count").alias("log_videos"),
        )
    )
    if channels.isEmpty():
        return channels.withColumn("segment_no", lit(1))

    # Counts are coarse and many channels share a point, so fit on distinct points weighted by count.
    feature_cols = ["log_subscribers", "log_videos"]
    points = (
        channels.groupBy(*feature_cols)
        .count()
        .withColumn("features", array_to_vector(array(*feature_cols)))
    )
    # Unlike the block solver, the row solver handles fewer points than clusters.
    kmeans = KMeans(
        k=segments, weightCol="count", solver="row", maxIter=50, tol=5e-3, seed=_SEED
    )
    centroids = sorted(
        centroid.tolist() for centroid in kmeans.fit(points).clusterCenters()
    )
    distances = array(
        *(
            hypot(col("log_subscribers") - x, col("log_videos") - y)
            for x, y in centroids
        )
    )
    nearest = array_position(distances, array_min(distances))
    return channels.withColumn("segment_no", nearest.cast("int"))
