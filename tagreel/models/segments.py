"""Segment the archive into clusters of videos with similar content."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode, greatest, lit, sqrt

from tagreel.operators.clustering import cluster_sets
from tagreel.operators.joins import join_lookup
from tagreel.plans.detections import get_video_classes
from tagreel.sources.storage import materialize
from tagreel.sources.tables import Source, open_tables


def cluster_videos(
    spark: SparkSession, source: Source, clusters: int = 12, seed: int = 0
) -> DataFrame:
    """Cluster videos by k-means on unit vectors of their classes.

    ``distance`` is the squared distance to the mean of the videos returned in the same cluster.
    """
    videos = materialize(get_video_classes(open_tables(spark, source)))
    return _with_distances(
        materialize(cluster_sets(videos, "class_ids", clusters, seed))
    )


def _with_distances(assignments: DataFrame) -> DataFrame:
    """Compute the squared distance from each video's unit vector x to its cluster mean m as 1 - 2 x.m + m.m."""
    class_count = array_size("class_ids").cast("bigint").alias("classes")
    components = assignments.select(
        "video_id", "cluster_no", class_count, explode("class_ids").alias("class_id")
    )
    component = 1 / sqrt("classes")
    centroids = (
        components.groupBy("cluster_no", "class_id")
        .agg(F.sum(component).alias("total"))
        .join(assignments.groupBy("cluster_no").count(), "cluster_no")
        .withColumn("mean", col("total") / col("count"))
        .withColumn(
            "mean_squared",
            F.sum(col("mean") ** 2).over(Window.partitionBy("cluster_no")),
        )
    )
    distance = 1 - 2 * F.sum(component * col("mean")) + F.max("mean_squared")
    by_video = join_lookup(components, centroids, ["cluster_no", "class_id"]).groupBy(
        "video_id", "classes", "cluster_no"
    )
    return by_video.agg(greatest(distance, lit(0.0)).alias("distance"))
