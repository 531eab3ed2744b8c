"""Check whether late-arriving detections have made on-demand cuts stale."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from tagreel.functions.times import period_index
from tagreel.operators.ordered import with_running_totals
from tagreel.sources.tables import Source, open_tables


def request_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """For each request, count its video's detections up to the request time (``known``) and after it (``later``).

    The ``status`` is stale if any detections arrived later, empty if the video has none, and fresh otherwise.

    Requests and per-timestamp detection counts are unioned into one timeline per video and aggregated with
    running totals, which avoids a many-to-many join between a video's requests and detections.
    """
    tables = open_tables(spark, source)
    detection_counts = (
        tables.detections.groupBy("video_id", "detected_at")
        .count()
        .withColumns({"at": col("detected_at"), "is_request": lit(False)})
    )
    requests = (
        tables.requests.distinct()
        .withColumnRenamed("requested_at", "at")
        .withColumn("is_request", lit(True))
    )
    events = detection_counts.unionByName(requests, allowMissingColumns=True).filter(
        isnotnull("video_id")
    )
    events = with_running_totals(
        events,
        ["video_id"],
        ["at", "is_request", "request_id"],
        period_index("at", timedelta(hours=1)),
        earlier={"known": ("sum", "count"), "last_known_at": ("max", "detected_at")},
        later={"later": ("sum", "count"), "next_at": ("min", "detected_at")},
    )
    status = (
        when(col("later") > 0, "stale")
        .when(col("known") > 0, "fresh")
        .otherwise("empty")
    )
    return events.filter("is_request").select(
        "request_id",
        "video_id",
        "known",
        "later",
        "last_known_at",
        "next_at",
        status.alias("status"),
    )
