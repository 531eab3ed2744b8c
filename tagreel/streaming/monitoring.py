"""Streaming jobs that monitor detector health, trending tags and premature requests."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from tagreel.functions.times import to_micros, period_index, period_start
from tagreel.operators.joins import join_lookup
from tagreel.operators.ordered import top_n_per_key
from tagreel.plans.detections import has_invalid_times, has_image, get_tagged_detections
from tagreel.streaming.runtime import CATCH_UP_TRIGGER, TriggerConfig, StreamJob

DAY, WEEK_DAYS = timedelta(days=1), 7

DAILY_SCHEMA = "day_no bigint, tag string, count bigint"
LEADERBOARD_SCHEMA = "window_start timestamp, place int, tag string, detections bigint"
EVENT_SCHEMA = "video_id bigint, at timestamp, request_id bigint, detections bigint"
PREMATURE_REQUEST_SCHEMA = (
    "request_id bigint, video_id bigint, detections bigint, last_detected_at timestamp"
)


def stream_detector_health(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain detection counts and error rates per detector and UTC hour in ``<output>/health``.

    An error is a row with invalid times or an unknown class. Missing images are counted but are not errors.
    """
    job = StreamJob(spark, source, output, pace)
    known_classes = (
        job.tables.classes.select("class_id").distinct().withColumn("known", lit(True))
    )
    hourly_metrics = (
        join_lookup(job.detections(), known_classes, "class_id", "left")
        .groupBy(
            "detector",
            period_start("detected_at", timedelta(hours=1)).alias("hour_start"),
        )
        .agg(
            count("*").alias("detections"),
            count_if(has_invalid_times()).alias("bad_times"),
            count_if(isnull("known")).alias("unknown_classes"),
            count_if(~has_image()).alias("no_image"),
            (count_if(has_invalid_times() | isnull("known")) / count("*")).alias(
                "error_rate"
            ),
        )
    )
    health = job.table(
        "health",
        hourly_metrics.schema.toNullable().toDDL(),
        key=["detector", "hour_start"],
    )
    job.for_each_change(hourly_metrics, health.replace)
    return health.read()


def stream_trending_tags(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    top_n: int = 10,
) -> DataFrame:
    """Maintain the most detected tags for the 7-day window starting at each UTC midnight in ``<output>/leaders``.

    The stream stores one count per day and tag in ``<output>/daily_counts``, a seventh of the state that
    sliding windows would need. Each batch re-aggregates and re-ranks only the windows containing its days.
    """
    job = StreamJob(spark, source, output, pace)
    daily_counts = job.bucketed_table(
        "daily_counts",
        DAILY_SCHEMA,
        ["day_no", "tag"],
        id_column="day_no",
        ids_together=64,
    )
    leaderboard = job.table("leaders", LEADERBOARD_SCHEMA, key=["window_start"])

    def explode_days(before: int, after: int) -> Column:
        return explode(sequence(col("day_no") - before, col("day_no") + after)).alias(
            "day_no"
        )

    def update_leaderboard(updated_counts: DataFrame, label: str) -> None:
        daily_counts.replace(updated_counts, label)
        start_days = (
            updated_counts.select("day_no")
            .distinct()
            .select(explode_days(WEEK_DAYS - 1, 0))
            .distinct()
        )
        counts = daily_counts.near(start_days.select(explode_days(0, WEEK_DAYS - 1)))
        windowed = counts.select(explode_days(WEEK_DAYS - 1, 0), "tag", "count").join(
            start_days, "day_no", "left_semi"
        )
        window_start = timestamp_micros(col("day_no") * to_micros(DAY)).alias(
            "window_start"
        )
        weekly_counts = windowed.groupBy(window_start, "tag").agg(
            F.sum("count").alias("detections")
        )
        leaderboard.replace(
            top_n_per_key(
                weekly_counts, ["window_start"], [desc("detections"), "tag"], top_n
            ),
            label,
        )

    detections = get_tagged_detections(job.tables.with_detections(job.detections()))
    job.for_each_change(
        detections.groupBy(
            period_index("detected_at", DAY).alias("day_no"), "tag"
        ).count(),
        update_leaderboard,
    )
    return leaderboard.read()


def stream_premature_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    lookahead: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Record requests followed by detections of the same video within ``lookahead`` in ``<output>/premature``.

    Either side may arrive first, so both are stored in ``<output>/events``. Each batch re-evaluates only the
    requests in the periods it affects, and counts with running totals instead of a range join.
    """
    job = StreamJob(spark, source, output, pace)
    events = job.bucketed_table("events", EVENT_SCHEMA)
    premature_requests = job.table(
        "premature", PREMATURE_REQUEST_SCHEMA, key=["request_id"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        detection_count = count_if(isnull("request_id")).alias("detections")
        new_events = events.rows_of(
            events.append(
                batch_df.groupBy("video_id", "at", "request_id").agg(detection_count),
                label,
            )
        )
        affected_periods = (
            _assign_periods(new_events, lookahead)
            .select("video_id", "period")
            .distinct()
        )
        # A literal time bound enables predicate pushdown, so the scan can skip old files.
        min_micros = new_events.select(unix_micros(F.min("at"))).first()[0] or 0
        recent_events = events.near(new_events).filter(
            col("at") >= timestamp_micros(lit(min_micros - 2 * to_micros(lookahead)))
        )
        affected_events = join_lookup(
            _assign_periods(recent_events, lookahead),
            affected_periods,
            ["video_id", "period"],
            "left_semi",
        )
        premature_requests.replace(
            _find_premature_requests(affected_events, lookahead), label
        )

    requests = job.requests().withColumnRenamed("requested_at", "at")
    detections = job.detections().select("video_id", col("detected_at").alias("at"))
    event_stream = requests.unionByName(detections, allowMissingColumns=True)
    job.for_each_batch(event_stream.filter(isnotnull("video_id")), process_batch)
    return premature_requests.read()


def _assign_periods(events: DataFrame, lookahead: timedelta) -> DataFrame:
    """Assign each event to its period. Detections also go in the previous period, whose requests they may follow."""
    event_period = period_index("at", lookahead)
    periods = when(
        isnull("request_id"), array(event_period - 1, event_period)
    ).otherwise(array(event_period))
    return events.withColumn("period", explode(periods))


def _find_premature_requests(events: DataFrame, lookahead: timedelta) -> DataFrame:
    """Return requests for which the running detection count increases within ``lookahead`` of the request time."""
    event_micros = unix_micros("at")
    is_request = isnotnull("request_id")
    sample_times = when(
        is_request, array(event_micros, event_micros + to_micros(lookahead))
    ).otherwise(array(event_micros))
    ordered_window = Window.partitionBy("video_id", "period").orderBy(
        "reading", is_request
    )
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.withColumn("reading", explode(sample_times))
        .withColumn("seen", F.sum("detections").over(cumulative_window))
        .withColumn(
            "latest", F.max(when(~is_request, col("at"))).over(cumulative_window)
        )
        .filter(is_request)
        .groupBy("request_id", "video_id", "period")
        .agg(
            (F.max("seen") - F.min("seen")).alias("detections"),
            F.max("latest").alias("last_detected_at"),
        )
        .filter(col("detections") > 0)
    )
