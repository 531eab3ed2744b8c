"""Suggest faces that the detector probably missed, based on face co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    sort_array,
    sqrt,
)

from tagreel.operators.blocks import block_index
from tagreel.operators.ordered import with_context
from tagreel.operators.recommending import recommend, recommend_popular
from tagreel.plans.detections import get_valid_detections
from tagreel.session import run_concurrently
from tagreel.sources.storage import (
    materialize,
    resolve_output_folder,
    write_report,
    write_table,
)
from tagreel.sources.tables import Source, open_tables

VIDEO_CLASS_KEYS = ["video_id", "class_id"]
# Two faces co-occur if they are at most this many positions apart in order of appearance.
CONTEXT_WIDTH = 8


def suggest_missed_faces(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    places: int = 10,
    hide_every: int = 10,
) -> DataFrame:
    """Suggest undetected faces for each video, ranked by co-occurrence with its detected faces.

    Video-face pairs whose ids sum to a multiple of ``hide_every`` are held out from training, and ``hit``
    flags the suggestions that match a held-out pair. Suggestions are written to ``<output>/suggestions``;
    the ``face_hits`` report compares their hit count with a popularity baseline.
    """
    output = resolve_output_folder(spark, output)
    faces = get_valid_detections(open_tables(spark, source), "face")
    appearances = faces.groupBy(*VIDEO_CLASS_KEYS, block_index("begin_ms")).agg(
        F.min("begin_ms").alias("enters_ms")
    )
    appearances = materialize(appearances.select(*VIDEO_CLASS_KEYS, "enters_ms"))
    is_holdout = (
        col("video_id") % hide_every + col("class_id") % hide_every
    ) % hide_every == 0
    train = appearances.filter(~is_holdout)
    holdout = appearances.filter(is_holdout).select(*VIDEO_CLASS_KEYS).distinct()

    face_sets = train.groupBy("video_id").agg(
        sort_array(collect_set("class_id")).alias("items")
    )
    face_sets, edges = run_concurrently(
        spark,
        lambda: materialize(face_sets),
        lambda: materialize(_build_cooccurrence_edges(train)),
    )

    def flag_hits(df: DataFrame) -> DataFrame:
        df = df.withColumnRenamed("item", "class_id").join(
            holdout.withColumn("hit", lit(True)), VIDEO_CLASS_KEYS, "left"
        )
        return df.fillna({"hit": False}).select(
            "video_id", "place", "class_id", "score", "hit"
        )

    suggestions, baseline_hits, holdout_count = run_concurrently(
        spark,
        lambda: write_table(
            flag_hits(recommend(face_sets, "video_id", edges, places)),
            f"{output}/suggestions",
        ),
        lambda: flag_hits(recommend_popular(face_sets, "video_id", places))
        .filter("hit")
        .count(),
        holdout.count,
    )
    metrics = {
        "hidden": holdout_count,
        "hits": suggestions.filter("hit").count(),
        "baseline_hits": baseline_hits,
    }
    write_report(spark, output, "face_hits", metrics)
    return suggestions


def _build_cooccurrence_edges(appearances: DataFrame) -> DataFrame:
    """Build weighted edges from each face to every face it co-occurs with, plus a zero-weight self-loop.

    A sliding window over the timeline keeps the cost linear, even for videos with thousands of faces. The edge
    weight is the square root of the cosine similarity, so that several weaker edges outweigh a single strong one.
    """
    contexts = with_context(
        appearances, ["video_id"], ["enters_ms", "class_id"], "class_id", CONTEXT_WIDTH
    )
    cooccurrences = contexts.select(
        col("class_id").alias("voter"), explode("context").alias("item")
    )
    face_stats = contexts.groupBy(col("class_id").alias("item")).agg(
        F.sum(array_size("context")).alias("item_meetings"),
        count_distinct("video_id").alias("popularity"),
    )
    source_stats = face_stats.select(
        col("item").alias("voter"), col("item_meetings").alias("voter_meetings")
    )
    cosine = col("count") / sqrt("voter_meetings") / sqrt("item_meetings")
    pair_counts = (
        cooccurrences.groupBy("voter", "item")
        .count()
        .join(source_stats, "voter")
        .join(face_stats, "item")
    )
    return pair_counts.select(
        "voter", "item", "popularity", sqrt(cosine).alias("weight")
    ).unionByName(
        face_stats.select(
            col("item").alias("voter"), "item", "popularity", lit(0.0).alias("weight")
        )
    )
