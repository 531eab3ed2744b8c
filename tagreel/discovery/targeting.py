"""Tag associations for ad targeting: video keywords, genre lift and frequent itemsets."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    log,
)

from tagreel.functions.times import MINUTE_MS
from tagreel.operators.joins import join_lookup
from tagreel.operators.ordered import top_n_per_key
from tagreel.operators.sets import find_frequent_itemsets
from tagreel.plans.catalogue import get_video_genres
from tagreel.plans.detections import get_tagged_detections
from tagreel.plans.islands import VIDEO_TAG_KEYS, compute_island_totals
from tagreel.sources.storage import materialize
from tagreel.sources.tables import Source, Tables, open_tables


def compute_tag_scores(tables: Tables) -> DataFrame:
    """Compute the TF-IDF ``score`` per video and tag, with screen time ``tag_ms`` and video count ``tag_videos``."""
    screen_times = materialize(
        compute_island_totals(tables).withColumnRenamed("total_ms", "tag_ms")
    )
    total_videos = screen_times.select(count_distinct("video_id")).scalar()
    tag_videos = screen_times.groupBy("tag").agg(count("*").alias("tag_videos"))
    # Window partitions are bounded: after aggregation, a video has at most one row per dictionary tag.
    tf = col("tag_ms") / F.sum("tag_ms").over(Window.partitionBy("video_id"))
    return join_lookup(screen_times, tag_videos, "tag").withColumn(
        "score", tf * log(total_videos / col("tag_videos"))
    )


def video_keywords(spark: SparkSession, source: Source, places: int = 5) -> DataFrame:
    """Return each video's top tags by TF-IDF: their share of its screen time, weighted by rarity.

    A tag that appears in every video scores 0. Ties are broken by tag.
    """
    top_tags = top_n_per_key(
        compute_tag_scores(open_tables(spark, source)),
        ["video_id"],
        [desc("score"), "tag"],
        places,
    )
    return top_tags.select("video_id", "place", "tag", "tag_ms", "score")


def tag_genre_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each tag's lift per genre: its frequency in the genre's videos relative to all videos.

    A ``lift`` above 1 marks programmes worth buying for that tag. Genres are the comma-separated values of
    ``classify``, trimmed and lowercased. Only videos with both a tag and a genre are counted.
    """
    tables = open_tables(spark, source)
    tagged = materialize(
        get_tagged_detections(tables)
        .select(*VIDEO_TAG_KEYS)
        .distinct()
        .join(get_video_genres(tables), "video_id")
    )
    videos = tagged.select("video_id", "genres").distinct()

    def count_videos(df: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(count("*").alias(count_col))

    tag_genre_counts = count_videos(
        tagged.withColumn("genre", explode("genres")), "videos", "tag", "genre"
    )
    genre_counts = count_videos(
        videos.withColumn("genre", explode("genres")), "genre_videos", "genre"
    )
    counts = tag_genre_counts.join(
        count_videos(tagged, "tag_videos", "tag"), "tag"
    ).join(genre_counts, "genre")
    lift = (
        col("videos")
        / col("tag_videos")
        * videos.select(count("*")).scalar()
        / col("genre_videos")
    )
    return counts.select(
        "tag", "genre", "videos", "tag_videos", "genre_videos", lift.alias("lift")
    )


def frequent_tag_sets(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 5,
    one_basket_in: int = 1000,
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of tags that start in the same minute of a video, for use as targeting bundles.

    Each minute is a basket. An itemset needs at least ``min_baskets`` baskets and ``1 / one_basket_in`` support.
    """
    basket_keys = ["video_id", "minute_no"]
    minute_no = floor(col("begin_ms") / MINUTE_MS).alias("minute_no")
    detections = get_tagged_detections(open_tables(spark, source))
    basket_items = materialize(
        detections.select("video_id", minute_no, "tag").distinct()
    )
    basket_count = basket_items.select(*basket_keys).distinct().count()
    itemsets = find_frequent_itemsets(
        basket_items,
        basket_keys,
        "tag",
        max(min_baskets, math.ceil(basket_count / one_basket_in)),
        max_size,
    )
    return itemsets.select(
        array_join("items", "|").alias("tag_set"),
        array_size("items").alias("set_size"),
        "baskets",
        (col("baskets") / basket_count).alias("support"),
    )
