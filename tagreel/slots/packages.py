"""Tag packages for campaigns that aim to maximize reach."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, explode, when

from tagreel.functions.times import length_ms
from tagreel.operators.blocks import explode_into_blocks
from tagreel.operators.sweep import slices_between, sweep_points, with_members
from tagreel.plans.catalogue import filter_playable
from tagreel.plans.islands import islands
from tagreel.sources.storage import materialize
from tagreel.sources.tables import Source, open_tables

_PICK_SCHEMA = "place int, tag string, own_ms bigint, added_ms bigint, covered_ms bigint, coverage double"


def wide_reach_tag_package(
    spark: SparkSession, source: Source, max_tags: int = 20
) -> DataFrame:
    """Select tags by greedy maximum coverage: each adds the most uncovered screen time in playable videos.

    Ties go to the smallest tag, and selection stops early if no tag adds coverage. Each row holds the tag's own
    screen time, its marginal gain, the cumulative covered time, and that time's share of what all tags cover.

    A single sweep over the timelines computes the total screen time per tag combination. Each iteration then
    needs only one aggregation of that table.
    """
    tables = open_tables(spark, source)
    islands_df = materialize(filter_playable(islands(tables), tables))
    slices_df = slices_between(
        sweep_points(explode_into_blocks(islands_df), ["video_id"]), ["video_id"]
    )
    tag_sets_df = with_members(slices_df, islands_df, ["video_id"], ["tag"]).groupBy(
        col("members.tag").alias("tags")
    )
    tag_sets_df = materialize(tag_sets_df.agg(F.sum(length_ms()).alias("shown_ms")))
    total_ms = tag_sets_df.select(F.sum("shown_ms")).first()[0]

    selected, covered_ms = {}, 0
    while len(selected) < max_tags:
        new_ms = when(
            ~exists("tags", lambda tag: tag.isin(list(selected))), col("shown_ms")
        ).alias("new_ms")
        by_tag = (
            tag_sets_df.select("*", new_ms)
            .select("*", explode("tags").alias("tag"))
            .groupBy("tag")
        )
        candidates_df = by_tag.agg(
            F.sum("shown_ms").alias("own_ms"), F.sum("new_ms").alias("added_ms")
        )
        best = (
            candidates_df.filter(col("added_ms") > 0)
            .orderBy(desc("added_ms"), "tag")
            .first()
        )
        if best is None:
            break
        covered_ms += best.added_ms
        selected[best.tag] = (
            len(selected) + 1,
            *best,
            covered_ms,
            covered_ms / total_ms,
        )
    return spark.createDataFrame(list(selected.values()), _PICK_SCHEMA)
