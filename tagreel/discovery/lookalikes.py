"""Approximate nearest-neighbour search for similar videos, without an all-pairs comparison.

Vectors with high cosine similarity share a high-weight component, so each video is compared only within the
candidate buckets of its top-weighted tags. Bucket size is bounded, so the cost is linear in the number of videos.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    first,
    floor,
    lead,
    least,
    lit,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tagreel.discovery.targeting import compute_tag_scores
from tagreel.operators.joins import join_lookup
from tagreel.operators.ordered import top_n_per_key, with_row_numbers
from tagreel.sources.storage import (
    materialize,
    resolve_output_folder,
    write_report,
    write_table,
)
from tagreel.sources.tables import Source, open_tables

# Row numbering splits the videos with the same tag and secondary tag into 2 ** BATCH_BITS batches.
BATCH_BITS = 6
_CANDIDATE_SCHEMA = "video_id bigint, similar_id bigint, similarity double"


def lookalike_videos(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    places: int = 10,
    probes: int = 8,
    circle_size: int = 1000,
    audited: int = 50,
) -> DataFrame:
    """Find each video's nearest neighbours, to extend a campaign beyond its booked videos.

    ``similarity`` is the exact, positive cosine similarity of the two videos' tag scores (see ``video_keywords``).
    The search is approximate: for each of a video's top ``probes`` shared tags, candidates come from the videos
    that also have it among their top tags, and from those with the highest weight for it. A video therefore gets
    a row whenever it has nonzero similarity to any other, up to ``places`` rows.

    Writes the result to ``<output>/lookalikes`` and evaluates it against an exact search for ``audited`` sampled
    videos. The ``lookalikes`` report gives the fraction of their true neighbours' total similarity that was
    recovered. If it is too low, increase ``probes`` or the bucket size, ``circle_size``.
    """
    output = resolve_output_folder(spark, output)
    scores = compute_tag_scores(open_tables(spark, source)).filter(col("score") > 0)
    weight = col("score") / sqrt(
        F.sum(col("score") ** 2).over(Window.partitionBy("video_id"))
    )
    # A tag unique to one video contributes to its vector norm, but not to any dot product.
    shared_tags = scores.withColumn("weight", weight).filter(col("tag_videos") > 1)
    tag_weights = materialize(shared_tags.select("video_id", "tag", "weight"))
    vectors = tag_weights.groupBy("video_id").agg(
        collect_list(struct("tag", "weight")).alias("vector")
    )

    def find_bucket_neighbours(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("video_id")
        ids = bucket["video_id"].to_numpy()
        sparse_vectors = bucket["vector"].combine_chunks()
        tags, weights = sparse_vectors.flatten().flatten()
        tags = tags.dictionary_encode()
        matrix = np.zeros((len(ids), len(tags.dictionary)))
        matrix[sparse_vectors.value_parent_indices(), tags.indices] = weights
        similarities = matrix @ matrix.T
        np.fill_diagonal(similarities, 0)
        top_k = np.argsort(-similarities, axis=1, kind="stable")[:, :places]
        columns = (
            ids.repeat(top_k.shape[1]),
            ids[top_k].ravel(),
            np.take_along_axis(similarities, top_k, axis=1).ravel(),
        )
        return pa.table(list(columns), ["video_id", "similar_id", "similarity"])

    buckets = join_lookup(
        _assign_candidate_buckets(tag_weights, places, probes, circle_size),
        vectors,
        "video_id",
    )
    candidates = buckets.groupBy("tag", "circle").applyInArrow(
        find_bucket_neighbours, _CANDIDATE_SCHEMA
    )
    pairs = candidates.filter(col("similarity") > 0).groupBy("video_id", "similar_id")
    pairs = pairs.agg(least(F.max("similarity"), lit(1.0)).alias("similarity"))
    top_pairs = top_n_per_key(
        pairs, ["video_id"], [desc("similarity"), "similar_id"], places
    )
    neighbours = write_table(
        top_pairs.select("video_id", "similar_id", "place", "similarity"),
        f"{output}/lookalikes",
    )
    write_report(
        spark,
        output,
        "lookalikes",
        _evaluate_against_exact_search(neighbours, tag_weights, places, audited),
    )
    return neighbours


def _evaluate_against_exact_search(
    neighbours: DataFrame, tag_weights: DataFrame, k: int, sample_size: int
) -> dict[str, float | None]:
    """Compare the approximate neighbours with an exact search on a deterministic sample of videos."""
    sample = materialize(
        tag_weights.select("video_id")
        .distinct()
        .orderBy(xxhash64("video_id"))
        .limit(sample_size)
    )
    query_weights = materialize(join_lookup(tag_weights, sample, "video_id"))
    candidate_weights = tag_weights.withColumnsRenamed(
        {"video_id": "similar_id", "weight": "other_weight"}
    )
    weight_pairs = join_lookup(candidate_weights, query_weights, "tag").filter(
        col("video_id") != col("similar_id")
    )
    cosine = F.sum(col("weight") * col("other_weight")).alias("cosine")
    exact = top_n_per_key(
        weight_pairs.groupBy("video_id", "similar_id").agg(cosine),
        ["video_id"],
        [desc("cosine")],
        k,
    )
    combined = exact.unionByName(
        join_lookup(neighbours, sample, "video_id"), allowMissingColumns=True
    )
    similarity_ratio = try_divide(F.sum("similarity"), F.sum("cosine"))
    return (
        combined.select(
            count_distinct("video_id").alias("audited"),
            similarity_ratio.alias("share_found"),
        )
        .first()
        .asDict()
    )


def _assign_candidate_buckets(
    tag_weights: DataFrame, k: int, probes: int, bucket_size: int
) -> DataFrame:
    """Assign videos to candidate buckets, returning one row per ``tag``, bucket (``circle``) and ``video_id``.

    A frequent tag's videos are sorted by their highest-weighted other tag, so that similar videos share a bucket.
    """
    top_tags = top_n_per_key(tag_weights, ["video_id"], [desc("weight"), "tag"], probes)
    rank_window = Window.partitionBy("video_id").orderBy("place")
    first_tag = first("tag").over(rank_window)
    next_tag = lead("tag", default="").over(rank_window)
    secondary_tag = when(col("place") == 1, next_tag).otherwise(first_tag)
    with_sort_keys = materialize(
        top_tags.withColumns(
            {"other": secondary_tag, "lot": xxhash64("video_id", "tag")}
        )
    )
    batch_key = struct("other", shiftright("lot", 64 - BATCH_BITS).alias("part"))
    numbered = with_row_numbers(
        with_sort_keys, ["tag"], ["other", "lot", "video_id"], batch_key, "number"
    )
    assignments = numbered.select(
        "tag", floor((col("number") - 1) / bucket_size).alias("circle"), "video_id"
    )

    top_videos = top_n_per_key(
        tag_weights, ["tag"], [desc("weight"), "video_id"], k + 1
    )
    replicated_top_videos = (
        assignments.select("tag", "circle")
        .distinct()
        .join(top_videos.select("tag", "video_id"), "tag")
    )
    return assignments.unionByName(replicated_top_videos).distinct()
