"""Compute anomaly scores for detections so that false-positive tags can be excluded from cuts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    log2,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from tagreel.operators.joins import join_lookup
from tagreel.operators.ordered import with_context, with_row_numbers
from tagreel.plans.detections import (
    FINDING_KEYS,
    get_standard_classes,
    get_tagged_detections,
)
from tagreel.session import run_concurrently
from tagreel.sources.storage import materialize
from tagreel.sources.tables import Source, Tables, open_tables

# Number of findings on each side of a finding whose tags form its context.
CONTEXT_WIDTH = 3
# Pseudo-count used to smooth each estimate towards the overall distribution.
PRIOR_STRENGTH = 5.0
# Target number of findings per salt bucket when scoring a frequent tag.
LOT_FINDINGS = 100_000


def score_spurious_detections(spark: SparkSession, source: Source) -> DataFrame:
    """Score each distinct (finding, tag) pair. Higher scores are more likely spurious; review them first.

    context_surprise: -ln of the tag's mean conditional probability given each neighbouring tag.
    length_surprise: ln of the ratio of the log2 length bucket's overall frequency to its frequency for this tag.
    score: their sum, the naive Bayes estimate of -ln P(tag | length, neighbouring tags).

    Estimates use leave-one-out counts, so a one-off finding can't inflate its own probability.
    """
    tables = open_tables(spark, source)
    tag_index = materialize(_index_tags(tables))
    findings = (
        join_lookup(get_tagged_detections(tables), tag_index, "tag")
        .select(*FINDING_KEYS, "tag_no")
        .distinct()
    )
    sort_cols = ["time_start", "time_end", "tag_no", "detector", "class_id"]
    findings = materialize(
        with_context(findings, ["video_id"], sort_cols, "tag_no", CONTEXT_WIDTH)
    )
    length_counts, neighbour_counts = run_concurrently(
        spark,
        lambda: materialize(_count_by_length_bucket(findings)),
        lambda: materialize(_count_by_neighbour(findings)),
    )

    tag_prior = col("with_tag") / col("findings")
    length_prior = col("in_band") / col("findings")
    num_salts = ceil(col("with_tag") / LOT_FINDINGS).alias("lots")
    tag_stats = materialize(
        length_counts.select("tag_no", tag_prior.alias("share"), num_salts).distinct()
    )
    conditional_prob = _smoothed_rate(
        "tag_beside_neighbour", "beside_neighbour", col("share")
    )
    probabilities = join_lookup(neighbour_counts, tag_stats, "tag_no").withColumn(
        "chance", conditional_prob
    )
    enriched = _with_mean_probability(
        join_lookup(findings, tag_stats, "tag_no"), probabilities
    ).select("*", _length_bucket())
    enriched = join_lookup(
        join_lookup(enriched, length_counts, ["tag_no", "length_band"]),
        tag_index,
        "tag_no",
    )
    scored = enriched.select(
        *FINDING_KEYS,
        "tag",
        (-log(coalesce("chance", tag_prior))).alias("context_surprise"),
        log(
            length_prior / _smoothed_rate("tag_in_band", "with_tag", length_prior)
        ).alias("length_surprise"),
    )
    return scored.withColumn("score", col("context_surprise") + col("length_surprise"))


def _index_tags(tables: Tables) -> DataFrame:
    """Map each ``tag`` to a compact integer ``tag_no`` that preserves sort order."""
    tags = get_standard_classes(tables).select("tag").distinct()
    numbered = with_row_numbers(tags, [], ["tag"], substring("tag", 1, 1), "tag_no")
    return numbered.select("tag", col("tag_no").cast("int"))


def _with_mean_probability(findings: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Return each finding with its tag's probability, ``chance``, averaged over its context (null if empty).

    Each salt bucket of findings is cogrouped with its tag's probabilities, which are bounded by the
    dictionary size. This shuffles each finding once rather than once per neighbour.
    """
    key_cols = [*FINDING_KEYS, "tag_no"]
    salt = pmod(xxhash64(*FINDING_KEYS), col("lots"))
    all_salts = explode(sequence(lit(0), col("lots") - 1))
    salted = findings.select(*key_cols, salt, "context").toDF(
        *key_cols, "lot", "context"
    )
    lookup = probabilities.select("tag_no", all_salts, "neighbour", "chance").toDF(
        "tag_no", "lot", "neighbour", "chance"
    )

    def average_probabilities(bucket: pa.Table, tag_probs: pa.Table) -> pa.Table:
        indices = pc.index_in(
            pc.list_flatten(bucket["context"]),
            value_set=tag_probs["neighbour"].combine_chunks(),
        )
        sizes = pc.list_value_length(bucket["context"]).to_numpy()
        sums = np.bincount(
            np.arange(len(bucket)).repeat(sizes),
            tag_probs["chance"].take(indices).to_numpy(),
            len(bucket),
        )
        return bucket.select(key_cols).append_column(
            "chance", pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)
        )

    schema = salted.select(*key_cols, lit(0.0).alias("chance")).schema.toNullable()
    return (
        salted.groupBy("tag_no", "lot")
        .cogroup(lookup.groupBy("tag_no", "lot"))
        .applyInArrow(average_probabilities, schema)
    )


def _length_bucket() -> Column:
    return floor(log2(col("time_end") - col("time_start") + 1)).alias("length_band")


def _smoothed_rate(hits: str, trials: str, prior: Column) -> Column:
    """Return the leave-one-out hit rate, smoothed towards ``prior``."""
    return (col(hits) - 1 + PRIOR_STRENGTH * prior) / (col(trials) - 1 + PRIOR_STRENGTH)


def _count_by_length_bucket(findings: DataFrame) -> DataFrame:
    counts = findings.groupBy("tag_no", _length_bucket()).agg(
        count("*").alias("tag_in_band")
    )
    return counts.withColumns(
        {
            "with_tag": F.sum("tag_in_band").over(Window.partitionBy("tag_no")),
            "in_band": F.sum("tag_in_band").over(Window.partitionBy("length_band")),
            "findings": findings.select(count("*")).scalar(),
        }
    )


def _count_by_neighbour(findings: DataFrame) -> DataFrame:
    pairs = findings.select("tag_no", explode("context").alias("neighbour")).groupBy(
        "tag_no", "neighbour"
    )
    counts = pairs.agg(count("*").alias("tag_beside_neighbour"))
    return counts.withColumn(
        "beside_neighbour",
        F.sum("tag_beside_neighbour").over(Window.partitionBy("neighbour")),
    )
