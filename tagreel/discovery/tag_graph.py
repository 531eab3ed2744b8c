"""The tag co-occurrence graph, weighted by shared screen time. Its size is bounded by the class dictionary."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tagreel.operators.graphs import add_reverse_edges, detect_communities, page_rank
from tagreel.operators.joins import join_lookup
from tagreel.operators.partitions import sized_shuffles
from tagreel.plans.detections import get_tagged_detections
from tagreel.plans.islands import find_tag_overlaps
from tagreel.sources.storage import (
    materialize,
    resolve_output_folder,
    write_report,
    write_table,
)
from tagreel.sources.tables import Source, Tables, open_tables


def build_tag_edges(tables: Tables) -> DataFrame:
    """Build one edge per pair of co-occurring tags, weighted by their total overlap in milliseconds."""
    pairs = find_tag_overlaps(tables).groupBy(
        col("tag_a").alias("src"), col("tag_b").alias("dst")
    )
    return pairs.agg(F.sum("shared_ms").alias("weight"))


def tag_centrality(spark: SparkSession, source: Source) -> DataFrame:
    """Rank tags by weighted PageRank on the co-occurrence graph, to choose broad targeting terms.

    Edges are weighted by the overlap between two tags' islands. Tags that never co-occur are omitted.
    """
    return page_rank(build_tag_edges(open_tables(spark, source))).withColumnRenamed(
        "node", "tag"
    )


def tag_communities(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Cluster the detected tags into communities (themes) by shared screen time, to be sold as packages.

    theme: the community's tag with the most shared time. A tag that never co-occurs forms its own community.
    theme_size: the number of tags in the community.
    shared_ms: this tag's overlap time, summed over all other tags.
    inside_ms: the portion of ``shared_ms`` with tags in the same community.

    Writes the result to ``<output>/themes``. The ``themes`` report gives its modularity (0 for a random clustering).
    """
    output = resolve_output_folder(spark, output)
    tables = open_tables(spark, source)
    # Integer hashes are cheaper to shuffle than names. A hash collision would only put two tags in the same theme.
    hashed_classes = tables.classes.dropna(subset="class2_name").withColumn(
        "class2_name", xxhash64("class2_name")
    )
    with sized_shuffles(tables.detections):
        edges = materialize(build_tag_edges(tables.with_classes(hashed_classes)))
    node_weights = _sum_edge_weights(edges, materialize(detect_communities(edges)))

    tags = (
        get_tagged_detections(tables)
        .select("tag")
        .distinct()
        .withColumn("node", xxhash64("tag"))
    )
    theme_window = Window.partitionBy(coalesce("label", "node"))
    tag_themes = tags.join(node_weights, "node", "left").fillna(
        0, ["shared_ms", "inside_ms"]
    )
    tag_themes = tag_themes.select(
        "tag",
        min_by("tag", struct(-col("shared_ms"), "tag"))
        .over(theme_window)
        .alias("theme"),
        count("*").over(theme_window).alias("theme_size"),
        "shared_ms",
        "inside_ms",
    )
    themes = write_table(tag_themes, f"{output}/themes")
    write_report(spark, output, "themes", _compute_community_metrics(themes))
    return themes


def _sum_edge_weights(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_edges = join_lookup(
        add_reverse_edges(edges), labels.toDF("src", "label"), "src"
    )
    labelled_edges = join_lookup(
        labelled_edges, labels.toDF("dst", "other_label"), "dst"
    )
    internal_weight = when(col("label") == col("other_label"), col("weight"))
    by_node = labelled_edges.groupBy(col("src").alias("node"), "label")
    return by_node.agg(
        F.sum("weight").alias("shared_ms"), F.sum(internal_weight).alias("inside_ms")
    )


def _compute_community_metrics(themes: DataFrame) -> dict[str, float | None]:
    totals = themes.groupBy("theme").agg(
        F.sum("shared_ms").alias("shared"), F.sum("inside_ms").alias("inside")
    )
    internal_share = try_divide(F.sum("inside"), F.sum("shared"))
    expected_share = try_divide(F.sum(col("shared") ** 2), F.sum("shared") ** 2)
    metrics = totals.select(
        count("*").alias("themes"),
        (internal_share - expected_share).alias("modularity"),
    )
    return metrics.first().asDict()
