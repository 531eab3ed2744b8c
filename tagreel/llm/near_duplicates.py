"""Near-duplicate clustering with locality-sensitive hashing (LSH) over min-max hash signatures.

A single cluster can hold a third of the corpus, so buckets are never expanded into all pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket member is compared with the bucket's leader, which resolves nearly all buckets.
3. If a bucket's other members (its followers) still span several clusters, an exact prefix filter finds
   every edge that could merge two of those clusters.

Every edge is verified against the full shingle sets, with shingles compared by their 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    first,
    isnotnull,
    least,
    max_by,
    row_number,
    size,
    struct,
)
from xxhash import xxh3_128_digest

from tagreel.llm.components import relabel, label_connected_components
from tagreel.llm.minmax_hashing import MinMaxHasher, hash_shingles
from tagreel.llm.texts import (
    document_key,
    pack_with_key,
    unpack_rows,
    with_text_results,
)
from tagreel.operators.joins import join_lookup
from tagreel.sources.storage import materialize


def duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 64,
    rows: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns each row's ``key`` (see ``document_key``), ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether that id is its own). With the default bands, the false
    negative rate is 1 in 100,000 for pairs at exactly 80% similarity and 1 in a billion at 85%.

    Texts without words are never linked. A row with a null id joins the cluster of a document with the same
    shingle set, or is kept with a null ``component_id`` if there is none. Different sets that share the same
    smallest ``doc_id`` are treated as linked.
    """
    signatures = materialize(
        _compute_signatures(docs, shingle_words, MinMaxHasher(bands, rows, seed))
    )
    nodes = signatures.filter(
        (col("n_shingles") > 0) & isnotnull("key.doc_id")
    ).groupBy("set_hash")
    nodes = nodes.agg(
        F.min("key.doc_id").cast("bigint").alias("node"),
        first("buckets").alias("buckets"),
    )

    followers = materialize(
        _get_bucket_followers(nodes.select("node", explode("buckets").alias("bucket")))
    )
    pairs = followers.select(
        col("node").alias("src"), col("leader").alias("dst")
    ).distinct()
    sets = materialize(_get_shingle_sets(pairs, docs, shingle_words))
    labels = label_connected_components(_confirmed(pairs, sets, min_percent))

    unresolved = join_lookup(
        sets, _find_unresolved_followers(followers, labels), "node"
    )
    edges = _confirmed(
        _find_cross_class_candidates(unresolved, min_percent), sets, min_percent
    )
    merged = label_connected_components(
        edges.select(col("src_label").alias("src"), col("dst_label").alias("dst"))
    )

    clusters = relabel(
        relabel(nodes.select("set_hash", col("node").alias("label")), labels), merged
    )
    labeled = join_lookup(signatures, clusters, "set_hash", "left")
    labeled = labeled.select(
        "key",
        "key.doc_id",
        "n_shingles",
        coalesce("label", "key.doc_id").alias("component_id"),
    )
    return labeled.withColumn("kept", equal_null("doc_id", "component_id"))


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the document that ``duplicate_classes`` keeps per cluster, unchanged. Identical rows are deduplicated."""
    retained_keys = materialize(
        duplicate_classes(docs, **kwargs).filter("kept").select("key")
    )
    return unpack_rows(
        pack_with_key(docs)
        .join(retained_keys, "key", "left_semi")
        .dropDuplicates(["key"])
    )


def _compute_signatures(
    docs: DataFrame, shingle_words: int, hasher: MinMaxHasher
) -> DataFrame:
    def hash_batch(texts: list[bytes]) -> Iterator[tuple]:
        for text in texts:
            shingles = hash_shingles(text, shingle_words)
            yield len(shingles), xxh3_128_digest(shingles), hasher.buckets(shingles)

    texts = docs.select(document_key().alias("key"), "text")
    return with_text_results(
        texts, hash_batch, "n_shingles bigint, set_hash binary, buckets array<bigint>"
    ).drop("text")


def _get_bucket_followers(members: DataFrame) -> DataFrame:
    """Return each non-leader ``node`` of a multi-member ``bucket``, along with the bucket's ``leader``.

    The leader is the member whose buckets have the largest total size. Among edited copies of one text, this
    is the copy closest to the original, so the others are most likely to be similar to it.
    """
    sizes = members.groupBy("bucket").count().filter(col("count") > 1)
    total_size = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        join_lookup(members, sizes, "bucket").select(
            "bucket", "node", total_size.alias("company")
        )
    )
    leaders = members.groupBy("bucket").agg(
        max_by("node", struct("company", -col("node"))).alias("leader")
    )
    return join_lookup(members.drop("company"), leaders, "bucket").filter(
        col("node") != col("leader")
    )


def _get_shingle_sets(
    pairs: DataFrame, docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the ``shingles`` of each ``node`` that appears in ``pairs``."""

    def shingle_batch(texts: list[bytes]) -> Iterator[tuple]:
        return ((hash_shingles(text, shingle_words).view(np.int64),) for text in texts)

    nodes = materialize(
        pairs.select(explode(array("src", "dst")).alias("node")).distinct()
    )
    texts = docs.select(col("doc_id").cast("bigint").alias("node"), "text").join(
        nodes, "node", "left_semi"
    )
    return with_text_results(texts, shingle_batch, "shingles array<bigint>").drop(
        "text"
    )


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, min_percent: int
) -> Column:
    """Check whether the Jaccard similarity, ``overlap / (size_a + size_b - overlap)``, reaches ``min_percent``."""
    return (100 + min_percent) * overlap.cast("bigint") >= min_percent * (
        size_a.cast("bigint") + size_b
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the ``src``, ``dst`` pairs whose full shingle sets meet the Jaccard threshold."""
    for side in ("src", "dst"):
        pairs = join_lookup(
            pairs,
            sets.select(col("node").alias(side), col("shingles").alias(f"{side}_set")),
            side,
        )
    overlap = size(array_intersect("src_set", "dst_set"))
    return pairs.filter(
        _meets_jaccard_threshold(overlap, size("src_set"), size("dst_set"), min_percent)
    )


def _find_unresolved_followers(followers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``node`` and ``label`` of followers that share a bucket with a follower from another cluster."""
    labeled = relabel(
        followers.select("bucket", "node", col("node").alias("label")), labels
    )
    mixed_buckets = (
        labeled.groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return materialize(
        join_lookup(labeled, mixed_buckets, "bucket").select("node", "label").distinct()
    )


def _find_cross_class_candidates(sets: DataFrame, min_percent: int) -> DataFrame:
    """Find all candidate pairs with different labels by prefix filtering (Xiao, Wang, Lin and Yu, 2008).

    Shingles are ordered by ascending frequency. The overlap of two sets is bounded by each set's suffix length
    (``rest``) from their first shared shingle, so that shingle must be in both prefixes. Passages shared by many
    texts are too frequent to generate pairs. Whole clusters are pruned before their members are compared.
    """
    postings = sets.select(
        "node",
        "label",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    doc_freqs = postings.groupBy("shingle").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    postings = join_lookup(postings, doc_freqs, "shingle").withColumn(
        "rest", row_number().over(frequency_window)
    )
    prefix = materialize(
        postings.filter(
            _meets_jaccard_threshold(
                postings.rest, postings.rest, postings.size, min_percent
            )
        )
    )

    def alias_side(df: DataFrame, side: str) -> DataFrame:
        columns = (
            col(name).alias(f"{side}_{name}") for name in ("label", "size", "rest")
        )
        return df.select("shingle", col("node").alias(side), *columns)

    index = alias_side(
        prefix.filter(
            _meets_jaccard_threshold(prefix.rest, prefix.size, prefix.size, min_percent)
        ),
        "dst",
    )
    bounds = index.groupBy("shingle", "dst_label")
    bounds = bounds.agg(
        F.min("dst_size").alias("dst_size"), F.max("dst_rest").alias("dst_rest")
    )
    is_candidate = (
        (col("src_label") != col("dst_label"))
        & (col("dst_size") <= col("src_size"))
        & _meets_jaccard_threshold(
            least("src_rest", "dst_rest"), col("src_size"), col("dst_size"), min_percent
        )
    )
    probes = (
        join_lookup(alias_side(prefix, "src"), bounds, "shingle")
        .filter(is_candidate)
        .drop("dst_size", "dst_rest")
    )
    pairs = join_lookup(index, probes, ["shingle", "dst_label"]).filter(is_candidate)
    return pairs.select("src", "dst", "src_label", "dst_label").distinct()
