"""Data mining jobs for the archive: related tags, shared footage and low-cost approximate metrics."""

from tagreel.discovery.footage import (
    fill_from_shared_footage,
    near_duplicate_videos,
    shared_footage_groups,
    shared_footage_spans,
)
from tagreel.discovery.lookalikes import lookalike_videos
from tagreel.discovery.sketches import (
    approx_length_quantiles,
    approx_placeholder_images,
    approx_tag_reach,
)
from tagreel.discovery.tag_graph import tag_centrality, tag_communities
from tagreel.discovery.targeting import (
    frequent_tag_sets,
    tag_genre_lift,
    video_keywords,
)

__all__ = [
    "approx_length_quantiles",
    "approx_placeholder_images",
    "approx_tag_reach",
    "fill_from_shared_footage",
    "frequent_tag_sets",
    "lookalike_videos",
    "near_duplicate_videos",
    "shared_footage_groups",
    "shared_footage_spans",
    "tag_centrality",
    "tag_communities",
    "tag_genre_lift",
    "video_keywords",
]
