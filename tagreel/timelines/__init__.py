"""Video timeline analytics: tag timing, duration and co-occurrence."""

from tagreel.timelines.appearances import (
    island_length_percentiles,
    tag_islands,
    video_tag_rollup,
)
from tagreel.timelines.chapters import video_chapters
from tagreel.timelines.coverage import (
    minute_heatmap,
    screen_time_rollup,
    video_coverage,
)
from tagreel.timelines.overlaps import (
    face_object_overlaps,
    object_scene_context,
    scene_transitions,
    tag_cooccurrence,
)
from tagreel.timelines.slicing import slices_min_length, timeline_points
from tagreel.timelines.tuning import end_rule_loss, widening_sweep

__all__ = [
    "end_rule_loss",
    "face_object_overlaps",
    "island_length_percentiles",
    "minute_heatmap",
    "object_scene_context",
    "scene_transitions",
    "screen_time_rollup",
    "slices_min_length",
    "tag_cooccurrence",
    "tag_islands",
    "timeline_points",
    "video_chapters",
    "video_coverage",
    "video_tag_rollup",
    "widening_sweep",
]
