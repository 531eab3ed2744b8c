"""Batch jobs that produce cut documents and their upstream tables."""

from tagreel.jobs.annotations import all_annotations, playable_annotations
from tagreel.jobs.backfill import cut_backfill, cut_backfill_restart
from tagreel.jobs.cleaning import clean_and_cut
from tagreel.jobs.incremental import cut_change_feed, recut_changed_videos
from tagreel.jobs.landing import land_detections
from tagreel.jobs.search_index import cut_to_search_index

__all__ = [
    "all_annotations",
    "clean_and_cut",
    "cut_backfill",
    "cut_backfill_restart",
    "cut_change_feed",
    "cut_to_search_index",
    "land_detections",
    "playable_annotations",
    "recut_changed_videos",
]
