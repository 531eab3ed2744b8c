"""Structured Streaming jobs for incoming detections and requests.

Each job reads new files from a folder of Parquet tables and stores its checkpoint and tables under
``output``. By default it processes the backlog in a few micro-batches, stops and returns its result. Rerunning
with the same ``output`` resumes from the checkpoint. No job uses a watermark, because detectors can
report again months later and late data must not be dropped.
"""

from tagreel.streaming.cutting import stream_cut_upsert, stream_requested_cuts
from tagreel.streaming.intake import stream_annotations, stream_dedupe_detections
from tagreel.streaming.merging import stream_recognition_runs, stream_tag_islands
from tagreel.streaming.monitoring import (
    stream_detector_health,
    stream_premature_requests,
    stream_trending_tags,
)

__all__ = [
    "stream_annotations",
    "stream_cut_upsert",
    "stream_dedupe_detections",
    "stream_detector_health",
    "stream_premature_requests",
    "stream_recognition_runs",
    "stream_requested_cuts",
    "stream_tag_islands",
    "stream_trending_tags",
]
