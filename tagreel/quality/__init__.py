"""Data quality reports on detectors, lookup tables and the rows dropped by the cut pipeline."""

from tagreel.quality.consolidation import consolidate_catalogue
from tagreel.quality.detectors import (
    detection_length_outliers,
    detector_agreement,
    detector_class_mismatches,
    detector_completeness,
)
from tagreel.quality.freshness import request_freshness
from tagreel.quality.lookups import (
    orphan_references,
    repeated_lookup_keys,
    tag_spelling_variants,
)
from tagreel.quality.losses import (
    cut_run_accounting,
    excluded_ts_videos,
    quarantine_annotations,
)
from tagreel.quality.sampling import review_sample

__all__ = [
    "consolidate_catalogue",
    "cut_run_accounting",
    "detection_length_outliers",
    "detector_agreement",
    "detector_class_mismatches",
    "detector_completeness",
    "excluded_ts_videos",
    "orphan_references",
    "quarantine_annotations",
    "repeated_lookup_keys",
    "request_freshness",
    "review_sample",
    "tag_spelling_variants",
]
