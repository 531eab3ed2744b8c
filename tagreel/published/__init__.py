"""Maintenance jobs for previously published documents: parsing, searching, auditing, compacting and updating."""

from tagreel.published.audit import audit_stored_cuts, index_field_census
from tagreel.published.reading import parse_stored_cuts, stored_tag_postings
from tagreel.published.repair import repair_stored_cuts
from tagreel.published.searching import search_stored_cuts
from tagreel.published.upkeep import (
    compact_stored_cuts,
    merge_into_stored_cuts,
    sync_stored_cuts,
)

__all__ = [
    "audit_stored_cuts",
    "compact_stored_cuts",
    "index_field_census",
    "merge_into_stored_cuts",
    "parse_stored_cuts",
    "repair_stored_cuts",
    "search_stored_cuts",
    "stored_tag_postings",
    "sync_stored_cuts",
]
