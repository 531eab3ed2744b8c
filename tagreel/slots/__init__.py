"""Ad inventory: matching slots to advertisers, allocating them and spacing them within a video."""

from tagreel.slots.allocation import allocate_slots
from tagreel.slots.breaks import natural_break_points, untagged_gaps
from tagreel.slots.inventory import slot_inventory_cube, top_slots_per_tag
from tagreel.slots.packages import wide_reach_tag_package
from tagreel.slots.schedules import best_slot_schedule, spaced_ad_slots
from tagreel.slots.searches import (
    match_saved_searches,
    search_competition,
    search_funnel,
)

__all__ = [
    "allocate_slots",
    "best_slot_schedule",
    "match_saved_searches",
    "natural_break_points",
    "search_competition",
    "search_funnel",
    "slot_inventory_cube",
    "spaced_ad_slots",
    "top_slots_per_tag",
    "untagged_gaps",
    "wide_reach_tag_package",
]
