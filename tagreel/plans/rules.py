"""Business rules for building cuts."""

from dataclasses import dataclass
from typing import Literal

# Maps each standard class type to the detector that reports it. All other types are custom classes.
STANDARD_CLASS_TYPES = {"1": "face", "2": "object", "3": "scene", "4": "behavior"}
# Suffix of media URLs that the player can't open.
UNPLAYABLE_SUFFIX = ".ts"
# An image that appears in more videos than this is treated as a placeholder, unrelated to their footage.
MAX_VIDEOS_PER_IMAGE = 10


@dataclass(frozen=True)
class CutRules:
    """Settings for converting detections into cuts.

    widen_ms: added to each side of a detection before merging, to bridge brief detection gaps.
    pad_ms: added to each side of a finished cut, as lead-in and lead-out.
    min_length_ms: padded cuts shorter than this are dropped.
    end_rule: whether merged detections end at the ``"last"`` one's end or at the ``"max"`` of their ends.
    """

    widen_ms: int = 4000
    pad_ms: int = 3000
    min_length_ms: int = 1000
    end_rule: Literal["last", "max"] = "last"

    def __post_init__(self) -> None:
        if self.end_rule not in ("last", "max"):
            raise ValueError(f"end_rule must be 'last' or 'max', not {self.end_rule!r}")
        if min(self.widen_ms, self.pad_ms, self.min_length_ms) < 0:
            raise ValueError("Margins and lengths must not be negative.")


LAST_END_RULES = CutRules()
MAX_END_RULES = CutRules(end_rule="max")
