"""Tests for the cut rules, using hand-computed cases."""

import json

import pytest

from tagreel import CutRules
from tests.support import listed

# Each case: (detections of one tag, padded cuts under the last-end rule, padded cuts under the largest-end rule).
MERGE_CASES = {
    "alone": ([(10000, 20000)], [(3000, 27000)], [(3000, 27000)]),
    "near the start": ([(1000, 2000)], [(0, 9000)], [(0, 9000)]),
    "single frame": ([(0, 0)], [(0, 7000)], [(0, 7000)]),
    "touching once widened": (
        [(10000, 20000), (28000, 30000)],
        [(3000, 37000)],
        [(3000, 37000)],
    ),
    "a millisecond apart": (
        [(10000, 20000), (28001, 30000)],
        [(3000, 27000), (21001, 37000)],
        [(3000, 27000), (21001, 37000)],
    ),
    "contained": ([(10000, 60000), (20000, 30000)], [(3000, 37000)], [(3000, 67000)]),
    "contained, then another": (
        [(10000, 60000), (20000, 30000), (40000, 41000)],
        [(3000, 37000), (33000, 48000)],
        [(3000, 67000)],
    ),
    "begins made equal by the floor": (
        [(1000, 50000), (3000, 4000)],
        [(0, 57000)],
        [(0, 57000)],
    ),
    "beyond 32 bits": (
        [(2**33, 2**33)],
        [(2**33 - 7000, 2**33 + 7000)],
        [(2**33 - 7000, 2**33 + 7000)],
    ),
}


@pytest.mark.parametrize("wrong", [{"end_rule": "first"}, {"pad_ms": -1}])
def test_invalid_rules_are_rejected(wrong):
    with pytest.raises(ValueError):
        CutRules(**wrong)
