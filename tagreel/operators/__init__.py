"""Domain-agnostic DataFrame operators that stay parallel under key skew.

Interval operators expect the columns ``begin_ms`` and ``end_ms`` with ``0 <= begin_ms <= end_ms``,
and non-null key columns that identify each row's timeline.
"""
