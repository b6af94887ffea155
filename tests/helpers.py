"""Comparison helpers for Spark results."""

from __future__ import annotations

import math
from collections import Counter


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def as_bag(rows, digits: int = 6) -> Counter:
    """Rows as a multiset of tuples, floats rounded to ``digits``."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(actual, expected, digits: int = 6) -> None:
    """Same rows as multisets (order ignored)."""
    a, e = as_bag(actual, digits), as_bag(expected, digits)
    missing = e - a
    extra = a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
