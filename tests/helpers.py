"""Comparison helpers for test results."""

from __future__ import annotations

import datetime


def norm(v):
    """Comparable form of a result value: rounded floats, plain tuples and bytes, naive times."""
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(records) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in records]


def sort_key(r):
    return tuple((x is None, str(x)) for x in r)


def same_multiset(a, b) -> bool:
    return sorted(a, key=sort_key) == sorted(b, key=sort_key)
