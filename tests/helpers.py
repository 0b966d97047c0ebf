"""Comparison helpers: rows as plain, order-free, tolerance-aware values."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def same_rows(actual, expected) -> bool:
    """Equal as multisets after normalising floats and timestamps."""
    return sorted(normalize(actual), key=_sort_key) == sorted(normalize(expected), key=_sort_key)
