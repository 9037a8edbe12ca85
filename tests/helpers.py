"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag_of(rows) -> list:
    """Rows as an order-insensitive, comparable list."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def same_rows(df, expected_rows) -> bool:
    return bag_of(df.collect()) == bag_of(expected_rows)
