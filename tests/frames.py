"""Multiset comparison of result rows, with a relative tolerance for floats."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

REL_TOL = 1e-9
ABS_TOL = 1e-6


def _cell(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_cell(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 3):.3f}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(actual, expected) -> tuple[bool, str]:
    """True when both are the same multiset of rows (floats compared with tolerance)."""
    a = sorted((tuple(_cell(v) for v in r) for r in actual), key=_sort_key)
    b = sorted((tuple(_cell(v) for v in r) for r in expected), key=_sort_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    return (not bad), (f"{len(bad)} rows differ, first: {bad[0]}" if bad else "")


def parsed(records) -> list[tuple]:
    """JSON text rows parsed into sorted (key, value) tuples."""
    return [tuple(sorted(json.loads(r[0]).items())) for r in records]
