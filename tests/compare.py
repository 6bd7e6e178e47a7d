"""Order-insensitive comparison of Spark rows with reference rows.

Rows are matched after sorting on their non-float values; floats compare
within a relative tolerance, NaN equals NaN and timestamps are compared as
naive UTC.
"""

from __future__ import annotations

import datetime as dt
import math


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (AttributeError, ValueError):
            return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            continue
        out.append((v is None, repr(v)))
    return out


def close_enough(a, b, rel: float = 1e-9, abs_tol: float = 1e-12) -> bool:
    a, b = _plain(a), _plain(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return a == b


def diff_rows(got, expected, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Human-readable differences; an empty list means the row sets match."""
    g = sorted((tuple(_plain(v) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_plain(v) for v in r) for r in expected), key=_sort_key)
    problems = []
    if len(g) != len(e):
        problems.append(f"row count {len(g)} != {len(e)}")
    for rg, re_ in zip(g, e):
        if len(rg) != len(re_) or not all(close_enough(a, b, rel) for a, b in zip(rg, re_)):
            problems.append(f"got {rg} expected {re_}")
            if len(problems) >= limit:
                break
    return problems
