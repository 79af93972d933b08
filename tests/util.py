"""Small helpers for comparing DataFrames in tests."""

from __future__ import annotations

import math


def rows(df, *cols):
    """Collected rows as tuples, in a stable order."""
    data = [tuple(r[c] for c in cols) if cols else tuple(r) for r in df.collect()]
    return sorted(data, key=repr)


def close(a, b, tol=1e-4) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    return a == b


def by_key(df, key: str):
    return {r[key]: r.asDict() for r in df.collect()}
