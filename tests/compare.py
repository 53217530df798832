"""Order-free comparison of result rows, with a tolerance for float sums."""

from __future__ import annotations

import collections
import datetime as dt
import math


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted(((k, norm(x)) for k, x in v.asDict().items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(((k, norm(x)) for k, x in v.items()), key=repr))
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _shape(row) -> str:
    return repr(tuple(None if isinstance(x, float) else x for x in row))


def same_rows(expected, got) -> tuple[bool, str]:
    """True when both row lists hold the same rows in any order."""
    exp = [norm(tuple(r)) for r in expected]
    act = [norm(tuple(r)) for r in got]
    if collections.Counter(exp) == collections.Counter(act):
        return True, ""
    if len(exp) == len(act) and all(
            _close(a, b) for a, b in zip(sorted(exp, key=_shape), sorted(act, key=_shape))):
        return True, ""
    missing = collections.Counter(exp) - collections.Counter(act)
    extra = collections.Counter(act) - collections.Counter(exp)
    sample = [f"expected only: {r}" for r in list(missing)[:3]] + [f"got only: {r}" for r in list(extra)[:3]]
    return False, f"{len(exp)} expected vs {len(act)} rows\n" + "\n".join(sample)
