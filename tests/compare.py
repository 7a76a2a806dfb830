"""Compare rows as multisets, with a tolerance for floats.

Floats match within a tolerance: means that sit exactly on a rounding
midpoint may round either way depending on summation order, so a rounded
value may differ by one unit in its last place.
"""

from __future__ import annotations

import math
from collections import defaultdict


def _flat(v):
    if hasattr(v, "asDict"):
        return tuple(_flat(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_flat(x) for x in v)
    return v


def _is_float(v) -> bool:
    return isinstance(v, float)


def _key(row: tuple) -> tuple:
    """Non-float fields identify a row; floats are matched with a tolerance."""
    return tuple(("F" if _is_float(v) else v) for v in row)


def _close(a, b, tol: float) -> bool:
    if _is_float(a) and _is_float(b):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _rows_close(r1: tuple, r2: tuple, tol: float) -> bool:
    return len(r1) == len(r2) and all(_close(a, b, tol) for a, b in zip(r1, r2))


def _floats(row: tuple) -> tuple:
    return tuple((-1e308 if math.isnan(v) else v) for v in row if _is_float(v))


def match_multisets(a: list[tuple], b: list[tuple], tol: float) -> tuple[list, list]:
    """Greedy tolerant matching inside groups of equal non-float fields; returns unmatched rows."""
    ga, gb = defaultdict(list), defaultdict(list)
    for r in a:
        ga[_key(r)].append(r)
    for r in b:
        gb[_key(r)].append(r)
    left, right = [], []
    for k in set(ga) | set(gb):
        xs = sorted(ga.get(k, []), key=_floats)
        ys = sorted(gb.get(k, []), key=_floats)
        used = [False] * len(ys)
        for x in xs:
            for i, y in enumerate(ys):
                if not used[i] and _rows_close(x, y, tol):
                    used[i] = True
                    break
            else:
                left.append(x)
        right.extend(y for i, y in enumerate(ys) if not used[i])
    return left, right
