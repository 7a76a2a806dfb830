"""Rounding of doubles to a fixed number of decimals, halves away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column | str, digits: int) -> Column:
    """Scale, round to an integer (halves away from zero) and unscale.

    Rounding the scaled double rather than its decimal rendering keeps the
    result identical to the usual ``round(x * 10^d) / 10^d`` on binary
    doubles. NaN and NULL pass through.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)
