"""Rounding of doubles, and the risk-level ladder.

Spark's ``round`` and ``bround`` go through the shortest decimal text of a
double, so 1.005 rounds to 1.01, while the binary value is slightly below the
tie.  The dashboards round like numpy (scale, round half to even, unscale) and
the monitoring SQL rounds half away from zero on the scaled binary value.  Both
are reproduced here with plain arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanlens.config import risk_level_thresholds


def round_half_even(c: Column, digits: int) -> Column:
    """numpy-style rounding: ``rint(x * 10^digits) / 10^digits``."""
    p = float(10**digits)
    return F.rint(c.cast("double") * p) / p


def round_half_away(c: Column, digits: int) -> Column:
    """SQL-style rounding, ties away from zero, on the scaled binary value."""
    p = float(10**digits)
    x = c.cast("double")
    return F.signum(x) * F.floor(F.abs(x) * p + 0.5) / p


def risk_level(score: Column) -> Column:
    """CRITICAL, HIGH, MODERATE or LOW from a 0-100 score."""
    expr = None
    for floor, name in risk_level_thresholds():
        expr = F.when(score >= floor, name) if expr is None else expr.when(score >= floor, name)
    return expr.otherwise("LOW")
