"""Exact decimal arithmetic for measures that are rounded half away from zero.

Spark's decimal `avg` and `/` keep only about six fractional digits and then round, so a mean over
many rows can be rounded twice and land on the wrong side of a tie. These helpers work on the
unscaled integers instead: ``(2·|n| + d) div (2·d)`` is the quotient of ``n / d`` rounded half away
from zero, computed without any intermediate rounding. Everything stays a built-in expression, so it
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _int(col: Column) -> Column:
    return col.cast(_WIDE)


def _idiv(a: Column, b: Column) -> Column:
    """Integer quotient of non-negative integral decimals, exact (the remainder is subtracted first)."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def div_round(
    num: Column,
    den: Column,
    scale: int,
    *,
    num_scale: int = 0,
    den_scale: int = 0,
    precision: int = 38,
) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` are exact numbers with at most ``num_scale`` / ``den_scale`` fractional
    digits (integers or decimals).
    """
    n = _int(num * F.lit(10**num_scale)) * F.lit(10 ** (den_scale + scale))
    d = _int(den * F.lit(10**den_scale)) * F.lit(10**num_scale)
    n_abs, d_abs = F.abs(n), F.abs(d)
    q = _idiv(n_abs * 2 + d_abs, d_abs * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)


def round_half(col: Column, scale: int, precision: int = 38) -> Column:
    """Round an exact decimal or integer half away from zero (Spark's decimal HALF_UP)."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def mean(col: Column, scale: int, *, value_scale: int = 2, precision: int = 10) -> Column:
    """Exact mean of the non-NULL values of an aggregate column, rounded half away from zero."""
    return div_round(F.sum(col), F.count(col), scale, num_scale=value_scale, precision=precision)


def pct(part: Column, whole: Column, scale: int, *, part_scale: int = 0, whole_scale: int = 0, precision: int = 10) -> Column:
    """``100 · part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return div_round(part * 100, whole, scale, num_scale=part_scale, den_scale=whole_scale, precision=precision)
