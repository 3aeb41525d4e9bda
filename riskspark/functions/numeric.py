"""Numeric column helpers: exact rounding, clipped logs, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 4) -> Column:
    """Round to ``digits`` decimals, half to even, on the exact binary value.

    Spark's ``bround`` rounds the shortest decimal form of a double, so
    0.00015 (stored as 0.000149999...) becomes 0.0002.  Here the product
    ``x * 10**digits`` is formed exactly as a sum ``hi + lo`` of two doubles
    (Dekker's product with a Veltkamp split), the rounding direction is
    decided on that exact sum, and the integer is divided back.  NaN, null
    and magnitudes beyond double precision pass through unchanged.
    """
    x = _col(c)
    scale = float(10 ** digits)
    hi = x * F.lit(scale)
    big = x * F.lit(_SPLITTER)
    x_hi = big - (big - x)
    x_lo = x - x_hi
    lo = (x_hi * F.lit(scale) - hi) + x_lo * F.lit(scale)
    base = F.floor(hi).cast("double")
    half_gap = (hi - base) - F.lit(0.5)
    # Sign of (exact fraction - 0.5): compare half_gap with -lo exactly.
    up = half_gap > -lo
    tie = half_gap == -lo
    base_even = F.pmod(base, F.lit(2.0)) == F.lit(0.0)
    rounded = F.when(up, base + 1).when(tie & ~base_even, base + 1).otherwise(base)
    ok = F.abs(x) < F.lit(1e15 / scale)
    return F.when(F.isnan(x), x).when(ok, rounded / F.lit(scale)).otherwise(x)


def log1p_clipped(c) -> Column:
    """ln(1 + max(x, 0)); null stays null, a negative value gives 0.0."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x.cast("double"))))


def ratio_or_zero(num, den) -> Column:
    """num / den as a double, 0.0 when the denominator is zero or null."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")),
                      F.lit(0.0))


def floor_days(micros: Column) -> Column:
    """Whole days in a span of microseconds, rounded down (toward -inf)."""
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")
