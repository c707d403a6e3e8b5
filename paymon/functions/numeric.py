"""Column helpers for rounding, safe ratios and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(col: Column, digits: int) -> Column:
    """Round a double the way NumPy does: ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds the shortest decimal text half up and ``bround``
    half to even; neither equals NumPy on scaled binary values.
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_zero_den_as_one(num: Column, den: Column) -> Column:
    """``num / den`` where a zero denominator is replaced by 1."""
    d = den.cast("double")
    return num.cast("double") / F.when(d == 0, F.lit(1.0)).otherwise(d)


def _exact_sign_of_scaled_minus(z: Column, factor: float, target: Column) -> Column:
    """Sign of ``factor*z - target`` computed without rounding error.

    ``z`` is split into two halves of at most 26 significant bits (Veltkamp),
    so ``factor*hi`` and ``factor*lo`` are exact doubles for a factor of up
    to 26 bits; ``factor*hi - target`` is exact because both are within a
    factor of two; the final sum keeps its sign.
    """
    c = z * F.lit(134217729.0)
    hi = c - (c - z)
    lo = z - hi
    return F.signum((hi * F.lit(factor) - target) + lo * F.lit(factor))


def round_half_even_exact(z: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals as Python's ``round`` does.

    The exact binary value is rounded, ties to even: ``round(0.0625, 3)`` is
    0.062 while ``round(2.675, 2)`` is 2.67 (2.675 is just below in binary).
    Far from a tie ``rint`` of the scaled value is already right; near one,
    the side is decided exactly.
    """
    scale = float(10 ** digits)
    t = z * F.lit(scale)
    half = F.floor(t).cast("double") + F.lit(0.5)
    # z*scale - half == 2 * ((scale/2)*z - half/2); only its sign matters.
    sign = _exact_sign_of_scaled_minus(z, scale / 2.0, half / F.lit(2.0))
    lower = half - F.lit(0.5)
    even = F.when(F.pmod(lower, F.lit(2.0)) == 0, lower).otherwise(lower + F.lit(1.0))
    near_tie = F.abs(t - half) < F.lit(1e-6)
    k = (F.when(~near_tie, F.rint(t))
         .when(sign > 0, half + F.lit(0.5))
         .when(sign < 0, lower)
         .otherwise(even))
    return k / F.lit(scale)


def format_one_decimal_exact(z: Column) -> Column:
    """Print a double with one decimal, rounding its exact binary value half to even.

    This is how Python's ``format(z, '.1f')`` behaves: ``-3.25`` (exact in
    binary) prints ``-3.2`` and ``-2.85`` (just above 2.85 in magnitude)
    prints ``-2.9``. Java's formatter rounds the shortest decimal text half
    up, so the rounding is done here and only the result is printed.
    """
    return F.format_string("%.1f", round_half_even_exact(z, 1))

