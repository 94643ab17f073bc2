"""Speed conversion and exact three-decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp's splitting constant for doubles, 2**27 + 1.
_SPLIT = 134217729.0


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; NaN compares greater than every number in Spark."""
    return F.when(~F.isnan(c), c)


def mps_to_kmh(c: Column) -> Column:
    """Metres per second to kilometres per hour, in double arithmetic."""
    return c * F.lit(3.6)


def _round3_finite(x: Column) -> Column:
    """Exact half-to-even rounding to 3 decimals of a non-NaN double."""
    p = x * F.lit(1000.0)
    s = x * F.lit(_SPLIT)
    hi = s - (s - x)
    err = (hi * F.lit(1000.0) - p) + (x - hi) * F.lit(1000.0)
    # p lies exactly on a half only when its fraction is 0.5; then the sign
    # of the exact error says which way the true value lies, and a quarter
    # step that way makes rint round correctly. Elsewhere rint(p) is exact.
    nudge = F.signum(err) * F.when(F.pmod(p, F.lit(1.0)) == F.lit(0.5), F.lit(0.25)).otherwise(
        F.lit(0.0)
    )
    # Infinities give NaN on the way; nanvl returns them unchanged.
    return F.nanvl(F.rint(p + nudge) / F.lit(1000.0), x)


def round3(c: Column) -> Column:
    """Round to 3 decimals, half to even, on the exact binary value.

    This equals formatting with ``%.3f`` and parsing the text back. Spark's
    ``round`` and ``bround`` first multiply by 1000 in floating point, which
    can move a value onto or off a tie. Here the rounding error of
    ``x * 1000`` is recovered exactly (Dekker's product), and a product that
    lands on ``.5`` is resolved by the sign of that error. NaN becomes NULL.
    """
    return F.when(~F.isnan(c), _round3_finite(c))


def speed_kmh(speed_mps: Column) -> Column:
    """The sprint speed: m/s times 3.6, rounded as ``%.3f`` does; NaN is NULL."""
    return F.when(~F.isnan(speed_mps), _round3_finite(mps_to_kmh(speed_mps)))


def format_fixed3(c: Column, missing: str | None = "nan") -> Column:
    """Text with exactly three decimals and no digit grouping.

    A missing value becomes ``missing`` (``nan`` by default, as Python prints
    a NaN); infinities print as ``inf`` and ``-inf``.
    """
    r = round3(c)
    text = F.when(F.abs(r) < F.lit(1e30), r).try_cast("decimal(38,3)").cast("string")
    neg_zero = (r == F.lit(0.0)) & r.cast("string").startswith("-")
    text = F.when(neg_zero, F.lit("-0.000")).otherwise(text)
    out = (
        F.when(c.isNull() | F.isnan(c), F.lit(missing))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(text)
    )
    return out
