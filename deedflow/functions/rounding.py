"""Exact rounding of means and change ratios.

Spark's ``avg`` on decimals rounds the quotient to a fixed scale before any
later ``round``, which can move a value that lies just under a half onto the
half.  The helpers here round ``sum / count`` in one step with whole-number
arithmetic, so a published mean is the exact mean rounded half away from
zero.  Sum and count are ordinary partial aggregates, so callers keep the
map-side combine of a hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, digits: int = 0, scale: int = 0) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` places.

    ``numerator`` is a decimal with ``scale`` fractional digits and
    ``denominator`` a positive whole number.  The result is a decimal with
    ``digits`` fractional digits, or null when either side is null or the
    denominator is not positive.
    """
    shift = 10 ** (digits + scale)
    whole = (numerator * F.lit(shift)).cast("decimal(38,0)")
    den = (denominator.cast("decimal(38,0)") * F.lit(10**scale)).cast("decimal(38,0)")
    top = (F.abs(whole) * F.lit(2) + den).cast("decimal(38,0)")
    bottom = (den * F.lit(2)).cast("decimal(38,0)")
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when(whole < 0, -quotient).otherwise(quotient)
    result = (signed / F.lit(10**digits)).cast(f"decimal(38,{digits})") if digits else signed
    return F.when(denominator > 0, result)


def pct_change(current: Column, previous: Column) -> Column:
    """Percent change from ``previous`` to ``current``; null if either is null or previous is 0."""
    cur = current.cast("double")
    prev = previous.cast("double")
    return F.when(cur.isNotNull() & prev.isNotNull() & (prev != 0), (cur - prev) / prev * F.lit(100.0))
