"""Exact money arithmetic.

Money stays decimal end to end.  Ratios are rounded half away from zero on
the exact quotient using integer division, so a value one cent from a band
boundary lands on the same side on every engine and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_r2(numerator: ColumnOrName, denominator: ColumnOrName, factor: int = 1) -> Column:
    """round(numerator / denominator * factor, 2), halves away from zero, as double.

    NULL when either side is NULL or the denominator is zero.  The quotient is
    taken as floor((2|n|*100*factor + |d|) / (2|d|)) on exact decimals, then
    signed and scaled back to hundredths.
    """
    n = _col(numerator).cast("decimal(38,2)")
    d = F.nullif(_col(denominator).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    scale = 100 * factor
    magnitude = F.call_function("div", F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return (signed / F.lit(100.0)).cast("double")


def pct_r2(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Percentage share numerator / denominator * 100, rounded as `ratio_r2`."""
    return ratio_r2(numerator, denominator, factor=100)


def exact_mean(c: ColumnOrName) -> Column:
    """Mean of the non-NULL values as double: exact decimal sum over count.

    Spark's decimal `avg` keeps only a few extra places; summing exactly and
    dividing once gives the same double on any engine.
    """
    value = _col(c)
    total = F.sum(value.cast("decimal(38,2)")).cast("double")
    return total / F.nullif(F.count(value), F.lit(0))


def sum_or_zero(c: ColumnOrName) -> Column:
    """Sum treating NULL as zero, so an all-NULL group gives 0."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))
