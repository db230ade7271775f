"""Text cleaning.  Trimming removes U+0020 spaces only; tabs and no-break
spaces are data and stay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    return F.trim(c)


def upper_trim(c: Column) -> Column:
    """Full Unicode upper-casing, then trimming."""
    return F.trim(F.upper(c))


def title_case(c: Column) -> Column:
    """Words split on spaces; first letter upper-cased, the rest lower-cased; then trimmed."""
    return F.trim(F.initcap(c))
