"""Ordered banding: the first matching condition wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: list[tuple[Column, str]], default: str) -> Column:
    """CASE WHEN chain; a NULL condition counts as not matched."""
    expr = None
    for condition, label in cases:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
