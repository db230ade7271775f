"""Column expressions shared by the operators (all JVM-side built-ins)."""

from salesmart.functions.bands import first_match
from salesmart.functions.numeric import exact_mean, pct_r2, ratio_r2, sum_or_zero
from salesmart.functions.text import title_case, trim_spaces, upper_trim

__all__ = [
    "exact_mean",
    "first_match",
    "pct_r2",
    "ratio_r2",
    "sum_or_zero",
    "title_case",
    "trim_spaces",
    "upper_trim",
]
