"""Business rules: every threshold and label the operators use.

`Rules` is frozen, so one instance can be shared by many jobs.  The defaults
suit retail order lines; a deployment with other volumes passes its own
cut-offs (for example wider frequency and monetary bands for wholesale
customers).
"""

from __future__ import annotations

from dataclasses import dataclass

# Line value bands, highest first.
HIGH_VALUE = "High Value"
MEDIUM_VALUE = "Medium Value"
LOW_VALUE = "Low Value"
MICRO_TRANSACTION = "Micro Transaction"

# Line profitability labels, highest first.
HIGHLY_PROFITABLE = "Highly Profitable"
PROFITABLE = "Profitable"
MODERATELY_PROFITABLE = "Moderately Profitable"
LOW_PROFIT = "Low Profit"
UNPROFITABLE = "Unprofitable"

# Unit price tiers.
PREMIUM = "Premium"
MID_RANGE = "Mid-Range"
BUDGET = "Budget"

# Meteorological seasons by month number.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)
WINTER, SPRING, SUMMER, FALL = "Winter", "Spring", "Summer", "Fall"

# RFM customer segments, in rule order.
CHAMPIONS = "Champions"
LOYAL_CUSTOMERS = "Loyal Customers"
AT_RISK = "At Risk"
BIG_SPENDERS = "Big Spenders"
POTENTIAL_LOYALISTS = "Potential Loyalists"
NEW_CUSTOMERS = "New Customers"
HIBERNATING = "Hibernating"
LOST_CUSTOMERS = "Lost Customers"
OCCASIONAL_BUYERS = "Occasional Buyers"

# ABC classes by cumulative revenue share.
CLASS_A = "A - High Value"
CLASS_B = "B - Medium Value"
CLASS_C = "C - Low Value"

# Product performance labels.
STAR_PRODUCT = "Star Product"
HIGH_VOLUME = "High Volume"
SLOW_MOVER = "Slow Mover"
LOW_MARGIN = "Low Margin"
STANDARD = "Standard"

# Segments and labels that drive the business flags and insight counts.
ATTENTION_SEGMENTS = (AT_RISK, HIBERNATING, LOST_CUSTOMERS)
VALUABLE_SEGMENTS = (CHAMPIONS, LOYAL_CUSTOMERS, BIG_SPENDERS)

# Replacement for a missing gender on sales lines.
UNKNOWN_GENDER = "Unknown"
# Label shown for a missing location in the regional view.
UNKNOWN_LOCATION = "Unknown"


@dataclass(frozen=True)
class Rules:
    """Thresholds of every band; cut-off tuples are for scores 5, 4, 3, 2."""

    high_value_sales: float = 5000
    medium_value_sales: float = 1000
    low_value_sales: float = 100

    highly_profitable_margin: float = 40
    profitable_margin: float = 25
    moderately_profitable_margin: float = 10

    premium_price: float = 1000
    mid_range_price: float = 100

    bulk_quantity: int = 20

    recency_days: tuple = (30, 90, 180, 365)
    frequency_lines: tuple = (20, 10, 5, 2)
    monetary_value: tuple = (10000, 5000, 1000, 100)

    abc_a_share: float = 80
    abc_b_share: float = 95

    star_margin: float = 30
    slow_mover_units: int = 100
    low_margin: float = 10


DEFAULT_RULES = Rules()
