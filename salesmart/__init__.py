"""salesmart: a PySpark sales analytics engine.

Raw sales workbooks (one fact sheet and six snowflake dimension sheets) are
landed as raw tables, checked, deduplicated, cleaned and joined into one
order-line table, enriched with profitability bands, calendar features, RFM
customer segments and ABC product classes, and summarised into marts and
reporting views.  Every operator is a DataFrame-to-DataFrame function that
Spark plans and runs on the cluster.
"""

from salesmart.rules import Rules

__all__ = ["Rules"]
__version__ = "0.1.0"
