"""Expected future revenue of each customer, from purchase dates and spending."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize


def _habits(days: DataFrame, until: Column) -> DataFrame:
    """Each customer's buying habit at a date: how many purchase days so far, and how long ago the last was against the usual gap.

    Both are counted in powers of two, so that there are few different habits.
    """
    past = days.filter(F.col("order_date") <= until).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    idle = F.datediff(until, F.col("last"))
    usual = F.greatest(F.datediff(until, F.col("first")), F.lit(1)) / F.col("n")
    return past.select("customer_key", "n", "revenue", F.floor(F.log2("n")).cast("int").alias("often"),
                       F.when(F.col("n") == 1, F.floor(F.log2(idle / 30 + 1))).otherwise(F.floor(F.log2(idle / usual + 1) * 2)).cast("int").alias("idle"))


def customer_lifetime_value_forecast(lines: DataFrame, horizon_days: int = 365, as_of: dt.date | None = None, prior: float = 20.0) -> DataFrame:
    """Return (customer_key, total_orders, lifetime_value, last_purchase_date, expected_revenue) for every non-null customer.

    How many purchase days are to be expected follows from the past: for each habit, the
    customers who had it `horizon_days` before `as_of` (by default the latest order date)
    are counted together with their purchase days since then.  That covers how often
    people buy as well as that some have stopped.  Rare habits lean on all customers, as
    if `prior` average ones were among them.  If the history is shorter than two
    horizons, its later half is scaled to the horizon.  Each day is worth the customer's
    mean spending on one, mixed with one average day.  Customers without a line that has
    both a date and revenue get NULL; a negative value becomes zero.
    """
    known = F.col("order_date").isNotNull() & F.col("total_sales").isNotNull()
    days = materialize(lines.filter("customer_key is not null").groupBy("customer_key", "order_date").agg(
        F.count("order_number").alias("lines"), F.sum("total_sales").cast("decimal(38,2)").alias("sales"),
        F.sum(F.when(known, F.col("total_sales"))).cast("decimal(38,2)").alias("revenue")), "customer-days")
    figures = days.groupBy("customer_key").agg(F.sum("lines").alias("total_orders"), F.sum("sales").cast("decimal(38,2)").alias("lifetime_value"),
                                               F.max("order_date").alias("last_purchase_date"))
    bought = days.filter("revenue is not null")
    first, last, day_value = bought.agg(F.min("order_date"), F.max("order_date"), F.sum("revenue").cast("double") / F.count(F.lit(1))).first()
    as_of = as_of or days.agg(F.max("order_date")).first()[0]
    if first is None or as_of is None:
        return figures.withColumn("expected_revenue", F.lit(None).cast("double"))
    window = max(1, min(horizon_days, (as_of - first).days // 2))
    cutoff = F.lit(as_of - dt.timedelta(days=window))

    later = bought.filter((F.col("order_date") > cutoff) & (F.col("order_date") <= F.lit(as_of))).groupBy("customer_key").agg(F.count(F.lit(1)).alias("days"))
    learned = materialize(_habits(bought, cutoff).join(later, "customer_key", "left").groupBy("often", "idle").agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("days"), F.lit(0)).alias("days")), "habits")
    customers, all_days = learned.agg(F.sum("customers"), F.sum("days")).first()
    average = (all_days or 0) / (customers or 1)
    expected_days = (F.coalesce("days", F.lit(0)) + prior * average) / (F.coalesce("customers", F.lit(0)) + prior) * (horizon_days / window)
    worth = F.greatest((F.col("revenue").cast("double") + (day_value or 0.0)) / (F.col("n") + 1), F.lit(0.0))
    forecast = (_habits(bought, F.lit(as_of)).join(learned, ["often", "idle"], "left").select("customer_key", (expected_days * worth).alias("expected_revenue")))
    return figures.join(forecast, "customer_key", "left")
