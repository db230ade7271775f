import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators.lifetime import customer_lifetime_value_forecast
from salesmart.operators.pricing import price_elasticity_by_category, revenue_change_drivers
from salesmart.plans import jobs

LINES = "customer_key long, order_number string, order_date date, total_sales decimal(38,2)"
SOLD = "product_category string, product_key long, order_year int, order_date date, order_quantity long, list_price decimal(18,2), total_sales decimal(38,2)"


def test_forecast_laws(spark):
    day = lambda n: dt.date(2023, 1, 1) + dt.timedelta(days=n)
    rows = [(c, "A", day(30 * n + c % 5), Decimal(10 + c)) for c in range(40) for n in range(c % 7 + 1)]
    rows += [(100, "A", day(9), Decimal(5)), (101, "A", day(9), Decimal(5)), (102, "A", day(9), Decimal(900)), (103, "A", day(9), None),
             (104, None, None, Decimal(7)), (105, "A", day(400), Decimal(-5000)), (None, "A", day(500), Decimal(1))]
    found = {r.customer_key: r for r in customer_lifetime_value_forecast(spark.createDataFrame(rows, LINES)).collect()}
    assert set(found) == {*range(40), *range(100, 106)}
    value = {k: r.expected_revenue for k, r in found.items()}
    assert {k for k, v in value.items() if v is None} == {103, 104}
    assert all(v >= 0 for v in value.values() if v is not None)
    assert value[100] == value[101] <= value[102]
    assert found[104].total_orders == 0 and found[104].lifetime_value == 7
    again = customer_lifetime_value_forecast(spark.createDataFrame(rows[::-1], LINES).repartition(6)).collect()
    assert {r.customer_key: r.expected_revenue for r in again} == value
    assert customer_lifetime_value_forecast(spark.createDataFrame([], LINES)).count() == 0


def test_highest_forecasts_bring_more_later_revenue(spark, data_dir):
    lines = jobs.stored_unified_lines(spark, os.path.join(data_dir, "sf0.01"))
    cutoff = dt.date(2024, 12, 31)
    forecast = customer_lifetime_value_forecast(lines.filter(F.col("order_date") <= F.lit(cutoff)))
    later = lines.filter(F.col("order_date") > F.lit(cutoff)).groupBy("customer_key").agg(F.sum("total_sales").cast("double").alias("later"))
    rows = sorted(((r.expected_revenue or 0.0, r.later or 0.0) for r in forecast.join(later, "customer_key", "left").collect()), reverse=True)
    total = sum(v for _, v in rows)
    house = max(v for _, v in rows)
    top = sum(v for _, v in rows[:len(rows) // 10])
    # Also without the one account that buys more than all others.
    assert top > 0.1 * total and top - house > 0.1 * (total - house)


def test_effects_of_a_small_case_add_up(spark):
    d = Decimal
    rows = [("a", 1, 2020, 10, d(100)), ("a", 2, 2020, 4, d(40)), ("a", 3, 2020, 1, d(7)), ("a", 1, 2022, 15, d(180)), ("a", 2, 2022, 0, d(0)), ("a", None, 2022, 2, d(9)),
            (None, 1, 2021, 3, d(10)), (None, 1, 2022, 1, d(5)), ("a", 9, None, 5, d(5))]
    lines = spark.createDataFrame([(c, p, y, None, q, None, s) for c, p, y, q, s in rows], SOLD)
    found = {(r[0], r[1]): tuple(r)[2:] for r in revenue_change_drivers(lines).collect()}
    assert found == {("a", 2020): (None,) * 4, ("a", 2022): (d(42), 50.0, 30.0, d(-38)), (None, 2021): (None,) * 4, (None, 2022): (d(-5), -6.67, 1.67, d(0))}


def test_a_change_of_mix_is_no_price_change(spark):
    sold = lambda p, month, q, price: ("a", p, 2020, dt.date(2020, month, 5), q, Decimal(price), Decimal(q) * Decimal(price))
    rows = [sold(1, 1, 10, 5), sold(2, 1, 10, 50), sold(1, 3, 2, 5), sold(2, 3, 30, 50), sold(3, 3, 9, 1), sold(1, 4, 4, 6), sold(2, 4, 15, 60)]
    found = [tuple(r)[1:] for r in price_elasticity_by_category(spark.createDataFrame(rows, SOLD)).orderBy("month").collect()]
    assert found == [(dt.date(2020, 1, 1), 0, None, None, None), (dt.date(2020, 3, 1), 2, 60.0, 0.0, None), (dt.date(2020, 4, 1), 2, -40.63, 20.0, -2.03)]
