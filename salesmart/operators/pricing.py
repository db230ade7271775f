"""What changed between two periods of a product category: volume, price or range.

Each product's figures of a period are set beside those of the category's previous
period by adding up rows: a period's rows count once for itself and once, in other
columns, for the period after it.  Only the few periods of each category are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import pct_r2

MONEY = "decimal(38,2)"
#: A quotient of these keeps 15 decimal places.
_NUMERATOR, _DENOMINATOR = "decimal(24,2)", "decimal(12,0)"


def _quotient(numerator: Column, denominator: Column) -> Column:
    return numerator.cast(_NUMERATOR) / denominator.cast(_DENOMINATOR)


def _beside_previous(figures: DataFrame, period: str, measures: list[str]) -> DataFrame:
    """Per category, product and period: its measures, and as `previous_...` those of the category's latest earlier period.

    `has_previous` is NULL for a category's first period.  A product missing from one side has NULLs there.
    """
    periods = figures.select("product_category", period).distinct()
    after = periods.select(F.col("product_category").alias("_category"), F.col(period).alias("_period"),
                           F.lead(period).over(Window.partitionBy("product_category").orderBy(period)).alias("_next"),
                           F.lag(period).over(Window.partitionBy("product_category").orderBy(period)).isNotNull().alias("has_previous"))
    own = figures.join(after, F.col("product_category").eqNullSafe(F.col("_category")) & (F.col(period) == F.col("_period")))
    sides = own.select("product_category", "product_key", F.explode(F.array(
        F.struct(F.col(period).alias("period"), "has_previous", *(F.col(m).alias(m) for m in measures), *(F.lit(None).cast(figures.schema[m].dataType).alias(f"previous_{m}") for m in measures)),
        F.struct(F.col("_next").alias("period"), F.lit(True).alias("has_previous"), *(F.lit(None).cast(figures.schema[m].dataType).alias(m) for m in measures), *(F.col(m).alias(f"previous_{m}") for m in measures)),
    )).alias("side")).select("product_category", "product_key", "side.*").filter("period is not null")
    return sides.groupBy("product_category", F.col("period").alias(period), "product_key").agg(
        F.max("has_previous").alias("has_previous"), *(F.max(m).alias(m) for m in [*measures, *(f"previous_{m}" for m in measures)]))


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Split each category's yearly revenue change into volume, price and range effects.

    Products with units above zero in both years are comparable: their change in units
    counts at the old price (volume), their change in price at the new units (price).
    The change of all other products' revenue is the range effect.  The effects add up.
    """
    figures = lines.filter("order_year is not null").groupBy("product_category", "order_year", "product_key").agg(
        F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("long").alias("units"), F.coalesce(F.sum("total_sales"), F.lit(0)).cast(MONEY).alias("revenue"))
    both = _beside_previous(figures, "order_year", ["units", "revenue"])
    comparable = F.coalesce((F.col("units") > 0) & (F.col("previous_units") > 0), F.lit(False))
    old = F.coalesce("previous_revenue", F.lit(0)).cast(MONEY)
    new = F.coalesce("revenue", F.lit(0)).cast(MONEY)
    # This year's units at last year's price.
    repriced = _quotient(F.col("units").cast("decimal(12,0)") * F.col("previous_revenue").cast("decimal(24,2)"), F.col("previous_units"))

    def over(which: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, value)), F.lit(0))

    sums = both.groupBy("product_category", "order_year").agg(
        F.max("has_previous").alias("has_previous"), F.sum(new - old).cast(MONEY).alias("revenue_change"),
        F.round(over(comparable, repriced - old), 2).cast("double").alias("volume_effect"),
        F.round(over(comparable, new - repriced), 2).cast("double").alias("price_effect"),
        over(~comparable, new - old).cast(MONEY).alias("range_effect"))
    return sums.select("product_category", "order_year", *(F.when(F.col("has_previous"), F.col(c)).alias(c) for c in
                                                          ("revenue_change", "volume_effect", "price_effect", "range_effect")))


def price_elasticity_by_category(lines: DataFrame) -> DataFrame:
    """How units and prices changed from month to month, over the same products, and the ratio of both changes.

    Prices are compared for the units sold before, so that a shift towards dearer
    products is no price change.
    """
    month = F.trunc("order_date", "month").alias("month")
    figures = lines.filter("order_date is not null").groupBy("product_category", month, "product_key").agg(
        F.sum("order_quantity").cast("long").alias("units"), F.sum("list_price").cast(MONEY).alias("prices"), F.count("list_price").alias("priced"))
    both = _beside_previous(figures, "month", ["units", "prices", "priced"])
    compared = F.coalesce(F.col("product_key").isNotNull() & (F.col("units") > 0) & (F.col("previous_units") > 0) & (F.col("prices") > 0) & (F.col("previous_prices") > 0), F.lit(False))

    def value(prices: str, priced: str) -> Column:
        """The units sold before at the mean price of a month."""
        return F.sum(F.when(compared, _quotient(F.col("previous_units").cast("decimal(12,0)") * F.col(prices).cast("decimal(24,2)"), F.col(priced)))).cast("decimal(28,9)")

    sums = both.groupBy("product_category", "month").agg(
        F.count_if(compared).alias("compared_products"), F.sum(F.when(compared, F.col("units"))).alias("now"), F.sum(F.when(compared, F.col("previous_units"))).alias("before"),
        value("prices", "priced").alias("dear"), value("previous_prices", "previous_priced").alias("cheap"))
    # The exact share in hundredths of a percent, halves away from zero.
    rise = F.col("dear") - F.col("cheap")
    price = F.signum(rise) * F.floor(F.abs(rise).cast("decimal(28,9)") * F.lit(20000) / (F.col("cheap") * 2) + F.lit(0.5).cast("decimal(2,1)")) / 100
    sums = sums.withColumns({"units_change_pct": pct_r2(F.col("now") - F.col("before"), F.col("before")), "price_change_pct": price.cast("double")})
    ratio = ((F.col("now") - F.col("before")).cast("double") * F.col("cheap").cast("double")) / (F.col("before").cast("double") * rise.cast("double"))
    return sums.select("product_category", "month", "compared_products", "units_change_pct", "price_change_pct",
                       F.when(F.col("price_change_pct") != 0, F.round(ratio, 2)).alias("elasticity"))
