"""Deduplication and text cleaning of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import model, rules
from salesmart.functions import title_case, trim_spaces, upper_trim
from salesmart.operators.together import PART, CustomerParts


def deduplicate(df: DataFrame, keys: tuple[str, ...], order_by: tuple[str, ...]) -> DataFrame:
    """Keep one row per key (NULLs equal): the smallest by `order_by`, NULLs last.

    Expressed as an aggregate of the minimum ordering struct so that Spark
    combines repeats map-side before the shuffle; a key repeated by a large
    share of all rows therefore never lands whole in one task.  Strings
    compare by code point, so the survivor does not depend on row order.
    """
    ordering = F.struct(
        *[e for c in order_by for e in (F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c))]
    )
    survivors = df.groupBy(*keys).agg(F.min(ordering).alias("_survivor"))
    return survivors.select(*keys, *[F.col(f"_survivor.{c}").alias(c) for c in order_by])


def deduplicate_sales(fact: DataFrame) -> DataFrame:
    """One fact row per product, order date, customer and order number."""
    return deduplicate(
        fact.select(*model.FACT_COLUMNS), model.FACT_KEY, model.FACT_SURVIVOR_ORDER
    )


def deduplicate_dealt_sales(fact: DataFrame, parts: CustomerParts) -> DataFrame:
    """`deduplicate_sales` with the rows of each customer kept together, and their part as a further column."""
    return deduplicate(parts.deal(fact.select(*model.FACT_COLUMNS)), (*model.FACT_KEY, PART), model.FACT_SURVIVOR_ORDER)


def fill_missing_gender(fact: DataFrame) -> DataFrame:
    """A NULL Gender on a sales line becomes 'Unknown'; other values stay as they are."""
    return fact.withColumn("Gender", F.coalesce(F.col("Gender"), F.lit(rules.UNKNOWN_GENDER)))


def standardize_customers(customer: DataFrame) -> DataFrame:
    return customer.withColumns(
        {
            "CustomerName": trim_spaces(F.col("CustomerName")),
            "Gender": upper_trim(F.col("Gender")),
            "MaritalStatus": upper_trim(F.col("MaritalStatus")),
        }
    )


def standardize_geography(region: DataFrame) -> DataFrame:
    return region.withColumns({c: trim_spaces(F.col(c)) for c in ("City", "Region", "Country")})


def standardize_products(product: DataFrame) -> DataFrame:
    return product.withColumns(
        {"Product_Name": trim_spaces(F.col("Product_Name")), "Color": title_case(F.col("Color"))}
    )


def standardize_subcategories(subcategory: DataFrame) -> DataFrame:
    return subcategory.withColumn(
        "ProductSubcategoryName", trim_spaces(F.col("ProductSubcategoryName"))
    )


def standardize_categories(category: DataFrame) -> DataFrame:
    return category.withColumn("ProductCategoryName", trim_spaces(F.col("ProductCategoryName")))
