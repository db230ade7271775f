"""The unified order-line table: deduplicated fact joined to its snowflake.

The two snowflake branches are joined first (customer with its region,
product with subcategory and category), so the fact is joined only three
times.  The calendar and a product range of ordinary size are broadcast, so
that only the join with the customers shuffles the lines.  Where these have
been dealt by customer before (see `salesmart.operators.together`), it does not
either; otherwise adaptive execution splits the lines of a house account.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators import cleanse
from salesmart.operators.together import PART, CustomerParts, customer_parts
from salesmart.session import broadcast_if_small
from salesmart.sources.tables import SalesTables

UNIFIED_COLUMNS = (
    "order_number", "order_date_key", "order_date", "order_year", "order_month",
    "customer_key", "customer_name", "customer_gender", "customer_marital_status",
    "geography_key", "city", "region", "country",
    "product_key", "product_name", "product_color", "product_subcategory", "product_category",
    "order_quantity", "list_price", "product_cost", "standard_cost", "product_list_price",
    "total_sales", "total_cost", "gross_profit",
)

MONEY = "decimal(38,2)"


@dataclass(frozen=True)
class CleanDimensions:
    customer: DataFrame
    date: DataFrame
    region: DataFrame
    product: DataFrame
    subcategory: DataFrame
    category: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Frames keyed by raw dimension table name."""
        return {
            model.CUSTOMER: self.customer, model.DATE: self.date, model.REGION: self.region,
            model.PRODUCT: self.product, model.SUBCATEGORY: self.subcategory,
            model.CATEGORY: self.category,
        }


def clean_dimensions(tables: SalesTables) -> CleanDimensions:
    """Text-cleaned dimensions; repeated keys are kept (and multiply lines)."""
    return CleanDimensions(
        customer=cleanse.standardize_customers(tables.customer),
        date=tables.date,
        region=cleanse.standardize_geography(tables.region),
        product=cleanse.standardize_products(tables.product),
        subcategory=cleanse.standardize_subcategories(tables.subcategory),
        category=cleanse.standardize_categories(tables.category),
    )


def line_measures(quantity, price, cost) -> dict:
    """Revenue, cost and profit of a line; NULL when an input is NULL."""
    total_sales = (quantity * price).cast(MONEY)
    total_cost = (quantity * cost).cast(MONEY)
    return {
        "total_sales": total_sales,
        "total_cost": total_cost,
        "gross_profit": (total_sales - total_cost).cast(MONEY),
    }


def fact_lines(dedup_fact: DataFrame) -> DataFrame:
    """Deduplicated fact rows under line names, with their measures (no joins)."""
    base = dedup_fact.select(
        F.col("ProductKey").alias("product_key"),
        F.col("OrderDateKey").alias("order_date_key"),
        F.col("CustomerKey").alias("customer_key"),
        F.col("OrderNumber").alias("order_number"),
        F.col("OrderQuantity").alias("order_quantity"),
        F.col("List_Price").alias("list_price"),
        F.col("Product_Cost").alias("product_cost"),
        *(c for c in dedup_fact.columns if c == PART),
    )
    return base.withColumns(
        line_measures(F.col("order_quantity"), F.col("list_price"), F.col("product_cost"))
    )


def with_order_date(lines: DataFrame, date: DataFrame) -> DataFrame:
    """Attach the calendar date of each line's order date key (NULL if unmatched)."""
    calendar = date.select(
        F.col("DateKey").alias("_date_key"),
        F.to_date("FullDateAlternateKey").alias("order_date"),
        F.col("CalendarYear").cast("int").alias("order_year"),
        F.col("EnglishMonthName").alias("order_month"),
    )
    return lines.join(calendar, lines.order_date_key == calendar._date_key, "left").drop("_date_key")


def _customer_branch(dims: CleanDimensions) -> DataFrame:
    customer = dims.customer.select(
        F.col("CustomerKey").alias("_customer_key"),
        F.col("GeographyKey").alias("_home_geography"),
        F.col("CustomerName").alias("customer_name"),
        F.col("Gender").alias("customer_gender"),
        F.col("MaritalStatus").alias("customer_marital_status"),
    )
    region = dims.region.select(
        F.col("GeographyKey").alias("geography_key"),
        F.col("City").alias("city"),
        F.col("Region").alias("region"),
        F.col("Country").alias("country"),
    )
    return customer.join(
        region, customer._home_geography == region.geography_key, "left"
    ).drop("_home_geography")


def _product_branch(dims: CleanDimensions) -> DataFrame:
    product = dims.product.select(
        F.col("ProductKey").alias("_product_key"),
        F.col("ProductSubcategoryKey").alias("_subcategory_key"),
        F.col("Product_Name").alias("product_name"),
        F.col("Color").alias("product_color"),
        F.col("StandardCost").alias("standard_cost"),
        F.col("ListPrice").alias("product_list_price"),
    )
    subcategory = dims.subcategory.select(
        F.col("ProductSubcategoryKey").alias("_sub_key"),
        F.col("ProductCategoryKey").alias("_category_key"),
        F.col("ProductSubcategoryName").alias("product_subcategory"),
    )
    category = dims.category.select(
        F.col("ProductCategoryKey").alias("_cat_key"),
        F.col("ProductCategoryName").alias("product_category"),
    )
    with_sub = product.join(subcategory, product._subcategory_key == subcategory._sub_key, "left")
    return with_sub.join(category, with_sub._category_key == category._cat_key, "left").drop(
        "_subcategory_key", "_sub_key", "_category_key", "_cat_key"
    )


def join_dimensions(dedup_fact: DataFrame, dims: CleanDimensions, parts: CustomerParts | None = None) -> DataFrame:
    """Left-join every line to its customer, region, date, product and categories.

    NULL keys match nothing; unmatched lines keep NULL attributes; a repeated
    dimension key multiplies the line once per matching row.  With `parts`, the
    fact has been dealt by them and the lines keep their part as a last column.
    """
    lines = fact_lines(dedup_fact)
    customers = _customer_branch(dims)
    products = broadcast_if_small(_product_branch(dims), dims.product.count())
    joined = with_order_date(lines, dims.date)
    if parts:
        customers = parts.in_every_part(customers, "_customer_key")
        same = (joined.customer_key == customers._customer_key) & (joined[PART] == customers._part)
    else:
        same = joined.customer_key == customers._customer_key
    joined = joined.join(customers, same, "left")
    joined = joined.join(products, joined.product_key == products._product_key, "left")
    return joined.select(*UNIFIED_COLUMNS, *([PART] if parts else []))


def unify_lines(tables: SalesTables) -> DataFrame:
    """Deduplicate the fact, clean the dimensions and join them: the unified lines."""
    return join_dimensions(cleanse.deduplicate_sales(tables.fact), clean_dimensions(tables))


def unify_dealt_lines(tables: SalesTables) -> DataFrame:
    """The unified lines with each customer's lines kept together, and their part as a last column."""
    parts = customer_parts(tables.fact)
    return join_dimensions(cleanse.deduplicate_dealt_sales(tables.fact, parts), clean_dimensions(tables), parts)
