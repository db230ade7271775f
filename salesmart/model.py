"""The sales data model: raw table names, keys and referential checks."""

from __future__ import annotations

FACT = "factsalestable"
CUSTOMER = "dimcustomertable"
DATE = "dimdatetable"
REGION = "dimregiontable"
PRODUCT = "dimproducttable"
SUBCATEGORY = "dimproductsubcategorytable"
CATEGORY = "dimproductcategorytable"

RAW_TABLES = (FACT, CUSTOMER, DATE, REGION, PRODUCT, SUBCATEGORY, CATEGORY)
DIMENSIONS = (CUSTOMER, DATE, REGION, PRODUCT, SUBCATEGORY, CATEGORY)

# One fact row per product, order date, customer and order number.
FACT_KEY = ("ProductKey", "OrderDateKey", "CustomerKey", "OrderNumber")
# Columns that pick the surviving copy of a repeated fact key, in order.
FACT_SURVIVOR_ORDER = ("OrderQuantity", "List_Price", "Product_Cost", "Gender")
FACT_COLUMNS = FACT_KEY + FACT_SURVIVOR_ORDER

# Each dimension is keyed by its first column.
DIMENSION_KEYS = {
    CUSTOMER: "CustomerKey",
    DATE: "DateKey",
    REGION: "GeographyKey",
    PRODUCT: "ProductKey",
    SUBCATEGORY: "ProductSubcategoryKey",
    CATEGORY: "ProductCategoryKey",
}

TABLE_KEYS = {FACT: FACT_KEY, **{t: (k,) for t, k in DIMENSION_KEYS.items()}}

# Referential checks: name, child table, child column, parent table, parent column.
FOREIGN_KEYS = (
    ("fact_product", FACT, "ProductKey", PRODUCT, "ProductKey"),
    ("fact_customer", FACT, "CustomerKey", CUSTOMER, "CustomerKey"),
    ("fact_date", FACT, "OrderDateKey", DATE, "DateKey"),
    ("customer_geography", CUSTOMER, "GeographyKey", REGION, "GeographyKey"),
    ("product_subcategory", PRODUCT, "ProductSubcategoryKey", SUBCATEGORY, "ProductSubcategoryKey"),
)

# Measures that must not be negative on a sales line.
NON_NEGATIVE = (
    ("negative_quantity", "OrderQuantity"),
    ("negative_list_price", "List_Price"),
    ("negative_product_cost", "Product_Cost"),
)

# Names of the cleaned dimension tables in the silver layer.
CLEAN_DIMENSION_NAMES = {
    CUSTOMER: "dim_customer",
    DATE: "dim_date",
    REGION: "dim_region",
    PRODUCT: "dim_product",
    SUBCATEGORY: "dim_product_subcategory",
    CATEGORY: "dim_product_category",
}
