"""Small hand-built sales tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.sources.tables import SalesTables

FACT = ("ProductKey long, OrderDateKey long, CustomerKey long, OrderNumber string, OrderQuantity long, "
        "List_Price decimal(18,2), Product_Cost decimal(18,2), Gender string")
CUSTOMER = "CustomerKey long, GeographyKey long, CustomerName string, Gender string, MaritalStatus string"
DATE = "DateKey long, FullDateAlternateKey timestamp_ntz, CalendarYear int, EnglishMonthName string"
REGION = "GeographyKey long, City string, Region string, Country string"
PRODUCT = ("ProductKey long, ProductSubcategoryKey long, Product_Name string, Color string, "
           "StandardCost decimal(18,2), ListPrice decimal(18,2)")
SUBCATEGORY = "ProductSubcategoryKey long, ProductCategoryKey long, ProductSubcategoryName string"
CATEGORY = "ProductCategoryKey long, ProductCategoryName string"


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def date_rows(days: list[dt.date]) -> list[tuple]:
    return [(int(day.strftime("%Y%m%d")), dt.datetime(day.year, day.month, day.day), day.year,
             day.strftime("%B")) for day in sorted(set(days))]


def tables(spark, fact, customers, dates, regions, products, subcategories, categories) -> SalesTables:
    return SalesTables(
        fact=spark.createDataFrame(fact, FACT),
        customer=spark.createDataFrame(customers, CUSTOMER),
        date=spark.createDataFrame(dates, DATE),
        region=spark.createDataFrame(regions, REGION),
        product=spark.createDataFrame(products, PRODUCT),
        subcategory=spark.createDataFrame(subcategories, SUBCATEGORY),
        category=spark.createDataFrame(categories, CATEGORY),
    )


def golden(spark) -> SalesTables:
    """Four lines and an exact copy of the first, with complete dimensions."""
    lines = [
        (10, 20081228, 1, "A", 5, d(1000), d(600), "M"),
        (20, 20081228, 1, "A", 20, d(45), d("42.75"), "M"),
        (30, 20081015, 2, "B", 1, d(50), d(60), None),
        (40, 20070601, 3, "C", 3, d(100), d(75), "F"),
        (10, 20081228, 1, "A", 5, d(1000), d(600), "M"),
    ]
    days = [dt.date(2008, 12, 28), dt.date(2008, 10, 15), dt.date(2007, 6, 1)]
    return tables(
        spark, lines,
        [(1, 100, " Ann ", "f", "m"), (2, 100, "Bo", "m", "s"), (3, 101, "Cy", "F", "S")],
        date_rows(days),
        [(100, " Lyon ", "Rhone", "France"), (101, "Oslo", "Oslo", "Norway")],
        [(10, 1, "Bike", "silver/BLACK", d(500), d(1000)), (20, 1, "Helmet", "  red ", d(40), d(45)),
         (30, 2, "Cap", None, d(55), d(50)), (40, 2, "Sock", "navy blue", d(70), d(100))],
        [(1, 1, "Bikes"), (2, 2, " Clothes ")],
        [(1, "Gear"), (2, "Apparel")],
    )
