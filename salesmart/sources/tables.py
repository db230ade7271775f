"""Reading the seven raw sales tables."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from salesmart import model


@dataclass(frozen=True)
class SalesTables:
    """The raw fact table and its six snowflake dimensions."""

    fact: DataFrame
    customer: DataFrame
    date: DataFrame
    region: DataFrame
    product: DataFrame
    subcategory: DataFrame
    category: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Frames keyed by raw table name."""
        return {name: getattr(self, f.name) for name, f in zip(model.RAW_TABLES, fields(self))}

    @classmethod
    def from_mapping(cls, frames: dict[str, DataFrame]) -> "SalesTables":
        return cls(*(frames[name] for name in model.RAW_TABLES))


def read_parquet_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_sales_tables(spark: SparkSession, source_dir: str) -> SalesTables:
    """Lazily bind the seven raw tables stored as `<source_dir>/<name>.parquet`."""
    return SalesTables.from_mapping(
        {name: read_parquet_table(spark, source_dir, name) for name in model.RAW_TABLES}
    )
