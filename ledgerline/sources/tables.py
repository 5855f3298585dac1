"""Access to the raw source tables of the sales job stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_SOURCE = "customer_sheet"
PRODUCT_SOURCE = "product_catalog"
ORDER_SOURCE = "order_lines"
PRODUCT_CSV_SOURCE = "product_csv"
ORDER_FEED_SOURCE = "order_feed"
CATALOG_HISTORY_SOURCE = "catalog_refreshes"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet source table ``<folder>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SalesSources:
    """The three raw inputs of the refresh: customers, products and order lines."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "SalesSources":
        return cls(
            customers=read_table(spark, folder, CUSTOMER_SOURCE),
            products=read_table(spark, folder, PRODUCT_SOURCE),
            orders=read_table(spark, folder, ORDER_SOURCE),
        )
