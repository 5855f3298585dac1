"""Approximate and sampling jobs over the silver order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import approximate
from ledgerline.operators.sampling import stratified_sample
from ledgerline.operators.silver import build_silver
from ledgerline.sources.tables import SalesSources

SAMPLE_COLUMNS = [
    "row_id",
    "order_year",
    "category",
    "order_id",
    "customer_id",
    "product_id",
    "price",
    "profit_rounded",
]


def _orders(spark: SparkSession, folder: str, keep_line_keys: bool = False) -> DataFrame:
    return build_silver(SalesSources.from_folder(spark, folder), keep_line_keys=keep_line_keys).lines


def approx_distinct_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated distinct customers per order year and category."""
    return approximate.approx_distinct_customers(_orders(spark, folder))


def approx_order_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The gold aggregate with a sketch-estimated distinct order count."""
    return approximate.approx_order_count(_orders(spark, folder))


def approx_profit_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of line profit per sub-category."""
    return approximate.approx_profit_quantiles(_orders(spark, folder))


def approx_top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products selling the most units, from mergeable per-task summaries."""
    return approximate.approx_top_products(_orders(spark, folder))


def stratified_sample_lines_job(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Up to 100 silver lines per (order_year, category), drawn with ``seed``."""
    lines = _orders(spark, folder, keep_line_keys=True).select(*SAMPLE_COLUMNS, "ingested_at")
    sample = stratified_sample(lines, ["order_year", "category"], per_stratum=100, seed=seed)
    return sample.select(*SAMPLE_COLUMNS)
