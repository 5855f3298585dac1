"""Quality jobs: each computes its check, stores it in ``data_quality`` and returns it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import quality
from ledgerline.operators.silver import build_silver
from ledgerline.plans.lakehouse import QUALITY, fresh_store
from ledgerline.sources.tables import ORDER_FEED_SOURCE, SalesSources, read_table


def _stored(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    store = fresh_store(spark)
    store.write(df, QUALITY, table)
    return store.read(QUALITY, table)


def orphan_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order lines whose product key is not in the catalog; stored as data_quality.missing_products."""
    src = SalesSources.from_folder(spark, folder)
    return _stored(spark, quality.orphan_orders(src.orders, src.products), "missing_products")


def unreported_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that reach neither silver orders nor the orphan table, with the reason."""
    src = SalesSources.from_folder(spark, folder)
    silver = build_silver(src)
    return quality.unreported_lines(src.orders, src.products, silver.products)


def layer_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row reconciling source lines with silver, orphan and unreported lines."""
    src = SalesSources.from_folder(spark, folder)
    silver = build_silver(src)
    return quality.layer_reconciliation(src.orders, src.products, silver.products, silver.customers)


def key_uniqueness_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys occurring in several rows of the three sources; stored as a quality table."""
    src = SalesSources.from_folder(spark, folder)
    check = quality.key_uniqueness_check(src.customers, src.products, src.orders)
    return _stored(spark, check, "key_uniqueness")


def source_staleness_check_job(
    spark: SparkSession, folder: str, as_of: dt.datetime | None = None, max_age_hours: float = 48.0
) -> DataFrame:
    """Age of the newest order line and feed file at ``as_of`` (now by default); stored as a quality table."""
    src = SalesSources.from_folder(spark, folder)
    feed = read_table(spark, folder, ORDER_FEED_SOURCE)
    return _stored(spark, quality.source_staleness_check(src.orders, feed, as_of, max_age_hours), "source_staleness")


def customer_contact_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid customer contact fields per region over all sheet rows."""
    return quality.customer_contact_quality(SalesSources.from_folder(spark, folder).customers)


def duplicate_product_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys with several catalog rows and the spread of their valid prices."""
    return quality.duplicate_product_prices(SalesSources.from_folder(spark, folder).products)


def product_catalog_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Folded product keys whose catalog rows disagree or come in several spellings."""
    return quality.product_catalog_conflicts(SalesSources.from_folder(spark, folder).products)


def order_line_quality_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-row quality profile of the order lines; stored as a quality table."""
    src = SalesSources.from_folder(spark, folder)
    profile = quality.order_line_quality_profile(src.orders, src.products, src.customers)
    return _stored(spark, profile, "order_line_profile")
