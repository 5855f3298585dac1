"""Jobs over the silver and gold layers, each taking a session and a source folder.

A job reads the raw Parquet sources in ``folder``, builds the silver layer in
the same lazy plan and returns the result DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import aggregates, reports
from ledgerline.operators.dimensions import silver_customers, silver_products
from ledgerline.operators.facts import silver_orders
from ledgerline.operators.silver import build_silver
from ledgerline.plans.lakehouse import GOLD, SILVER, fresh_store
from ledgerline.plans.refresh import full_refresh
from ledgerline.plans.sinks import TableStore
from ledgerline.sources.tables import SalesSources


def _silver(spark: SparkSession, folder: str, keep_line_keys: bool = False):
    return build_silver(SalesSources.from_folder(spark, folder), keep_line_keys=keep_line_keys)


def _stored(spark: SparkSession, df: DataFrame, schema: str, table: str) -> DataFrame:
    store = fresh_store(spark)
    store.write(df, schema, table)
    return store.read(schema, table)


def silver_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ``silver_layer.customers_enriched`` and returns it."""
    return _stored(spark, _silver(spark, folder).customers, SILVER, "customers_enriched")


def silver_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ``silver_layer.products_enriched`` and returns it."""
    return _stored(spark, _silver(spark, folder).products, SILVER, "products_enriched")


def silver_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ``silver_layer.orders_enriched`` and returns it.

    The dimensions are stored first. Joined from tables, a customer with very many lines is split over several tasks.
    """
    src, store = SalesSources.from_folder(spark, folder), fresh_store(spark)
    store.write(silver_customers(src.customers), SILVER, "customers_enriched")
    store.write(silver_products(src.products), SILVER, "products_enriched")
    dimensions = (store.read(SILVER, t) for t in ("customers_enriched", "products_enriched"))
    store.write(silver_orders(*dimensions, src.orders), SILVER, "orders_enriched")
    return store.read(SILVER, "orders_enriched")


def gold_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ``gold_layer.agg_sales`` and returns it."""
    return _stored(spark, aggregates.gold_sales(_silver(spark, folder).lines), GOLD, "agg_sales")


def gold_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profit, sales, units and orders with year and category subtotals and a grand total."""
    return aggregates.gold_rollup(_silver(spark, folder).lines)


def _reported(spark: SparkSession, folder: str, store: TableStore | None) -> tuple[DataFrame, DataFrame]:
    """Silver order lines and customers: those in ``store``, or built from the raw sources."""
    if store is None:
        silver = _silver(spark, folder)
        return silver.lines, silver.customers
    return store.read(SILVER, "orders_enriched"), store.read(SILVER, "customers_enriched")


def profit_by_year_job(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Total profit per order year, latest year first. Reads the silver layer in ``store`` if one is given."""
    return reports.profit_by_year(_reported(spark, folder, store)[0])


def profit_by_year_category_job(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Total profit per order year and category, earliest year first; ``store`` as in the first report."""
    return reports.profit_by_year_category(_reported(spark, folder, store)[0])


def profit_by_customer_job(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Total profit per customer, highest first; ``store`` as in the first report."""
    return reports.profit_by_customer(*_reported(spark, folder, store))


def profit_by_customer_year_job(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Total profit per order year and customer, latest year first, then highest profit; ``store`` as above."""
    return reports.profit_by_customer_year(*_reported(spark, folder, store))


def stored_silver_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four profit reports in one table, over the order lines that a refresh has stored."""
    store = fresh_store(spark)
    full_refresh(spark, folder, store)
    return reports.all_profit_reports(store.read(SILVER, "orders_enriched"))
