"""Pipeline jobs: bronze load, full refresh, scheduled appends and two-session appends.

Each job writes into a fresh lakehouse root under the session's shared
checkpoint folder and returns what it stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.rules import utc_date
from ledgerline.operators.dimensions import silver_customers, silver_products
from ledgerline.operators.facts import silver_orders
from ledgerline.plans import incremental, product_layout, refresh
from ledgerline.plans.gold_merge import GoldRuns
from ledgerline.plans.lakehouse import BRONZE, SILVER, fresh_store
from ledgerline.plans.sinks import TableStore
from ledgerline.sources.tables import ORDER_SOURCE, SalesSources

# Order lines landed before this time go into the first of the two appends.
SPLIT_LANDING_TIME = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def bronze_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the three raw sources as bronze tables; returns each table's row count."""
    return refresh.load_bronze(spark, folder, fresh_store(spark))


def sales_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of all eight tables; returns the stored gold aggregate."""
    return refresh.full_refresh(spark, folder, fresh_store(spark))


def orders_incremental_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Year-by-year scheduled runs over the landed lines, the last one repeated."""
    cutoffs = incremental.yearly_cutoffs(spark, folder)
    return incremental.backfill(spark, folder, fresh_store(spark), cutoffs + cutoffs[-1:])


def append_in_two_sessions(
    spark: SparkSession, folder: str, store: TableStore, split: dt.datetime = SPLIT_LANDING_TIME
) -> DataFrame:
    """Order lines landed before ``split`` create the table; a new session appends the rest."""
    lines = refresh.read_raw(spark, folder, ORDER_SOURCE)
    early = F.col("ingested_at") < F.lit(split).cast("timestamp")
    store.write(lines.where(early), BRONZE, "orders_appended")
    other = spark.newSession()
    later = TableStore(other, store.root, store.catalog_name, store.file_format)
    rest = refresh.read_raw(other, folder, ORDER_SOURCE).where(~early)
    later.write(rest, BRONZE, "orders_appended", mode="append")
    return later.read(BRONZE, "orders_appended", with_audit=True)


def sink_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines appended to one table in two writes from two sessions; returns the table."""
    return append_in_two_sessions(spark, folder, fresh_store(spark))


def _with_dimensions(spark: SparkSession, folder: str) -> tuple[TableStore, SalesSources]:
    """A new lakehouse that has its silver customers and products."""
    store, sources = fresh_store(spark), SalesSources.from_folder(spark, folder)
    store.write(silver_customers(sources.customers), SILVER, "customers_enriched")
    store.write(silver_products(sources.products), SILVER, "products_enriched")
    return store, sources


def gold_incremental_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """One run for each UTC year in which order lines landed, merged into stored gold; returns gold after the last."""
    store, sources = _with_dimensions(spark, folder)
    runs, landed = GoldRuns(store), F.year(utc_date("ingested_at"))
    for year in sorted(r[0] for r in sources.orders.select(landed).distinct().collect()):
        # Compared with plain times, so that files and parts of files from other years are not read.
        first = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
        last = dt.datetime(year, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
        runs.merge(year, sources.orders.where(F.col("ingested_at").between(first, last)))
    return runs.gold()


def silver_product_layout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver lines and products stored in matching parts, and the totals of every product from them."""
    store, sources = _with_dimensions(spark, folder)
    customers, products = (store.read(SILVER, f"{name}_enriched") for name in ("customers", "products"))
    product_layout.store_by_product(silver_orders(customers, products, sources.orders), products, store)
    return product_layout.product_totals(store)
