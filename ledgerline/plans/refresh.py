"""The sales refresh: raw sources to bronze, quality, silver and gold tables.

Layers are chained through storage: each layer reads the stored layer before
it (without audit columns), so the sources are parsed once, open choices made
by the silver dimensions (which repeated row survives) are made once, and every
later table sees the same rows.

Every table is overwritten as a whole. An overwrite first clears the table's
location, and Spark's job commit publishes only the files of tasks that
finished, so a rerun after a stop - even one in the middle of a write - leaves
each table exactly as one clean run would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.names import normalize_columns
from ledgerline.functions.rules import parse_day_first
from ledgerline.operators.aggregates import gold_sales
from ledgerline.operators.dimensions import silver_customers, silver_products
from ledgerline.operators.facts import silver_orders
from ledgerline.operators.quality import orphan_orders
from ledgerline.plans.lakehouse import BRONZE, GOLD, QUALITY, SILVER
from ledgerline.plans.sinks import TableStore
from ledgerline.session import checkpoint_root
from ledgerline.sources.readers import read_source
from ledgerline.sources.tables import CUSTOMER_SOURCE, ORDER_SOURCE, PRODUCT_SOURCE, SalesSources

# Bronze table of each raw source.
BRONZE_TABLES = {
    "customers_raw": CUSTOMER_SOURCE,
    "products_raw": PRODUCT_SOURCE,
    "orders_raw": ORDER_SOURCE,
}


def read_raw(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """One raw Parquet source with normalised column names."""
    return normalize_columns(read_source(spark, f"{folder.rstrip('/')}/{source}.parquet", "parquet"))


def spread_lines(lines: DataFrame) -> DataFrame:
    """The same lines in parts of about equal size.

    Sources are in landing order, so the lines of one period lie in few files, which only few tasks would read and write.
    Lines with neighbouring ids stay together, as they share much of their text and compress well.
    """
    return lines.repartition(F.floor(F.col("row_id") / 1000))


def store_bronze(sources: SalesSources, store: TableStore, audit_time: dt.datetime | None = None) -> None:
    """Store three raw inputs, wherever they came from, as the bronze tables."""
    for table, df in zip(BRONZE_TABLES, (sources.customers, sources.products, sources.orders)):
        store.write(df, BRONZE, table, audit_time=audit_time)


def load_bronze(
    spark: SparkSession, folder: str, store: TableStore, audit_time: dt.datetime | None = None
) -> DataFrame:
    """Store the three raw sources unchanged as bronze tables; returns their row counts."""
    store_bronze(SalesSources(*(read_raw(spark, folder, source) for source in BRONZE_TABLES.values())), store, audit_time)
    counts = [
        store.read(BRONZE, table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )
        for table in BRONZE_TABLES
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def _enriched(store: TableStore, orders: DataFrame) -> DataFrame:
    return silver_orders(store.read(SILVER, "customers_enriched"), store.read(SILVER, "products_enriched"), orders)


def build_from_bronze(store: TableStore, audit_time: dt.datetime | None = None) -> DataFrame:
    """Quality, silver and gold tables from the stored bronze tables; returns stored gold."""
    customers = store.read(BRONZE, "customers_raw")
    products = store.read(BRONZE, "products_raw")
    orders = store.read(BRONZE, "orders_raw")
    store.write(orphan_orders(orders, products), QUALITY, "missing_products", audit_time=audit_time)
    store.write(silver_customers(customers), SILVER, "customers_enriched", audit_time=audit_time)
    store.write(silver_products(products), SILVER, "products_enriched", audit_time=audit_time)
    store.write(_enriched(store, orders), SILVER, "orders_enriched", audit_time=audit_time)
    store.write(gold_sales(store.read(SILVER, "orders_enriched")), GOLD, "agg_sales", audit_time=audit_time)
    return store.read(GOLD, "agg_sales")


def extend_from_bronze(store: TableStore, lines: DataFrame) -> DataFrame:
    """Bring all tables up to date with ``lines``, just added to bronze; returns stored gold.

    The tables end as :func:`build_from_bronze` would leave them if customers and products are those they were built
    from, and no earlier line has the landing time of a new one. Gold is rebuilt for the order years of the new lines.
    """
    customers, products = store.read(BRONZE, "customers_raw"), store.read(BRONZE, "products_raw")
    years = [row[0] for row in lines.select(F.year(parse_day_first("order_date"))).distinct().collect()]
    store.write(silver_customers(customers), SILVER, "customers_enriched")
    store.write(silver_products(products), SILVER, "products_enriched")
    if years:
        store.write(orphan_orders(lines, products), QUALITY, "missing_products", mode="append")
        store.write(_enriched(store, lines), SILVER, "orders_enriched", mode="append")
        dated = [year for year in years if year is not None]
        silver, gold = store.read(SILVER, "orders_enriched"), store.read(GOLD, "agg_sales")
        checkpoint_root(store.spark)
        others = gold.where(F.col("Year").isNotNull() & ~F.col("Year").isin(dated)).checkpoint()
        rebuilt = gold_sales(silver.where(F.col("order_year").isNull() | F.col("order_year").isin(dated)))
        store.write(others.unionByName(rebuilt), GOLD, "agg_sales")
    return store.read(GOLD, "agg_sales")


def full_refresh(
    spark: SparkSession, folder: str, store: TableStore, audit_time: dt.datetime | None = None
) -> DataFrame:
    """Rebuild all eight tables from the raw sources in ``folder``; returns stored gold."""
    load_bronze(spark, folder, store, audit_time=audit_time)
    return build_from_bronze(store, audit_time=audit_time)
