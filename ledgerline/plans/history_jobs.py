"""Jobs over the deliveries of the product catalog, each taking a session and a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import catalog_history as history
from ledgerline.plans.lakehouse import SILVER, fresh_store
from ledgerline.sources.tables import CATALOG_HISTORY_SOURCE, ORDER_SOURCE, read_table


def orders_as_of_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the class and list price in force when they were ordered.

    Stores the versions of all products as ``silver_layer.product_versions`` and joins the lines with that table.
    """
    refreshes, store = read_table(spark, folder, CATALOG_HISTORY_SOURCE), fresh_store(spark)
    store.write(history.product_versions(refreshes), SILVER, "product_versions")
    versions = store.read(SILVER, "product_versions")
    return history.orders_as_of(read_table(spark, folder, ORDER_SOURCE), versions, history.deliveries(refreshes))


def product_price_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows, valid prices and the chosen price of every product in every delivery."""
    return history.price_history(read_table(spark, folder, CATALOG_HISTORY_SOURCE)).select(
        "product_id", "refreshed_at", "rows", "prices", "chosen_price", "previous_price", "change"
    )


def profit_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per order year and category as each catalog delivery reported it, and why it differs from the one before."""
    return history.profit_restatement(
        read_table(spark, folder, ORDER_SOURCE), read_table(spark, folder, CATALOG_HISTORY_SOURCE)
    )
