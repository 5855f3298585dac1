"""Silver order lines and products stored in matching parts by product key.

Both tables are bucketed by ``product_id`` into equally many parts, so a report
that joins them or sums lines per product reads part by part and moves no stored
line over the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import rounded_money_sum
from ledgerline.plans.lakehouse import SILVER
from ledgerline.plans.sinks import TableStore

PARTS = 64
# A part is written by up to this many tasks, which share the lines of a product that sells far more than others.
WRITERS = 8
LINES_TABLE = "orders_by_product"
PRODUCTS_TABLE = "products_by_product"


def store_by_product(orders_silver: DataFrame, products_silver: DataFrame, store: TableStore, parts: int = PARTS) -> None:
    """Store both tables in ``parts`` parts; size them so that one part's lines suit one task."""
    part = product_part(parts)
    spread = orders_silver.repartition(part, F.pmod(F.xxhash64("order_id"), F.lit(WRITERS)))
    store.write(spread, SILVER, LINES_TABLE, buckets=(parts, "product_id"))
    store.write(products_silver.repartition(part), SILVER, PRODUCTS_TABLE, buckets=(parts, "product_id"))


def product_part(parts: int):
    """The number of the part that holds a ``product_id``: Spark's own rule for buckets."""
    return F.pmod(F.hash("product_id"), F.lit(parts))


def product_totals(store: TableStore, parts: int = PARTS) -> DataFrame:
    """Every stored product with its part, list price, number of order lines, units and profit."""
    lines = store.read(SILVER, LINES_TABLE).groupBy("product_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("total_quantity"),
        rounded_money_sum("profit_rounded").alias("total_profit"),
    )
    return store.read(SILVER, PRODUCTS_TABLE).join(lines, "product_id", "left").select(
        "product_id", product_part(parts).alias("part"), F.col("price_per_product").alias("list_price"),
        F.coalesce("lines", F.lit(0)).alias("lines"), "total_quantity", "total_profit",
    )
