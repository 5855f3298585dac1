"""Silver order fact: order lines joined to the silver dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.rules import parse_day_first, round_half_up
from ledgerline.operators.dimensions import categorised_products

ORDER_FACT_COLUMNS = [
    "order_id",
    "order_date",
    "order_year",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "country",
    "product_id",
    "category",
    "sub_category",
    "quantity",
    "price",
    "discount",
    "profit_rounded",
]

LINE_KEY_COLUMNS = ["row_id", "ingested_at"]


def categorised_lines(products_silver: DataFrame, orders: DataFrame, keep_line_keys: bool = False) -> DataFrame:
    """The order fact without customer attributes.

    Lines whose product key is a categorised silver product, with its category
    and sub-category, day-first dates, ``order_year`` and ``profit_rounded``.
    Jobs that use no customer attribute start from this plan: it skips building
    the customer dimension (a shuffle and a window over every customer row)
    that a left join would only discard, which Catalyst cannot prove.
    """
    products = categorised_products(products_silver)
    # Dates are columns before their year is taken, so each text is parsed once.
    dates = {name: parse_day_first(name) for name in ("order_date", "ship_date")}
    joined = orders.join(products, "product_id", "inner").withColumns(dates)
    cols = [
        F.col("order_id"),
        F.col("order_date"),
        F.year("order_date").alias("order_year"),
        F.col("ship_date"),
        F.col("ship_mode"),
        F.col("customer_id"),
        F.col("product_id"),
        F.col("category"),
        F.col("sub_category"),
        F.col("quantity"),
        F.col("price"),
        F.col("discount"),
        round_half_up("profit", 2).alias("profit_rounded"),
    ]
    if keep_line_keys:
        cols = [F.col(c) for c in LINE_KEY_COLUMNS] + cols
    return joined.select(*cols)


def silver_orders(
    customers_silver: DataFrame,
    products_silver: DataFrame,
    orders: DataFrame,
    keep_line_keys: bool = False,
) -> DataFrame:
    """Order lines with a categorised product, enriched with customer and product.

    * Lines whose product key is not a categorised silver product are dropped
      (an inner join; keys compare exactly).
    * ``customer_name`` and ``country`` come from the silver customer with an
      equal key, else NULL; the line stays either way (a left join).
    * Dates are read day first, ``order_year`` is the order date's year and
      ``profit_rounded`` is the profit rounded half away from zero.
    * Repeated lines are kept.

    Products are joined first because that join removes lines. Both dimensions
    hold one row per key, so neither join multiplies lines; Spark picks the
    strategy from their measured size (a broadcast when small, otherwise a
    shuffle join with skewed partitions split at run time).

    ``keep_line_keys`` adds ``row_id`` and ``ingested_at`` in front, for jobs
    that need to trace a silver row back to its source line.
    """
    lines = categorised_lines(products_silver, orders, keep_line_keys=keep_line_keys)
    customers = customers_silver.select("customer_id", "customer_name", "country")
    out = (LINE_KEY_COLUMNS if keep_line_keys else []) + ORDER_FACT_COLUMNS
    return lines.join(customers, "customer_id", "left").select(*out)
