"""Gold aggregates over silver order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import merged_money_parts, money_parts, rounded_money_sum, rounded_money_total

GOLD_KEYS = ["Year", "category", "sub_category", "customer_id"]


def gold_sales(orders_silver: DataFrame) -> DataFrame:
    """Profit aggregate per (Year, category, sub_category, customer_id).

    ``total_profit`` and ``total_sales`` are exact sums rounded to cents;
    ``order_count`` counts distinct order ids exactly; ``total_quantity`` sums
    units. NULL is a group value of its own. A repeated line counts each time in
    the sums and once in ``order_count``. The distinct count is planned as two
    partial aggregations, so a customer holding a large share of the lines is
    spread by order id before it is merged.
    """
    return (
        orders_silver.withColumn("Year", F.col("order_year"))
        .groupBy(*GOLD_KEYS)
        .agg(
            rounded_money_sum("profit_rounded").alias("total_profit"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
            rounded_money_sum("price").alias("total_sales"),
        )
    )


def gold_rollup(orders_silver: DataFrame) -> DataFrame:
    """Profit, sales, units and orders with subtotals and a grand total.

    Levels: ``sub_category`` per (Year, category, sub_category), ``category`` per
    (Year, category), ``year`` per Year and ``all`` for the grand total. A NULL in
    the data stays a group value; only ``level`` tells a subtotal apart. An order
    counts once in every group it has lines in: with an order's groups side by
    side in order, it is new to a group where the group differs from the one
    before. So all levels are counted in one pass, and the subtotals are taken
    from the few rows of the lowest level.
    """
    keys = ["Year", "category", "sub_category"]
    per_order = (
        orders_silver.withColumn("Year", F.col("order_year"))
        .groupBy(*keys, "order_id")
        .agg(*money_parts("profit_rounded", "profit"), *money_parts("price", "sales"), F.sum("quantity").alias("units"))
    )
    previous = F.lag(F.struct(*keys)).over(Window.partitionBy("order_id").orderBy(*keys))
    new_to = [F.col("previous").isNull()]
    for key in keys:
        new_to.append(new_to[-1] | ~F.col(key).eqNullSafe(F.col(f"previous.{key}")))
    lowest = per_order.withColumn("previous", previous).groupBy(*keys).agg(
        *merged_money_parts("profit"),
        *merged_money_parts("sales"),
        F.sum("units").alias("units"),
        *(F.count_if(F.col("order_id").isNotNull() & new).alias(f"orders_{depth}") for depth, new in enumerate(new_to)),
    )
    gid = F.grouping_id()
    grouped = lowest.rollup(*keys).agg(
        gid.alias("_gid"),
        rounded_money_total("profit").alias("total_profit"),
        rounded_money_total("sales").alias("total_sales"),
        F.sum("units").alias("total_quantity"),
        F.when(gid == 0, F.sum("orders_3"))
        .when(gid == 1, F.sum("orders_2"))
        .when(gid == 3, F.sum("orders_1"))
        .otherwise(F.sum("orders_0"))
        .alias("order_count"),
    )
    level = (
        F.when(F.col("_gid") == 0, "sub_category")
        .when(F.col("_gid") == 1, "category")
        .when(F.col("_gid") == 3, "year")
        .otherwise("all")
    )
    return grouped.select(
        level.alias("level"),
        "Year",
        "category",
        "sub_category",
        "total_profit",
        "total_sales",
        "total_quantity",
        "order_count",
    )
