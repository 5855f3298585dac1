"""What lies behind a profit figure: changes from year to year, and lines delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_sum, ledger_change, ledger_parts, ledger_value
from ledgerline.functions.rules import parse_day_first, round_half_up
from ledgerline.operators.dimensions import categorised_products


def profit_bridge(orders_silver: DataFrame) -> DataFrame:
    """Each category's profit change from one year to the next, by new and dropped products, units sold and margin.

    Lines are summed per product and year. Each sum is then counted twice, in its own year and as the previous figure
    of the year after, so both meet in one aggregation without a join. ``volume_effect`` values the change in units at
    the previous profit per unit, and ``margin_effect`` is the rest of the change of products sold in both years.
    """
    keys = ["product_id", "category"]
    yearly = orders_silver.where("order_year IS NOT NULL").groupBy(*keys, "order_year").agg(
        F.coalesce(exact_sum("profit_rounded"), F.lit(0.0)).alias("profit"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    figures = F.struct("profit", "units")
    missing = F.lit(None).cast("struct<profit: double, units: bigint>")
    both = yearly.select(*keys, "order_year", figures.alias("now"), missing.alias("before")).unionByName(
        yearly.select(*keys, (F.col("order_year") + 1).alias("order_year"), missing.alias("now"), figures.alias("before"))
    )
    sold = both.groupBy(*keys, "order_year").agg(F.max("now").alias("now"), F.max("before").alias("before"))

    now, before = F.coalesce("now.profit", F.lit(0.0)), F.coalesce("before.profit", F.lit(0.0))
    kept = F.col("now").isNotNull() & F.col("before").isNotNull()
    countable = kept & (F.col("now.units") > 0) & (F.col("before.units") > 0)
    per_unit = F.try_divide("before.profit", "before.units")
    volume = F.when(countable, (F.col("now.units") - F.col("before.units")) * per_unit).otherwise(0.0)
    effects = {
        "previous_profit": before,
        "new_products": F.when(F.col("before").isNull(), now).otherwise(0.0),
        "dropped_products": F.when(F.col("now").isNull(), -before).otherwise(0.0),
        "volume_effect": volume,
        "margin_effect": F.when(kept, now - before - volume).otherwise(0.0),
        "total_profit": now,
    }
    bridged = sold.groupBy("order_year", "category").agg(
        *(F.sum(effect).alias(name) for name, effect in effects.items()), F.count("now").alias("_now"), F.count("before").alias("_before")
    )
    return bridged.where("_now > 0 AND _before > 0").drop("_now", "_before")


def repeated_line_profit(orders: DataFrame, products_silver: DataFrame) -> DataFrame:
    """Per order year and category, how far lines that were delivered more than once inflate the reported profit.

    Raw lines are copies of one line if they agree in everything but their landing time. Copies are counted before
    anything else, so a line sent very often is one row from then on.
    """
    columns = [name for name in orders.columns if name != "ingested_at"]
    lines = orders.groupBy(*columns).agg(F.count("*").alias("copies")).join(categorised_products(products_silver), "product_id")
    # Copies of equally many deliveries are summed together, then multiplied by that number.
    summed = lines.groupBy(
        F.year(parse_day_first("order_date")).alias("order_year"), "category", "copies"
    ).agg(F.count("*").alias("n"), *ledger_parts(round_half_up("profit"), "profit"))
    totals = summed.groupBy("order_year", "category").agg(
        F.sum(F.col("n") * F.col("copies")).alias("lines"),
        F.sum(F.col("n") * (F.col("copies") - 1)).alias("repeated_lines"),
        *ledger_change("profit", F.lit(1), "single"),
        *ledger_change("profit", F.lit(1), "total", times=F.col("copies")),
    )
    total, single = ledger_value("total"), ledger_value("single")
    return totals.select(
        "order_year", "category", "lines", "repeated_lines",
        *(F.round(value, 2).alias(f"{name}_profit") for name, value in
          (("total", total), ("single", single), ("overstated", total - single))),
    )
