"""Profit reports over silver order lines.

Each report groups by its keys, sums the already rounded line profits exactly
and rounds the total to cents, then sorts. Sorting is the last step, so the
global range shuffle only moves the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import money_parts, rounded_money_sum, rounded_money_total


def _profit_by(orders_silver: DataFrame, keys: list[str]) -> DataFrame:
    return orders_silver.groupBy(*keys).agg(rounded_money_sum("profit_rounded").alias("total_profit"))


def with_customer_names(per_customer: DataFrame, customers_silver: DataFrame) -> DataFrame:
    """Attach ``customer_name`` from the customer dimension (NULL when unknown).

    The dimension has one row per key, so the name is fixed by ``customer_id``;
    aggregating lines per key first and naming the aggregated rows afterwards
    joins one row per customer instead of one per line, and a key holding
    many lines is combined before any shuffle.
    """
    names = customers_silver.select("customer_id", "customer_name")
    return per_customer.join(names, "customer_id", "left")


def _profit_by_customer(lines: DataFrame, keys: list[str], customers_silver: DataFrame | None) -> DataFrame:
    if customers_silver is None:
        return _profit_by(lines, keys + ["customer_name"])
    return with_customer_names(_profit_by(lines, keys), customers_silver)


def profit_by_year(orders_silver: DataFrame) -> DataFrame:
    """Total profit per order year, latest year first, NULL year last."""
    return _profit_by(orders_silver, ["order_year"]).orderBy(F.col("order_year").desc_nulls_last())


def profit_by_year_category(orders_silver: DataFrame) -> DataFrame:
    """Total profit per order year and category, earliest year first, then category."""
    return _profit_by(orders_silver, ["order_year", "category"]).orderBy(
        F.col("order_year").asc_nulls_first(), F.col("category").asc_nulls_first()
    )


def profit_by_customer(orders_silver: DataFrame, customers_silver: DataFrame | None = None) -> DataFrame:
    """Total profit per customer (namesakes stay apart), highest profit first.

    Lines of a customer missing from the dimension form a row with NULL name.
    Equal totals are ordered by customer id so the output is repeatable. With
    ``customers_silver``, the input may be the fact without customer names and
    names are attached after aggregating.
    """
    grouped = _profit_by_customer(orders_silver, ["customer_id"], customers_silver)
    return grouped.select("customer_id", "customer_name", "total_profit").orderBy(
        F.col("total_profit").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("customer_name").asc_nulls_last(),
    )


def profit_by_customer_year(orders_silver: DataFrame, customers_silver: DataFrame | None = None) -> DataFrame:
    """Total profit per order year and customer, latest year first, then highest profit."""
    grouped = _profit_by_customer(orders_silver, ["order_year", "customer_id"], customers_silver)
    return grouped.select("order_year", "customer_id", "customer_name", "total_profit").orderBy(
        F.col("order_year").desc_nulls_last(),
        F.col("total_profit").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("customer_name").asc_nulls_last(),
    )


# Keys of every profit report, by its name.
REPORT_KEYS = {
    "profit_by_year": ["order_year"],
    "profit_by_year_category": ["order_year", "category"],
    "profit_by_customer": ["customer_id", "customer_name"],
    "profit_by_customer_year": ["order_year", "customer_id", "customer_name"],
}


def all_profit_reports(orders_silver: DataFrame) -> DataFrame:
    """All four profit reports as one table; ``report`` tells them apart, and columns that a report lacks are NULL.

    The lines are summed once by all keys together, and each report adds up those sums.
    """
    columns = ["order_year", "category", "customer_id", "customer_name"]
    summed = orders_silver.groupBy(*columns).agg(*money_parts("profit_rounded", "profit"))
    reports = None
    for name, keys in REPORT_KEYS.items():
        totals = summed.groupBy(*keys).agg(rounded_money_total("profit").alias("total_profit"))
        rows = totals.select(
            F.lit(name).alias("report"),
            *(F.col(c) if c in keys else F.lit(None).cast(summed.schema[c].dataType).alias(c) for c in columns),
            "total_profit",
        )
        reports = rows if reports is None else reports.unionByName(rows)
    return reports
