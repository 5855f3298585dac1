"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``). A sketch is
  built per task and merged, so there is no second shuffle for the distinct
  count, and a stored sketch can be merged with others (``hll_union_agg``)
  without rereading the lines. Small groups stay in the sketch's exact list
  mode; with ``lgConfigK`` 14 the relative standard error of large groups is
  about 0.8 percent.
* Quantiles use ``percentile_approx``, whose rank error is at most ``1 /
  accuracy`` of the group's rows and which returns values that occur.
* Heavy hitters use a mergeable Misra-Gries summary: each task keeps at most
  ``counters`` products, only those summaries are shuffled, and the merged
  estimate is never below the true units and above it by at most
  ``total / (counters + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import rounded_money_sum
from ledgerline.operators.aggregates import GOLD_KEYS
from ledgerline.session import checkpoint_root, ship_package

HLL_LG_K = 14


def distinct_sketch(c: str, lg_k: int = HLL_LG_K):
    """Aggregate: an HLL sketch of the distinct non-NULL values of ``c``."""
    return F.hll_sketch_agg(F.col(c), lg_k)


def customer_sketches(orders_silver: DataFrame) -> DataFrame:
    """One mergeable sketch of distinct customers per (order_year, category)."""
    return orders_silver.groupBy("order_year", "category").agg(
        distinct_sketch("customer_id").alias("customers_sketch")
    )


def approx_distinct_customers(orders_silver: DataFrame) -> DataFrame:
    """Estimated distinct customers per (order_year, category); 0 when all keys are NULL."""
    return customer_sketches(orders_silver).select(
        "order_year",
        "category",
        F.hll_sketch_estimate("customers_sketch").cast("double").alias("customers_est"),
    )


def merge_customer_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Estimates over coarser groups (for example several years) from stored sketches."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers_sketch", True)).cast("double").alias("customers_est")
    )


def approx_order_count(orders_silver: DataFrame) -> DataFrame:
    """The gold aggregate with the distinct order count estimated from a sketch."""
    return (
        orders_silver.withColumn("Year", F.col("order_year"))
        .groupBy(*GOLD_KEYS)
        .agg(
            rounded_money_sum("profit_rounded").alias("total_profit"),
            F.hll_sketch_estimate(distinct_sketch("order_id")).cast("double").alias("order_count_est"),
            F.sum("quantity").alias("total_quantity"),
            rounded_money_sum("price").alias("total_sales"),
        )
    )


def approx_profit_quantiles(orders_silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Lines, median and 90th percentile of line profit per (category, sub_category)."""
    quantiles = F.percentile_approx("profit_rounded", [0.5, 0.9], accuracy)
    return (
        orders_silver.where(F.col("profit_rounded").isNotNull())
        .groupBy("category", "sub_category")
        .agg(F.count(F.lit(1)).alias("lines"), quantiles.alias("_q"))
        .select(
            "category",
            "sub_category",
            "lines",
            F.get("_q", 0).alias("p50"),
            F.get("_q", 1).alias("p90"),
        )
    )


_SUMMARY_SCHEMA = "is_total boolean, product_id string, units long, slack long, total long"


def _misra_gries(counters: int):
    """Per task: local units per product, cut to ``counters`` entries.

    Cutting subtracts the (counters+1)-th largest count from every kept entry
    and drops the rest; the sum of these amounts (``slack``) bounds the undercount
    of any product in this task. A task also cuts on the way, whenever it holds ten
    times as many entries. One extra row carries its total and slack.
    """

    def cut(local: pd.Series) -> tuple[pd.Series, int]:
        if len(local) <= counters:
            return local, 0
        least = int(local.nlargest(counters + 1).iloc[-1])
        return local[local > least] - least, least

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local: pd.Series | None = None
        total = slack = 0
        for batch in batches:
            sums = batch.groupby("product_id", dropna=False)["quantity"].sum()
            total += int(sums.sum())
            local = sums if local is None else local.add(sums, fill_value=0)
            if len(local) > 10 * counters:
                local, lost = cut(local)
                slack += lost
        if local is None:
            return
        local, lost = cut(local)
        slack += lost
        out = pd.DataFrame({"product_id": local.index, "units": local.values.astype("int64")})
        out.insert(0, "is_total", False)
        out["slack"] = 0
        out["total"] = 0
        yield out
        yield pd.DataFrame(
            {"is_total": [True], "product_id": [None], "units": [0], "slack": [slack], "total": [total]}
        )

    return summarise


def approx_top_products(
    orders_silver: DataFrame, counters: int = 2000, top: int = 50, threshold: float = 0.0075
) -> DataFrame:
    """Products selling the most units, from merged per-task Misra-Gries summaries.

    ``units_est`` is the merged lower count plus the summed slack, so it is at
    least the true units and at most ``total / (counters + 1)`` above. Products
    whose estimate reaches ``threshold`` of all units are kept, at most ``top``
    of them, ordered by estimate.
    """
    lines = orders_silver.where(F.col("quantity").isNotNull()).select("product_id", "quantity")
    checkpoint_root(orders_silver.sparkSession)
    ship_package(orders_silver.sparkSession)
    # The summaries are small (at most counters + 1 rows per task); a checkpoint
    # fixes them so the totals and the merge below read the same rows.
    summaries = lines.mapInPandas(_misra_gries(counters), _SUMMARY_SCHEMA).checkpoint(eager=True)
    marker = F.col("is_total")
    totals = summaries.where(marker).agg(F.sum("total"), F.sum("slack")).collect()[0]
    total, slack = int(totals[0] or 0), int(totals[1] or 0)
    merged = summaries.where(~marker).groupBy("product_id").agg(F.sum("units").alias("_low"))
    est = (F.col("_low") + F.lit(slack)).cast("long")
    return (
        merged.select("product_id", est.alias("units_est"))
        .where(F.col("units_est") >= F.lit(threshold * total))
        .orderBy(F.col("units_est").desc(), F.col("product_id").asc())
        .limit(top)
    )
