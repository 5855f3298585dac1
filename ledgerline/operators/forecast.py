"""Monthly demand forecast per category: seasonal average scaled by the yearly trend.

For each category and each of the ``horizon`` months after the last month with
orders, the forecast is the mean of the units sold in the same calendar month
of all earlier years, times the category's trend: units of the
last twelve months over units of the twelve months before (1 when there is no
earlier year). Everything is computed on the monthly table, which has one row
per category and month whatever the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def monthly_units(orders_silver: DataFrame) -> DataFrame:
    """Units per (category, month) over silver lines with an order date."""
    return (
        orders_silver.where(F.col("order_date").isNotNull())
        .groupBy("category", F.trunc("order_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )


def demand_forecast(orders_silver: DataFrame, horizon: int = 3) -> DataFrame:
    """``category``, ``month``, ``units_forecast``, ``seasonal_base`` and ``trend`` per forecast month."""
    # One row per category and month, read three times below; the lines behind it are read once.
    checkpoint_root(orders_silver.sparkSession)
    monthly = monthly_units(orders_silver).checkpoint(eager=True)
    last_month = monthly.agg(F.max("month")).collect()[0][0]
    if last_month is None:
        return monthly.select(
            "category",
            "month",
            F.lit(None).cast("double").alias("units_forecast"),
            F.lit(None).cast("double").alias("seasonal_base"),
            F.lit(None).cast("double").alias("trend"),
        )
    months_back = F.months_between(F.lit(last_month), F.col("month"))
    per_category = monthly.groupBy("category").agg(
        F.sum(F.when(months_back < 12, F.col("units"))).alias("_recent"),
        F.sum(F.when((months_back >= 12) & (months_back < 24), F.col("units"))).alias("_before"),
    )
    trend = per_category.select(
        "category",
        F.lit(last_month).alias("last_month"),
        F.when(F.col("_before") > 0, F.col("_recent") / F.col("_before")).otherwise(F.lit(1.0)).alias("trend"),
    )
    targets = trend.select(
        "category",
        "trend",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
        "last_month",
    ).withColumn("target", F.add_months("last_month", F.col("step")))
    history = monthly.select(
        F.col("category").alias("h_category"), F.col("month").alias("h_month"), "units"
    )
    seasonal = targets.join(
        history,
        (targets.category.eqNullSafe(history.h_category))
        & (F.month("h_month") == F.month("target"))
        & (F.col("h_month") < F.col("target")),
        "left",
    )
    return (
        seasonal.groupBy("category", "target", "trend")
        .agg(F.coalesce(F.avg("units"), F.lit(0.0)).alias("seasonal_base"))
        .select(
            "category",
            F.col("target").alias("month"),
            (F.col("seasonal_base") * F.col("trend")).alias("units_forecast"),
            "seasonal_base",
            "trend",
        )
    )
