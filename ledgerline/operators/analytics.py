"""Analytics over silver order lines: customer, product, time and discount views.

All of them group and aggregate with built-in functions. Whole-table orders
(customer ranks, score quintiles, product ranks) go through
:func:`ledgerline.operators.ranking.ordered_positions`, so no single task
sorts every customer; top-k per group uses a rank filter that Spark limits
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_sum, money_parts, rounded_money_sum, rounded_money_total
from ledgerline.operators.ranking import equal_groups, ordered_positions
from ledgerline.operators.reports import with_customer_names


def _finite(c: str) -> Column:
    """The column with NaN treated as missing."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def customer_concentration(orders_silver: DataFrame) -> DataFrame:
    """Customers ranked by sales with their cumulative share of all sales.

    Sales skip NULL and NaN prices. Rank is by sales descending, ties by
    customer id, without gaps; ``cum_share`` is the running sum over the total.
    """
    per_customer = (
        orders_silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(exact_sum(_finite("price")).alias("total_sales"))
    )
    ranked = ordered_positions(
        per_customer,
        [F.col("total_sales").desc_nulls_last(), F.col("customer_id").asc()],
        sum_col="total_sales",
    )
    return ranked.select(
        "customer_id",
        F.col("_row").cast("long").alias("rank"),
        "total_sales",
        (F.col("_running") / F.col("_group_total")).alias("cum_share"),
    )


RFM_REFERENCE_DATE = dt.date(2025, 1, 1)


def customer_rfm_scores(orders_silver: DataFrame, reference_date: dt.date = RFM_REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per customer with dated orders.

    Each measure splits the customers, sorted ascending with ties by customer id,
    into five consecutive groups of near-equal size (larger groups first). The
    recency score is reversed so that recent buyers score high.
    """
    per_customer = (
        orders_silver.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(reference_date), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("frequency"),
            F.coalesce(exact_sum(_finite("price")), F.lit(0.0)).alias("monetary"),
        )
    )
    scored = per_customer
    for measure, score in (("recency_days", "_r"), ("frequency", "f_score"), ("monetary", "m_score")):
        pos = ordered_positions(scored, [F.col(measure).asc(), F.col("customer_id").asc()])
        scored = pos.withColumn(score, equal_groups(F.col("_row"), F.col("_group_rows"), 5)).drop(
            "_row", "_rank", "_group_rows"
        )
    return scored.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
        (F.lit(6) - F.col("_r")).cast("int").alias("r_score"),
        F.col("f_score").cast("int").alias("f_score"),
        F.col("m_score").cast("int").alias("m_score"),
    )


def cohort_retention(orders_silver: DataFrame) -> DataFrame:
    """Share of each first-order-year cohort that orders again in each later year.

    Lines are first reduced to distinct (customer, year) pairs, so a customer
    with many lines costs at most one row per year before the per-customer window.
    """
    active = (
        orders_silver.where(F.col("customer_id").isNotNull() & F.col("order_year").isNotNull())
        .select("customer_id", "order_year")
        .distinct()
    )
    with_cohort = active.withColumn(
        "cohort_year", F.min("order_year").over(Window.partitionBy("customer_id"))
    )
    counts = with_cohort.groupBy("cohort_year", "order_year").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("order_year") == F.col("cohort_year"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_year")
    )
    return counts.withColumn("cohort_size", size).select(
        F.col("cohort_year").cast("int"),
        F.col("order_year").cast("int"),
        F.col("cohort_size").cast("long"),
        F.col("active_customers").cast("long"),
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def _lifetime_measures() -> list[Column]:
    return [
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("order_year").alias("active_years"),
        rounded_money_sum("price").alias("total_sales"),
        rounded_money_sum("profit_rounded").alias("total_profit"),
    ]


LIFETIME_COLUMNS = [
    "customer_id",
    "customer_name",
    "first_order_date",
    "last_order_date",
    "order_count",
    "active_years",
    "total_sales",
    "total_profit",
]


def customer_lifetime_summary(orders_silver: DataFrame, customers_silver: DataFrame | None = None) -> DataFrame:
    """Per customer (NULL included): first and last order, orders, active years, sales, profit.

    With ``customers_silver`` the input may lack names; they are attached to
    the per-customer rows after aggregating.
    """
    if customers_silver is None:
        per_customer = orders_silver.groupBy("customer_id").agg(
            F.max("customer_name").alias("customer_name"), *_lifetime_measures()
        )
    else:
        per_customer = with_customer_names(
            orders_silver.groupBy("customer_id").agg(*_lifetime_measures()), customers_silver
        )
    return per_customer.select(*LIFETIME_COLUMNS)


def sales_by_region_segment(orders_silver: DataFrame, customers_silver: DataFrame) -> DataFrame:
    """Sales and profit by the customer's stored region and segment (NULL when unknown).

    Lines are first summed per customer (exact partial sums), so the join to
    the customer dimension takes one row per customer instead of one per line,
    and a customer holding many lines is combined before any shuffle.
    """
    per_customer = orders_silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        *money_parts("price", "_sales"),
        *money_parts("profit_rounded", "_profit"),
    )
    dims = customers_silver.select("customer_id", "region", "segment")
    return (
        per_customer.join(dims, "customer_id", "left")
        .groupBy("region", "segment")
        .agg(
            F.sum("_lines").alias("lines"),
            F.count("customer_id").alias("customers"),
            rounded_money_total("_sales").alias("total_sales"),
            rounded_money_total("_profit").alias("total_profit"),
        )
    )


def ship_lead_time(orders_silver: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode and year, with early and same-day counts."""
    days = F.datediff("ship_date", "order_date")
    return (
        orders_silver.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
        .withColumn("_days", days)
        .groupBy("ship_mode", "order_year")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("_days").alias("avg_days"),
            F.max("_days").cast("int").alias("max_days"),
            F.count_if(F.col("_days") < 0).alias("early"),
            F.count_if(F.col("_days") == 0).alias("same_day"),
        )
    )


def loss_making_subcategories(orders_silver: DataFrame) -> DataFrame:
    """Loss-making lines and amounts per year, category and sub-category."""
    loss = F.when(F.col("profit_rounded") < 0, F.col("profit_rounded"))
    return (
        orders_silver.withColumn("_loss", loss)
        .groupBy("order_year", "category", "sub_category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("_loss").alias("loss_lines"),
            F.coalesce(rounded_money_sum("_loss"), F.lit(0.0)).alias("loss_amount"),
        )
        .withColumn("loss_share", F.col("loss_lines") / F.col("lines"))
    )


def discount_band(c: Column | str) -> Column:
    """'none' for 0, 'low' up to 0.2, 'mid' up to 0.4, 'high' above; NULL if NULL, NaN or negative."""
    d = F.col(c) if isinstance(c, str) else c
    return (
        F.when(d.isNull() | F.isnan(d) | (d < 0), F.lit(None).cast("string"))
        .when(d == 0, "none")
        .when(d <= 0.2, "low")
        .when(d <= 0.4, "mid")
        .otherwise("high")
    )


def discount_profit_bands(orders_silver: DataFrame) -> DataFrame:
    """Sales, profit and margin of the lines in each discount band."""
    grouped = (
        orders_silver.withColumn("band", discount_band("discount"))
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            rounded_money_sum("price").alias("total_sales"),
            rounded_money_sum("profit_rounded").alias("total_profit"),
        )
    )
    margin = F.when(F.col("total_sales") != 0, F.col("total_profit") / F.col("total_sales"))
    return grouped.withColumn("margin", margin)


def product_performance(orders_silver: DataFrame) -> DataFrame:
    """Units, sales and profit per product, ranked by profit within its sub-category.

    ``profit_rank`` is 1 plus the products of the same (category, sub_category)
    with a strictly higher profit; NULL profits share the last rank.
    """
    per_product = orders_silver.groupBy("product_id", "category", "sub_category").agg(
        F.sum("quantity").alias("units"),
        rounded_money_sum("price").alias("total_sales"),
        rounded_money_sum("profit_rounded").alias("total_profit"),
    )
    ranked = ordered_positions(
        per_product, [F.col("total_profit").desc_nulls_last()], group_keys=["category", "sub_category"]
    )
    return ranked.select(
        "product_id",
        "category",
        "sub_category",
        "units",
        "total_sales",
        "total_profit",
        F.col("_rank").cast("int").alias("profit_rank"),
    )


def top_customers_by_year(
    orders_silver: DataFrame, top_n: int = 10, customers_silver: DataFrame | None = None
) -> DataFrame:
    """The ``top_n`` most profitable customers of each order year, ranked without gaps.

    With ``customers_silver`` the input may lack names; only the ranked rows
    (``top_n`` per year) are joined to the dimension for them.
    """
    named_input = customers_silver is None
    aggs = [rounded_money_sum("profit_rounded").alias("total_profit")]
    if named_input:
        aggs.append(F.max("customer_name").alias("customer_name"))
    per_customer = (
        orders_silver.where(F.col("order_year").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("order_year", "customer_id")
        .agg(*aggs)
        .where(F.col("total_profit").isNotNull())
    )
    w = Window.partitionBy("order_year").orderBy(F.col("total_profit").desc(), F.col("customer_id").asc())
    top = per_customer.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    if not named_input:
        top = with_customer_names(top, customers_silver)
    return top.select("order_year", F.col("rank").cast("int"), "customer_id", "customer_name", "total_profit")


def year_over_year_profit(orders_silver: DataFrame) -> DataFrame:
    """Profit per category and year with the change against the year before."""
    per_year = (
        orders_silver.where(F.col("order_year").isNotNull())
        .groupBy("category", "order_year")
        .agg(rounded_money_sum("profit_rounded").alias("total_profit"))
    )
    w = Window.partitionBy("category").orderBy("order_year")
    prev_year = F.lag("order_year").over(w)
    prior = F.when(prev_year == F.col("order_year") - 1, F.lag("total_profit").over(w))
    out = per_year.withColumn("prior_profit", prior)
    change = F.col("total_profit") - F.col("prior_profit")
    return out.withColumn("change", change).withColumn(
        "change_pct",
        F.when(F.col("prior_profit") != 0, F.col("change") / F.abs(F.col("prior_profit"))),
    )


def monthly_profit_trend(orders_silver: DataFrame) -> DataFrame:
    """Monthly lines, orders, sales and profit with a year-to-date running profit."""
    monthly = (
        orders_silver.where(F.col("order_date").isNotNull())
        .withColumn("month", F.trunc("order_date", "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            rounded_money_sum("price").alias("total_sales"),
            rounded_money_sum("profit_rounded").alias("total_profit"),
            F.sum(F.col("profit_rounded").try_cast("decimal(38,10)")).alias("_profit_exact"),
        )
    )
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn(
        "ytd_profit", F.round(F.sum("_profit_exact").over(ytd), 2).cast("double")
    ).drop("_profit_exact")


# Lines landing at or after 00:00 UTC of order date + this many days count as late.
LATE_AFTER_DAYS = 31


def late_line_impact(lines_with_landing: DataFrame) -> DataFrame:
    """Per order date: on-time and late lines and profit, and the late share of lines.

    Input: silver lines with ``ingested_at``. A line is late when it lands at or
    after 00:00 UTC of its order date plus 31 days, the allowance the streaming
    daily profit uses; this shows what that allowance leaves out.
    """
    limit = F.unix_date(F.date_add("order_date", LATE_AFTER_DAYS)).cast("long") * F.lit(86_400_000_000)
    late = F.unix_micros(F.col("ingested_at")) >= limit
    dated = lines_with_landing.where(F.col("order_date").isNotNull()).withColumn("_late", late)
    grouped = dated.groupBy("order_date").agg(
        F.count_if(~F.col("_late")).alias("on_time_lines"),
        F.count_if(F.col("_late")).alias("late_lines"),
        rounded_money_sum(F.when(~F.col("_late"), F.col("profit_rounded"))).alias("on_time_profit"),
        rounded_money_sum(F.when(F.col("_late"), F.col("profit_rounded"))).alias("late_profit"),
    )
    lines = F.col("on_time_lines") + F.col("late_lines")
    return grouped.withColumn("late_line_share", F.col("late_lines") / lines)


def entity_profit(lines: DataFrame, entities: DataFrame) -> DataFrame:
    """Profit, sales and orders per resolved customer entity.

    ``entities`` maps ``customer_id`` to ``entity_id``; a line's key that no
    entity holds is an entity of its own. Lines without a customer key are
    left out. Lines are first summed per (customer, order) with exact partial
    sums, so the join to the entity map takes one row per order, not per line.
    """
    per_order = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(*money_parts("price", "_sales"), *money_parts("profit_rounded", "_profit"))
    )
    mapped = per_order.join(entities.select("customer_id", "entity_id"), "customer_id", "left")
    return (
        mapped.withColumn("entity_id", F.coalesce("entity_id", "customer_id"))
        .groupBy("entity_id")
        .agg(
            F.count_distinct("customer_id").alias("keys"),
            F.count_distinct("order_id").alias("orders"),
            rounded_money_total("_sales").alias("total_sales"),
            rounded_money_total("_profit").alias("total_profit"),
        )
    )
