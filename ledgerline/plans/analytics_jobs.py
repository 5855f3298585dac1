"""Analytics jobs over the silver layer, each taking a session and a source folder.

Every job builds the silver layer from the raw sources in the same lazy plan and
returns its result DataFrame without collecting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import analytics, profit_changes
from ledgerline.operators.baskets import recommended_products
from ledgerline.operators.entities import resolve_entities
from ledgerline.operators.silver import SilverLayer, build_silver
from ledgerline.sources.tables import SalesSources


def _silver(spark: SparkSession, folder: str, keep_line_keys: bool = False) -> SilverLayer:
    return build_silver(SalesSources.from_folder(spark, folder), keep_line_keys=keep_line_keys)


def customer_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked by sales with their cumulative share of all sales."""
    return analytics.customer_concentration(_silver(spark, folder).lines)


def customer_rfm_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per customer with dated orders."""
    return analytics.customer_rfm_scores(_silver(spark, folder).lines)


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-order-year cohort that orders again in each later year."""
    return analytics.cohort_retention(_silver(spark, folder).lines)


def customer_lifetime_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: first and last order, orders, active years, sales and profit."""
    silver = _silver(spark, folder)
    return analytics.customer_lifetime_summary(silver.lines, silver.customers)


def sales_by_region_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit by the customer's region and segment."""
    silver = _silver(spark, folder)
    return analytics.sales_by_region_segment(silver.lines, silver.customers)


def ship_lead_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per ship mode and year, with early and same-day counts."""
    return analytics.ship_lead_time(_silver(spark, folder).lines)


def loss_making_subcategories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loss-making lines and amounts per year, category and sub-category."""
    return analytics.loss_making_subcategories(_silver(spark, folder).lines)


def discount_profit_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and margin per discount band."""
    return analytics.discount_profit_bands(_silver(spark, folder).lines)


def product_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units, sales and profit per product, ranked by profit within its sub-category."""
    return analytics.product_performance(_silver(spark, folder).lines)


def top_customers_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most profitable customers of each order year."""
    silver = _silver(spark, folder)
    return analytics.top_customers_by_year(silver.lines, customers_silver=silver.customers)


def year_over_year_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per category and year with the change against the year before."""
    return analytics.year_over_year_profit(_silver(spark, folder).lines)


def monthly_profit_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly lines, orders, sales and profit with year-to-date profit."""
    return analytics.monthly_profit_trend(_silver(spark, folder).lines)


def late_line_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per order date, on-time and late lines and profit, and the late share of profit."""
    return analytics.late_line_impact(_silver(spark, folder, keep_line_keys=True).lines)


def entity_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys, orders, sales and profit per resolved customer entity."""
    src = SalesSources.from_folder(spark, folder)
    return analytics.entity_profit(build_silver(src).lines, resolve_entities(src.customers))


def profit_bridge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's profit change from year to year, by products, units and margin."""
    return profit_changes.profit_bridge(_silver(spark, folder).lines)


def repeated_line_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far order lines delivered more than once inflate each year's and category's profit."""
    return profit_changes.repeated_line_profit(SalesSources.from_folder(spark, folder).orders, _silver(spark, folder).products)


def customer_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products to offer each customer, from what is bought together with their products."""
    return recommended_products(_silver(spark, folder).lines)
