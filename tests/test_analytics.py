"""Analytics jobs against their reference SQL, at sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import random

import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from ledgerline.plans import analytics_jobs as jobs
from ledgerline.plans import analytics_sql as sql
from ledgerline.plans.sales_sql import SILVER_CTES, money

CASES = [
    ("customer_concentration", jobs.customer_concentration_job, sql.CUSTOMER_CONCENTRATION_SQL),
    ("customer_rfm_scores", jobs.customer_rfm_scores_job, sql.CUSTOMER_RFM_SCORES_SQL),
    ("cohort_retention", jobs.cohort_retention_job, sql.COHORT_RETENTION_SQL),
    ("customer_lifetime_summary", jobs.customer_lifetime_summary_job, sql.CUSTOMER_LIFETIME_SUMMARY_SQL),
    ("sales_by_region_segment", jobs.sales_by_region_segment_job, sql.SALES_BY_REGION_SEGMENT_SQL),
    ("ship_lead_time", jobs.ship_lead_time_job, sql.SHIP_LEAD_TIME_SQL),
    ("loss_making_subcategories", jobs.loss_making_subcategories_job, sql.LOSS_MAKING_SUBCATEGORIES_SQL),
    ("discount_profit_bands", jobs.discount_profit_bands_job, sql.DISCOUNT_PROFIT_BANDS_SQL),
    ("product_performance", jobs.product_performance_job, sql.PRODUCT_PERFORMANCE_SQL),
    ("top_customers_by_year", jobs.top_customers_by_year_job, sql.TOP_CUSTOMERS_BY_YEAR_SQL),
    ("year_over_year_profit", jobs.year_over_year_profit_job, sql.YEAR_OVER_YEAR_PROFIT_SQL),
    ("profit_bridge", jobs.profit_bridge_job, sql.PROFIT_BRIDGE_SQL),
    ("repeated_line_profit", jobs.repeated_line_profit_job, sql.REPEATED_LINE_PROFIT_SQL),
    ("customer_recommendations", jobs.customer_recommendations_job, sql.CUSTOMER_RECOMMENDATIONS_SQL),
    ("monthly_profit_trend", jobs.monthly_profit_trend_job, sql.MONTHLY_PROFIT_TREND_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_analytics_job_matches_sql(spark, mid_dir, name, job, query):
    assert_same_rows(rows_of_spark(job(spark, mid_dir)), rows_of_duck(duck(mid_dir), query))


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_analytics_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, query):
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck(odd_dir), query))


def test_late_line_impact_matches_sql(spark, folder_any):
    assert_same_rows(
        rows_of_spark(jobs.late_line_impact_job(spark, folder_any)),
        rows_of_duck(duck(folder_any), sql.LATE_LINE_IMPACT_SQL),
    )


def test_entity_profit_matches_resolved_keys(spark, folder_any):
    from ledgerline.operators.entities import resolve_entities
    from ledgerline.sources.tables import SalesSources

    entities = resolve_entities(SalesSources.from_folder(spark, folder_any).customers).toPandas()
    con = duck(folder_any)
    con.register("entities", entities)
    expected = rows_of_duck(
        con,
        SILVER_CTES
        + f"""
        , m AS (SELECT coalesce(e.entity_id, o.customer_id) AS entity_id, o.*
                FROM silver_orders o LEFT JOIN entities e ON o.customer_id = e.customer_id
                WHERE o.customer_id IS NOT NULL)
        SELECT entity_id, count(DISTINCT customer_id), count(DISTINCT order_id),
               {money('price')}, {money('profit_rounded')}
        FROM m GROUP BY entity_id
        """,
    )
    assert_same_rows(rows_of_spark(jobs.entity_profit_job(spark, folder_any)), expected)


@pytest.fixture(params=["mid", "odd"])
def folder_any(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir
