"""Silver, gold and report jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

from ledgerline.plans import sales_jobs as jobs
from ledgerline.plans import sales_sql as sql

CASES = [
    ("silver_customers", jobs.silver_customers_job, sql.SILVER_CUSTOMERS_SQL, False),
    ("silver_products", jobs.silver_products_job, sql.SILVER_PRODUCTS_SQL, False),
    ("silver_orders", jobs.silver_orders_job, sql.SILVER_ORDERS_SQL, False),
    ("gold_sales", jobs.gold_sales_job, sql.GOLD_SALES_SQL, False),
    ("gold_rollup", jobs.gold_rollup_job, sql.GOLD_ROLLUP_SQL, False),
    ("profit_by_year", jobs.profit_by_year_job, sql.PROFIT_BY_YEAR_SQL, True),
    ("profit_by_year_category", jobs.profit_by_year_category_job, sql.PROFIT_BY_YEAR_CATEGORY_SQL, True),
    ("profit_by_customer", jobs.profit_by_customer_job, sql.PROFIT_BY_CUSTOMER_SQL, False),
    ("profit_by_customer_year", jobs.profit_by_customer_year_job, sql.PROFIT_BY_CUSTOMER_YEAR_SQL, False),
]


@pytest.mark.parametrize("name,job,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, mid_dir, name, job, query, ordered):
    actual = rows_of_spark(job(spark, mid_dir))
    expected = rows_of_duck(duck(mid_dir), query)
    assert_same_rows(actual, expected, ordered=ordered)


@pytest.mark.parametrize("name,job,query,ordered", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, query, ordered):
    actual = rows_of_spark(job(spark, odd_dir))
    expected = rows_of_duck(duck(odd_dir), query)
    assert_same_rows(actual, expected, ordered=ordered)


def test_report_orders(spark, mid_dir):
    by_year = [r.order_year for r in jobs.profit_by_year_job(spark, mid_dir).collect()]
    assert by_year == sorted(by_year, key=lambda y: (y is None, -(y or 0)))
    cust = [r.total_profit for r in jobs.profit_by_customer_job(spark, mid_dir).collect()]
    assert cust == sorted(cust, key=lambda p: (p is None, -(p or 0)))
    cy = [(r.order_year, r.total_profit) for r in jobs.profit_by_customer_year_job(spark, mid_dir).collect()]
    assert cy == sorted(cy, key=lambda t: (t[0] is None, -(t[0] or 0), t[1] is None, -(t[1] or 0)))


def test_reports_read_stored_silver(spark, small_dir):
    from ledgerline.plans.lakehouse import fresh_store
    from ledgerline.plans.refresh import full_refresh

    store = fresh_store(spark)
    full_refresh(spark, small_dir, store)
    for _, job, _, _ in CASES[5:]:
        stored = job(spark, small_dir, store)
        assert not any("order_lines" in path for path in stored.inputFiles())
        assert_same_rows(rows_of_spark(stored), rows_of_spark(job(spark, small_dir)), ordered=True)


def test_each_order_date_is_parsed_once(spark, small_dir):
    from ledgerline.operators.silver import build_silver
    from ledgerline.sources.tables import SalesSources

    plan = build_silver(SalesSources.from_folder(spark, small_dir)).lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(order_date") == 1
