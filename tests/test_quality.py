"""Quality jobs against their reference SQL, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

from ledgerline.operators import quality
from ledgerline.plans import quality_jobs as jobs
from ledgerline.plans import quality_sql as sql

CASES = [
    ("orphan_orders", jobs.orphan_orders_job, sql.ORPHAN_ORDERS_SQL),
    ("unreported_lines", jobs.unreported_lines_job, sql.UNREPORTED_LINES_SQL),
    ("layer_reconciliation", jobs.layer_reconciliation_job, sql.LAYER_RECONCILIATION_SQL),
    ("key_uniqueness_check", jobs.key_uniqueness_check_job, sql.KEY_UNIQUENESS_CHECK_SQL),
    ("customer_contact_quality", jobs.customer_contact_quality_job, sql.CUSTOMER_CONTACT_QUALITY_SQL),
    ("duplicate_product_prices", jobs.duplicate_product_prices_job, sql.DUPLICATE_PRODUCT_PRICES_SQL),
    ("product_catalog_conflicts", jobs.product_catalog_conflicts_job, sql.PRODUCT_CATALOG_CONFLICTS_SQL),
    ("order_line_quality_profile", jobs.order_line_quality_profile_job, sql.ORDER_LINE_QUALITY_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_quality_job_matches_sql(spark, mid_dir, name, job, query):
    assert_same_rows(rows_of_spark(job(spark, mid_dir)), rows_of_duck(duck(mid_dir), query))


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_quality_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, query):
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck(odd_dir), query))


def test_lines_of_frequent_and_rare_keys_are_found(spark):
    counts = {"hot orphan": 3_000, "hot known": 3_000, None: 2_000, "rare orphan": 2, "rare known": 2, "unsorted": 3}
    orders = spark.createDataFrame([(k,) for k, n in counts.items() for _ in range(n)], "product_id string")
    products = spark.createDataFrame([("hot known",), ("rare known",), ("unsorted",), (None,)], "product_id string")
    orphans = quality.orphan_lines(orders, products).groupBy("product_id").count()
    assert {r[0]: r[1] for r in orphans.collect()} == {k: counts[k] for k in ("hot orphan", None, "rare orphan")}
    assert quality.orphan_lines(orders.limit(0), products).count() == 0


def test_reconciliation_balances(spark, mid_dir):
    row = jobs.layer_reconciliation_job(spark, mid_dir).collect()[0]
    assert row.balanced
    assert row.orphan_rows <= row.orphan_lines


def test_staleness_ages(spark):
    orders = spark.createDataFrame(
        [(1, "3/1/2024", dt.datetime(2024, 1, 10, 12, 0)), (2, "31/2/2024", dt.datetime(2024, 1, 9))],
        "row_id long, order_date string, ingested_at timestamp",
    )
    feed = spark.createDataFrame([("a.json", dt.datetime(2024, 1, 12, 0, 0))], "file_name string, arrived_at timestamp")
    out = {
        r.source: r
        for r in quality.source_staleness_check(orders, feed, as_of=dt.datetime(2024, 1, 12, 12, 0)).collect()
    }
    assert out["order_lines"].age_hours == pytest.approx(48.0)
    assert out["order_lines"].stale is False
    assert out["order_lines"].newest_order_date == dt.date(2024, 1, 3)
    assert out["order_feed"].age_hours == pytest.approx(12.0)
    assert out["order_feed"].newest_order_date is None


def test_orphan_lines_move_once(spark, mid_dir):
    from ledgerline.operators.quality import _orphans, orphan_orders

    orders, products = (spark.read.parquet(f"{mid_dir}/{name}.parquet") for name in ("order_lines", "product_catalog"))
    others = _orphans(orders, products.limit(0))[1].distinct()
    plan = others._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(product_id" in plan and "hashpartitioning(row_id" not in plan
    # Without a catalog every line is an orphan, those with a NULL key too.
    assert orphan_orders(orders, products.limit(0)).count() == orders.distinct().count()


def test_orphans_read_the_lines_twice_after_counting_keys(spark, tmp_path):
    schema = "row_id long, product_id string"
    spark.createDataFrame([(1, "known"), (2, "lost"), (2, "lost"), (3, None)], schema).write.parquet(f"{tmp_path}/lines")
    products = spark.createDataFrame([("known",)], "product_id string")
    orphans = quality.orphan_orders(spark.read.parquet(f"{tmp_path}/lines"), products)
    assert orphans._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 2
    assert sorted(r.row_id for r in orphans.collect()) == [2, 3]
