"""Refreshes that readers see only when their checks pass."""

from __future__ import annotations

from dataclasses import replace

from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

from ledgerline.plans.lakehouse import GOLD, QUALITY, SILVER
from ledgerline.plans.publishing import Publication, guarded_refresh, refresh_checks
from ledgerline.plans.sales_sql import GOLD_SALES_SQL
from ledgerline.session import new_work_folder
from ledgerline.sources.tables import SalesSources


def test_failed_refresh_leaves_the_published_tables(spark, small_dir, odd_dir):
    publication = Publication(spark, new_work_folder(spark, "guarded"))
    assert publication.current() is None
    good, later = (SalesSources.from_folder(spark, folder) for folder in (small_dir, odd_dir))
    guarded_refresh(good, publication)
    first = publication.current()
    log = guarded_refresh(replace(good, products=good.products.limit(0)), publication)
    assert publication.current().root == first.root
    assert_same_rows(rows_of_spark(publication.current().read(GOLD, "agg_sales")), rows_of_duck(duck(small_dir), GOLD_SALES_SQL))
    rows = {(r.run, r.check_name): r for r in log.collect()}
    assert len(rows) == 10 and all(r.published == (r.run == 1) for r in rows.values())
    assert [key for key, r in rows.items() if not r.passed] == [(2, "empty_sources")]
    assert rows[2, "empty_sources"].actual == 1 and rows[2, "lines"].expected == good.orders.count()

    guarded_refresh(later, publication)
    assert publication.current().root != first.root
    assert_same_rows(rows_of_spark(publication.current().read(GOLD, "agg_sales")), rows_of_duck(duck(odd_dir), GOLD_SALES_SQL))
    # A reader that began on the first version still finds all of it.
    assert_same_rows(rows_of_spark(first.read(GOLD, "agg_sales")), rows_of_duck(duck(small_dir), GOLD_SALES_SQL))
    assert publication.log().read(QUALITY, "refresh_checks").where("published").count() == 10


def test_checks_notice_damaged_tables(spark, small_dir):
    publication = Publication(spark, new_work_folder(spark, "guarded"))
    guarded_refresh(SalesSources.from_folder(spark, small_dir), publication)
    store = publication.current()
    customers = store.read(SILVER, "customers_enriched").checkpoint()
    store.write(customers.unionByName(customers.limit(1)), SILVER, "customers_enriched")
    orders = store.read(SILVER, "orders_enriched").checkpoint()
    store.write(orders.where("profit_rounded <= 0"), SILVER, "orders_enriched")
    failed = {r.check_name for r in refresh_checks(store).where("NOT passed").collect()}
    assert failed == {"customer_keys", "lines", "profit"}
