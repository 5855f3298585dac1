"""Scheduled runs merged into stored gold, tables laid out by product, and reports over stored silver."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from ledgerline.plans import pipeline_jobs as jobs
from ledgerline.plans import sales_jobs, sales_sql
from ledgerline.plans.gold_merge import GROUP_SUMS, ORDERS_RAW, GoldRuns
from ledgerline.plans.product_layout import LINES_TABLE, PRODUCTS_TABLE, product_totals
from ledgerline.plans.lakehouse import SILVER


def test_merged_gold_equals_a_full_refresh(spark, odd_dir, mid_dir):
    for folder in (odd_dir, mid_dir):
        expected = rows_of_duck(duck(folder), sales_sql.GOLD_WITH_LAST_RUN_SQL)
        assert_same_rows(rows_of_spark(jobs.gold_incremental_merge_job(spark, folder)), expected)


def test_runs_touch_only_their_groups_and_finish_once(spark, mid_dir, monkeypatch):
    store, sources = jobs._with_dimensions(spark, mid_dir)
    runs = GoldRuns(store)
    with pytest.raises(LookupError):
        runs.gold()
    early = F.col("row_id") % 2 == 0
    late = sources.orders.where(~early & F.col("customer_id").startswith("A"))
    runs.merge(1, sources.orders.where(early))
    before = rows_of_spark(runs.gold())

    # A run that stops before its end leaves nothing behind that readers see.
    with monkeypatch.context() as stop:
        stop.setattr(type(runs._finished), "add", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            runs.merge(2, late)
    assert_same_rows(rows_of_spark(runs.gold()), before)

    runs.merge(2, late)
    runs.merge(2, late)
    gold = rows_of_spark(runs.gold())
    untouched = [row for row in gold if row[-1] == 1]
    assert set(untouched) < set(before) and all(row[3].startswith("A") for row in gold if row[-1] == 2)
    assert runs.read(ORDERS_RAW).count() == sources.orders.where(early).count() + late.count()
    assert runs.read(GROUP_SUMS).where("last_run = 2").count() == len(gold) - len(untouched)
    con = duck(mid_dir)
    con.execute("CREATE TABLE kept AS FROM order_lines WHERE row_id % 2 = 0 OR customer_id LIKE 'A%'")
    con.execute("CREATE OR REPLACE VIEW order_lines AS FROM kept")
    assert_same_rows([row[:-1] for row in gold], rows_of_duck(con, sales_sql.GOLD_SALES_SQL))


def test_a_run_skips_files_of_other_years(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(GoldRuns, "merge", lambda _, run, lines: plans.append(lines._jdf.queryExecution().executedPlan().toString()))
    with pytest.raises(LookupError):
        jobs.gold_incremental_merge_job(spark, small_dir)
    assert len(plans) > 1 and all("GreaterThanOrEqual(ingested_at" in plan for plan in plans)


def test_product_layout_moves_no_stored_line(spark, odd_dir):
    found = jobs.silver_product_layout_job(spark, odd_dir)
    expected = sales_sql.SILVER_CTES + f"""
        , sold AS (SELECT product_id, count(*) AS n, CAST(sum(quantity) AS BIGINT) AS units,
                          {sales_sql.money('profit_rounded')} AS profit FROM silver_orders GROUP BY product_id)
        SELECT product_id, price_per_product, coalesce(n, 0), units, profit FROM silver_products LEFT JOIN sold USING (product_id)
    """
    assert_same_rows(rows_of_spark(found.drop("part")), rows_of_duck(duck(odd_dir), expected))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        store, sources = jobs._with_dimensions(spark, odd_dir)
        silver = [store.read(SILVER, f"{name}_enriched") for name in ("customers", "products")]
        jobs.product_layout.store_by_product(jobs.silver_orders(*silver, sources.orders), silver[1], store)
        plan = product_totals(store)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    # The number of a part is that of the files which hold it, in both tables.
    for table in (LINES_TABLE, PRODUCTS_TABLE):
        file_part = F.regexp_extract(F.input_file_name(), r"_(\d{5})(?:\.c\d+)?\.", 1).cast("int")
        placed = store.read(SILVER, table).select("product_id", file_part.alias("file_part")).distinct()
        assert placed.join(product_totals(store), "product_id").where("file_part <> part OR file_part IS NULL").count() == 0


def test_stored_reports_ignore_later_raw_rows(spark, odd_dir):
    found = rows_of_spark(sales_jobs.stored_silver_reports_job(spark, odd_dir))
    assert_same_rows(found, rows_of_duck(duck(odd_dir), sales_sql.ALL_PROFIT_REPORTS_SQL))
    totals = {}
    for name, *_, profit in found:
        totals[name] = totals.get(name, 0) + (profit or 0)
    assert len({round(total, 2) for total in totals.values()}) == 1
