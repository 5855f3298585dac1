"""Invariants across layers and properties of the physical plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from decimal import Decimal

from conftest import rows_of_spark
from pyspark.sql import functions as F

from ledgerline.operators import aggregates, reports
from ledgerline.operators.silver import build_silver
from ledgerline.sources.tables import SalesSources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_silver_keys_unique(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        silver = build_silver(SalesSources.from_folder(spark, folder))
        for df, key in ((silver.customers, "customer_id"), (silver.products, "product_id")):
            assert df.count() == df.select(key).distinct().count()


def test_totals_reconcile(spark, mid_dir):
    silver = build_silver(SalesSources.from_folder(spark, mid_dir))
    exact = silver.lines.agg(F.sum(F.col("profit_rounded").cast("decimal(38,10)"))).collect()[0][0]
    grand = [r for r in aggregates.gold_rollup(silver.lines).collect() if r.level == "all"][0]
    assert Decimal(str(grand.total_profit)) == exact.quantize(Decimal("0.01"))
    years = reports.profit_by_year(silver.lines).collect()
    assert abs(sum(r.total_profit for r in years) - float(exact)) <= 0.005 * len(years) + 1e-6
    gold_units = aggregates.gold_sales(silver.lines).agg(F.sum("total_quantity")).collect()[0][0]
    assert gold_units == silver.lines.agg(F.sum("quantity")).collect()[0][0]


def test_repartitioned_input_gives_same_gold(spark, odd_dir):
    src = SalesSources.from_folder(spark, odd_dir)
    shuffled = SalesSources(
        customers=src.customers.repartition(7),
        products=src.products.repartition(3).sortWithinPartitions(F.rand(5)),
        orders=src.orders.repartition(13),
    )
    base = rows_of_spark(aggregates.gold_sales(build_silver(src).orders))
    again = rows_of_spark(aggregates.gold_sales(build_silver(shuffled).orders))
    assert sorted(base, key=str) == sorted(again, key=str)


def test_core_plans_stay_in_the_jvm(spark, small_dir):
    silver = build_silver(SalesSources.from_folder(spark, small_dir))
    for df in (silver.orders, aggregates.gold_sales(silver.lines), reports.profit_by_customer(silver.orders)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_one_rule_limits_before_the_shuffle(spark, small_dir):
    silver = build_silver(SalesSources.from_folder(spark, small_dir))
    plan = _plan(silver.products)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    silver = build_silver(SalesSources.from_folder(spark, small_dir))
    plan = _plan(reports.profit_by_year(silver.lines))
    order_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "profit:" in line]
    assert order_scan and "ship_mode" not in order_scan[0] and "ingested_at" not in order_scan[0]
    assert "order_id" not in order_scan[0]
    assert "customer_sheet" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    from ledgerline.operators import analytics
    from ledgerline.operators.sampling import stratified_sample

    silver = build_silver(SalesSources.from_folder(spark, small_dir), keep_line_keys=True)
    top = _plan(analytics.top_customers_by_year(silver.lines, customers_silver=silver.customers))
    sample = _plan(stratified_sample(silver.lines, ["order_year", "category"], per_stratum=100, seed=1))
    for plan in (top, sample):
        assert "WindowGroupLimit" in plan and "Partial" in plan
