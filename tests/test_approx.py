"""Approximate jobs checked against exact answers within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from conftest import duck, rows_of_duck, rows_of_spark

from ledgerline.operators.approximate import approx_top_products
from ledgerline.operators.sampling import stratified_sample
from ledgerline.plans import approx_jobs as jobs
from ledgerline.plans.sales_sql import SILVER_CTES


def _within(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.fixture(params=["mid", "odd"])
def folder(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def test_distinct_customers_within_bound(spark, folder):
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(folder).execute(
            SILVER_CTES + "SELECT order_year, category, count(DISTINCT customer_id) FROM silver_orders GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r.order_year, r.category): r.customers_est for r in jobs.approx_distinct_customers_job(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_order_count_within_bound(spark, folder):
    exact = {
        tuple(r[:4]): r[4:]
        for r in duck(folder).execute(
            SILVER_CTES
            + "SELECT order_year, category, sub_category, customer_id, count(DISTINCT order_id), sum(quantity) "
            "FROM silver_orders GROUP BY 1, 2, 3, 4"
        ).fetchall()
    }
    rows = jobs.approx_order_count_job(spark, folder).collect()
    assert len(rows) == len(exact)
    for r in rows:
        count, qty = exact[(r.Year, r.category, r.sub_category, r.customer_id)]
        assert r.order_count_est >= 0 and _within(r.order_count_est, count)
        assert r.total_quantity == qty


def test_profit_quantiles_rank_error(spark, folder):
    values = {}
    for cat, sub, p in duck(folder).execute(
        SILVER_CTES + "SELECT category, sub_category, profit_rounded FROM silver_orders WHERE profit_rounded IS NOT NULL"
    ).fetchall():
        values.setdefault((cat, sub), []).append(p)
    rows = jobs.approx_profit_quantiles_job(spark, folder).collect()
    assert len(rows) == len(values)
    for r in rows:
        vals = sorted(values[(r.category, r.sub_category)])
        n = len(vals)
        assert r.lines == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack


def _check_heavy_hitters(rows, units):
    total = sum(units.values())
    got = {r.product_id: r.units_est for r in rows}
    assert len(rows) <= 50
    assert [r.units_est for r in rows] == sorted((r.units_est for r in rows), reverse=True)
    for p, u in units.items():
        if u > 0.01 * total:
            assert p in got
    for p, est in got.items():
        assert units[p] >= 0.005 * total
        assert units[p] <= est <= units[p] + 0.001 * total


def test_top_products_bounds(spark, folder):
    units = {
        r[0]: r[1]
        for r in duck(folder).execute(
            SILVER_CTES + "SELECT product_id, sum(quantity) FROM silver_orders WHERE quantity IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    _check_heavy_hitters(jobs.approx_top_products_job(spark, folder).collect(), units)


def test_top_products_with_tiny_summaries(spark):
    # Made-up lines: three heavy products over a long tail, spread over many tasks.
    rows = [("heavy-a", 50)] * 40 + [("heavy-b", 30)] * 40 + [("heavy-c", 20)] * 40
    rows += [(f"tail-{i}", 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "product_id string, quantity long").repartition(16)
    units = {}
    for p, q in rows:
        units[p] = units.get(p, 0) + q
    total = sum(units.values())
    out = approx_top_products(df, counters=999).collect()
    _check_heavy_hitters(out, units)
    assert {r.product_id for r in out} >= {"heavy-a", "heavy-b", "heavy-c"}
    assert sum(units.values()) == total


def test_stratified_sample_properties(spark, folder):
    first = rows_of_spark(jobs.stratified_sample_lines_job(spark, folder, seed=7))
    again = rows_of_spark(jobs.stratified_sample_lines_job(spark, folder, seed=7))
    other = rows_of_spark(jobs.stratified_sample_lines_job(spark, folder, seed=8))
    assert sorted(first, key=str) == sorted(again, key=str)
    assert sorted(first, key=str) != sorted(other, key=str)
    sizes = {
        (r[0], r[1]): r[2]
        for r in duck(folder).execute(
            SILVER_CTES + "SELECT order_year, category, count(*) FROM silver_orders GROUP BY 1, 2"
        ).fetchall()
    }
    got = {}
    for r in first:
        got[(r[1], r[2])] = got.get((r[1], r[2]), 0) + 1
    assert got == {k: min(n, 100) for k, n in sizes.items()}
    source = {}
    for r in rows_of_duck(
        duck(folder),
        SILVER_CTES + "SELECT row_id, order_year, category, order_id, customer_id, product_id, price, profit_rounded FROM silver_orders",
    ):
        source[r] = source.get(r, 0) + 1
    picked = {}
    for r in first:
        picked[tuple(r)] = picked.get(tuple(r), 0) + 1
    assert all(source.get(k, 0) >= n for k, n in picked.items())


def test_sample_draw_is_uniform(spark):
    # Made-up stratum of 20 rows: each row should be drawn about as often as the others.
    df = spark.createDataFrame([(i, "s") for i in range(20)], "id long, stratum string")
    hits = [0] * 20
    for seed in range(60):
        for r in stratified_sample(df, ["stratum"], per_stratum=5, seed=seed).collect():
            hits[r.id] += 1
    assert sum(hits) == 300
    assert max(hits) <= 30 and min(hits) >= 3
