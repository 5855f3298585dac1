"""Catalog history jobs against reference SQL, and rules that it can't show on the sample."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from ledgerline.operators import catalog_history as history
from ledgerline.plans import history_jobs as jobs
from ledgerline.plans import history_sql as sql


@pytest.mark.parametrize(
    "job,query",
    [
        (jobs.orders_as_of_catalog_job, sql.ORDERS_AS_OF_CATALOG_SQL),
        (jobs.product_price_history_job, sql.PRODUCT_PRICE_HISTORY_SQL),
        (jobs.profit_restatement_job, sql.PROFIT_RESTATEMENT_SQL),
    ],
)
def test_history_matches_reference_sql(spark, mid_dir, odd_dir, job, query):
    for folder in (mid_dir, odd_dir):
        assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), query))


def _time(month, day=1):
    return dt.datetime(2024, month, day, 3)


def _refreshes(spark, rows):
    columns = "refreshed_at timestamp, product_id string, category string, price_per_product string"
    full = spark.createDataFrame(rows, columns)
    return full.withColumns({"sub_category": F.lit("s"), "product_name": F.lit("n"), "state": F.lit("t")})


def test_versions_end_when_a_delivery_lacks_the_product(spark):
    refreshes = _refreshes(spark, [
        (_time(1), "a", "x", "1"), (_time(2), "a", "x", "1"), (_time(3), "b", "x", "1"), (_time(4), "a", "x", "1"),
        (_time(5), "a", "x", "2"), (_time(5), "a", "x", "3"),
    ])
    versions = history.product_versions(refreshes).where("product_id = 'a'").orderBy("valid_from")
    assert [(r.price_per_product, r.valid_from, r.valid_to) for r in versions.collect()] == [
        (1.0, _time(1), _time(3)), (1.0, _time(4), _time(5)), (3.0, _time(5), None)
    ]


def test_later_deliveries_change_no_earlier_line(spark, odd_dir):
    refreshes = spark.read.parquet(f"{odd_dir}/catalog_refreshes.parquet")
    orders = spark.read.parquet(f"{odd_dir}/order_lines.parquet")
    until = dt.datetime(2022, 1, 15)

    def seen(catalog):
        found = history.orders_as_of(orders, history.product_versions(catalog), history.deliveries(catalog))
        return rows_of_spark(found.where(F.col("order_date") < until))

    assert_same_rows(seen(refreshes.where(F.col("refreshed_at") < until)), seen(refreshes))


def test_infinite_profit_leaves_a_category_with_its_product(spark):
    refreshes = _refreshes(spark, [(_time(1), "a", "x", "1"), (_time(1), "b", "x", "1"), (_time(2), "a", "y", "1"), (_time(2), "b", "x", "1")])
    lines = [("a", "1/1/2024", math.inf, _time(1)), ("b", "1/1/2024", 2.0, _time(1)), ("b", "1/1/2024", 3.0, _time(1, 9))]
    orders = spark.createDataFrame(lines, "product_id string, order_date string, profit double, ingested_at timestamp")
    found = {(r.refreshed_at.month, r.category): tuple(r)[3:] for r in history.profit_restatement(orders, refreshes).collect()}
    assert found == {
        (1, "x"): (0.0, math.inf, found[1, "x"][2], math.inf),
        (2, "x"): (math.inf, 3.0, -math.inf, 5.0),
        (2, "y"): (0.0, 0.0, math.inf, math.inf),
    }
    assert math.isnan(found[1, "x"][2])
    assert history.profit_restatement(orders, refreshes.limit(0)).count() == 0
