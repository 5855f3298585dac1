"""Column rules, key filters, the top-1 rule and the gold measures on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.names import normalize_column_name, normalize_columns
from ledgerline.functions.rules import (
    clean_name,
    clean_phone,
    clean_price,
    normalize_postal_code,
    parse_day_first,
    phone_extension,
    present_key,
    round_half_up,
    validate_email,
)
from ledgerline.operators.aggregates import gold_sales
from ledgerline.operators.dimensions import silver_products


def _apply(spark, rule, values, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.out for r in df.select("i", rule(F.col("v")).alias("out")).orderBy("i").collect()]


def test_phone_extension(spark):
    values = ["555.010.2030x77", "5550102030", "5550102030X", "12x3x4", "5550102030 ext. 9", None]
    assert _apply(spark, phone_extension, values) == ["77", None, "", "3", "t. 9", None]


def test_clean_phone(spark):
    values = ["(555)010-2030x77", "001-555-010-2030", "+1-555-010-2030", "#ERROR!", None]
    assert _apply(spark, clean_phone, values) == ["5550102030", "0015550102030", None, None, None]


def test_clean_name(spark):
    values = ["  Ann   Lee ", "Bo 42 Ray", "7 Cy", "Zoë O'Neil-Fox", "123", "a\tb", None]
    assert _apply(spark, clean_name, values) == ["Ann Lee", "Bo  Ray", " Cy", "Zo O'NeilFox", "", "a b", None]


def test_validate_email(spark):
    values = ["A.b+c@example.org", "a@example", " a@example.org", "a@example.org\n", "a@@b.org", "a@b.org\n\n", None]
    expected = ["A.b+c@example.org", None, None, "a@example.org\n", None, None, None]
    assert _apply(spark, validate_email, values) == expected


def test_postal_code(spark):
    values = ["2134", "94110", "501", "94110-1234", "ABCD", "2134.0", "0213 ", None]
    assert _apply(spark, normalize_postal_code, values) == ["02134", "94110", None, None, "0ABCD", None, "0213 ", None]
    assert _apply(spark, normalize_postal_code, [2134, 94110, 501], "bigint") == ["02134", "94110", None]


def test_clean_price(spark):
    values = ["12.5", "0", "0.0", "-3.0", "n/a", "NaN", "$12.50", "1,299.00", "", " 7.25 ", "1e2", None]
    out = _apply(spark, clean_price, values)
    assert out[:5] == [12.5, None, None, None, None]
    assert math.isnan(out[5])
    assert out[6:] == [None, None, None, 7.25, 100.0, None]


def test_round_half_up(spark):
    assert _apply(spark, lambda c: round_half_up(c, 2), [1.005, -1.005, 2.675, 0.004, None], "double") == [
        1.01,
        -1.01,
        2.68,
        0.0,
        None,
    ]


def test_parse_day_first(spark):
    values = ["5/3/2017", "05/03/2017", "31/2/2017", "5/3/17", "2017-03-05", "TBD", "", None]
    assert _apply(spark, parse_day_first, values) == [
        dt.date(2017, 3, 5),
        dt.date(2017, 3, 5),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_present_key(spark):
    values = [None, "", "  ", "\t", " A", "A"]
    assert _apply(spark, present_key, values) == [False, False, False, True, True, True]


def test_header_names(spark):
    assert normalize_column_name("Customer ID") == "customer_id"
    assert normalize_column_name("Order-Date") == "order_date"
    assert normalize_column_name("Price($)") == "price_$_"
    assert normalize_column_name("A,x;C{}()= \n\t") == "a_x_c" + "_" * 8
    assert normalize_column_name("Address 1") == "address__"
    df = spark.createDataFrame([(1, "a")], "`Address 1` int, `Address 2` string")
    assert normalize_columns(df).columns == ["address__", "address__"]
    with pytest.raises(ValueError):
        normalize_columns(df, on_collision="raise")


def test_highest_valid_price_wins(spark):
    rows = [
        ("P1", "c", "s", "n1", "5", "x"),
        ("P1", "c", "s", "n2", "9", "x"),
        ("P1", "c", "s", "n3", "-1", "x"),
        ("P2", "c", "s", "n4", "0", "x"),
        ("P2", "c", "s", "n5", None, "x"),
        ("  ", "c", "s", "n6", "3", "x"),
        (None, "c", "s", "n7", "3", "x"),
    ]
    df = spark.createDataFrame(
        rows, "product_id string, category string, sub_category string, product_name string, "
        "price_per_product string, state string"
    )
    out = {r.product_id: r for r in silver_products(df).collect()}
    assert set(out) == {"P1", "P2"}
    assert out["P1"].product_name == "n2" and out["P1"].price_per_product == 9.0
    assert out["P2"].price_per_product is None


def test_gold_measures_on_one_order(spark):
    rows = [("O-1", 2020, "c", "s", "C-1", 2, 10.0, 0.0, 0.0)] * 3
    df = spark.createDataFrame(
        rows,
        "order_id string, order_year int, category string, sub_category string, customer_id string, "
        "quantity long, price double, discount double, profit_rounded double",
    )
    df = df.withColumn("profit_rounded", round_half_up(F.lit(0.004), 2))
    row = gold_sales(df).collect()[0]
    assert (row.total_profit, row.order_count, row.total_quantity, row.total_sales) == (0.0, 1, 6, 30.0)


def test_two_step_money_sum_equals_one_step(spark):
    from ledgerline.functions.money import money_parts, rounded_money_sum, rounded_money_total

    inf = float("inf")
    rows = [("a", "k1", 1.005), ("a", "k1", 2.0), ("a", "k2", 0.004), ("b", "k3", None), ("b", "k3", None),
            ("c", "k4", float("nan")), ("c", "k5", 3.0), ("d", "k6", inf), ("d", "k7", 1.0), ("e", "k8", inf),
            ("e", "k9", -inf)]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    one = {r.g: r.t for r in df.groupBy("g").agg(rounded_money_sum("v").alias("t")).collect()}
    parts = df.groupBy("g", "k").agg(*money_parts("v", "_v"))
    two = {r.g: r.t for r in parts.groupBy("g").agg(rounded_money_total("_v").alias("t")).collect()}
    assert one["a"] == two["a"] == 3.01
    assert one["b"] is None and two["b"] is None
    assert math.isnan(one["c"]) and math.isnan(two["c"])
    assert one["d"] == two["d"] == inf
    assert math.isnan(one["e"]) and math.isnan(two["e"])
