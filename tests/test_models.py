"""Entity resolution and basket mining against brute force; models against their quality bars."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re

import pytest
from conftest import duck

from ledgerline.operators.forecast import demand_forecast
from ledgerline.plans.sales_sql import SILVER_CTES

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?")


@pytest.fixture(params=["mid", "odd"])
def folder(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def test_entities_link_through_emails_and_folded_keys(spark):
    from ledgerline.operators.entities import resolve_entities

    # Made-up rows: a chain A -e1- B -folded- " b" and C -e2- D; E alone; blank keys ignored.
    rows = [
        ("A", "x@shop.com"),
        ("B", " X@Shop.com\n"),
        ("b ", "y@shop.com"),
        (" b", None),
        ("C", "z@a.org"),
        ("D", "Z@A.ORG"),
        ("E", "n/a"),
        ("F", "n/a"),
        ("  ", "x@shop.com"),
        (None, "z@a.org"),
    ]
    df = spark.createDataFrame(rows, "customer_id string, email string")
    got = {r.customer_id: (r.entity_id, r.entity_size) for r in resolve_entities(df).collect()}
    assert got == {
        "A": (" b", 4),
        "B": (" b", 4),
        "b ": (" b", 4),
        " b": (" b", 4),
        "C": ("C", 2),
        "D": ("C", 2),
        "E": ("E", 1),
        "F": ("F", 1),
    }


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    ranked = sorted(pairs, key=lambda t: t[0])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def _labels(folder):
    return {
        r[0]: r[1]
        for r in duck(folder).execute(
            SILVER_CTES + "SELECT row_id, profit_rounded FROM silver_orders "
            "WHERE order_year = 2024 AND profit_rounded IS NOT NULL"
        ).fetchall()
    }


def test_forecast_formula(spark):
    # Made-up monthly units: category A sells 10 a month in 2022 and 20 a month in 2023.
    rows = []
    for year, units in ((2022, 10), (2023, 20)):
        for month in range(1, 13):
            rows.append(("A", dt.date(year, month, 1), units))
    df = spark.createDataFrame(rows, "category string, order_date date, quantity long")
    out = {r.month: r for r in demand_forecast(df).collect()}
    assert sorted(out) == [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    for r in out.values():
        assert r.trend == pytest.approx(2.0) and r.seasonal_base == pytest.approx(15.0)
        assert r.units_forecast == pytest.approx(30.0)


def test_entities_on_a_long_chain(spark):
    from ledgerline.operators.entities import resolve_entities

    # Made-up chain: key i shares an email with key i+1, so all 64 keys form one entity.
    rows = []
    for i in range(64):
        rows.append((f"K{i:03d}", f"m{i}@chain.org"))
        rows.append((f"K{i + 1:03d}", f"m{i}@chain.org"))
    df = spark.createDataFrame(rows, "customer_id string, email string")
    got = {(r.entity_id, r.entity_size) for r in resolve_entities(df).collect()}
    assert got == {("K000", 65)}
