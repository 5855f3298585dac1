"""Daily profit totals of the landing stream, for profits that are no finite numbers."""

from __future__ import annotations

import datetime as dt
import math

from ledgerline.streaming import orders as streams


def test_infinite_profits_add_up_like_doubles(spark):
    day, inf = dt.date(2024, 1, 1), math.inf
    profits = {1: [1.5, None, 2.25], 2: [inf, 1.0], 3: [inf, -inf], 4: [math.nan, inf], 5: [None]}
    rows = [(day + dt.timedelta(n), p) for n, values in profits.items() for p in values]
    lines = spark.createDataFrame(rows, "order_date date, profit_rounded double")
    # Totals of two micro-batches, merged.
    parts = streams._day_totals(lines).unionByName(streams._day_totals(lines.limit(0)))
    found = {r.order_date.day - 1: (r.cents, r.priced, str(r.endless)) for r in streams._merged_days(parts).collect()}
    assert found == {1: (375, 2, "None"), 2: (100, 1, "inf"), 3: (0, 0, "nan"), 4: (0, 0, "nan"), 5: (0, 0, "None")}
