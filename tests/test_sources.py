"""Readers of raw product lines and order feed files, checked against plain-Python
versions of the same rules, plus the generic reader's argument checks."""

from __future__ import annotations

import json
import os
import tempfile

import duckdb
import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from ledgerline.sources.order_feed import ORDER_FIELDS


def split_line(line: str, n: int = 6):
    """Fields of a delimited line by the quoting rule, or None when malformed."""
    fields, i, size = [], 0, len(line)
    while True:
        if i < size and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= size:
                    return None
                if line[j] == '"':
                    if j + 1 < size and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == size:
                break
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            if j == -1:
                fields.append(line[i:] or None)
                break
            fields.append(line[i:j] or None)
            i = j + 1
    return fields if len(fields) == n else None


def product_lines(folder):
    rows = duckdb.sql(
        f"SELECT file_name, line_no, line FROM read_parquet('{folder}/product_csv.parquet')"
    ).fetchall()
    return [r for r in rows if r[1] > 1 and r[2] != ""]


def _kind_ok(value, kind):
    if value is None:
        return True
    if isinstance(value, bool):
        return False
    if kind == "whole":
        return isinstance(value, int)
    if kind == "number":
        return isinstance(value, (int, float))
    return isinstance(value, str)


def record_values(obj):
    """(fits, typed values) of one parsed JSON value under the order field rules."""
    if not isinstance(obj, dict):
        return False, [None] * len(ORDER_FIELDS)
    values, ok = [], True
    for key, _, kind in ORDER_FIELDS:
        v = obj.get(key)
        good = _kind_ok(v, kind)
        ok &= good
        if good and kind == "number" and v is not None:
            v = float(v)
        values.append(v if good else None)
    return ok, values


def feed_rows(folder):
    return duckdb.sql(f"SELECT file_name, body FROM read_parquet('{folder}/order_feed.parquet')").fetchall()


def jsonl_records(folder):
    for name, body in feed_rows(folder):
        if not name.endswith(".jsonl"):
            continue
        lines = [s for s in body.split("\n") if s != ""]
        for no, text in enumerate(lines, start=1):
            try:
                obj = json.loads(text)
            except ValueError:
                obj = None
            yield name, no, text, obj


def json_documents(folder):
    for name, body in feed_rows(folder):
        if not name.endswith(".json"):
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        ok = isinstance(doc, list) and all(isinstance(e, dict) for e in doc)
        yield name, (doc if ok else None)


@pytest.fixture(params=["mid", "odd"])
def folder(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def test_random_feed_records_match_the_rule(spark):
    import random

    from ledgerline.sources import order_feed

    # Made-up feed lines: each field gets a random JSON type or is left out; some lines are cut short.
    rng = random.Random(7)
    choices = [lambda: rng.randint(-5, 10**12), lambda: rng.random() * 100, lambda: str(rng.randint(0, 9)),
               lambda: None, lambda: rng.random() < 0.5, lambda: "x"]
    texts = []
    for _ in range(1500):
        obj = {}
        for key, _, _ in ORDER_FIELDS:
            if rng.random() < 0.8:
                obj[key] = rng.choice(choices)()
        text = json.dumps(obj)
        if rng.random() < 0.05:
            text = text[: rng.randint(1, max(1, len(text) - 1))]
        texts.append(text)
    feed = spark.createDataFrame([("r.jsonl", "\n".join(texts))], "file_name string, body string")
    got = rows_of_spark(order_feed.scan_json_permissive(feed))
    expected = []
    for text in texts:
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        ok, values = record_values(obj)
        expected.append(("r.jsonl", *values, None if ok else text))
    assert_same_rows(got, [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in expected])


def test_feed_edge_cases(spark):
    from ledgerline.sources import order_feed

    # Made-up feed files: repeated keys, and documents that are not arrays of objects.
    files = [
        ("a.jsonl", '{"Row ID": 1, "Row ID": 2}\n[{"Row ID": 3}]\nnull\n{\'Row ID\': 4}\n{"Row ID": "5"}\n{}'),
        ("b.json", '[{"Row ID": 6}, {"Quantity": "x"}]'),
        ("c.json", '{"Row ID": 7}'),
        ("d.json", '[{"Row ID": 8}, null]'),
        ("e.json", "[]"),
        ("f.json", None),
    ]
    feed = spark.createDataFrame(files, "file_name string, body string")
    assert sorted(str(r.row_id) for r in order_feed.scan_json_lines(feed).collect()) == ["2", "None"]
    assert [r.row_id for r in order_feed.load_json_arrays(feed).collect()] == [6]
    problems = {tuple(r) for r in order_feed.quarantine(feed).collect()}
    assert problems == {
        *(("a.jsonl", n, "unparseable_record") for n in (2, 3, 4)),
        ("a.jsonl", 5, "bad_type"),
        ("b.json", 2, "bad_type"),
        *((f"{name}.json", None, "unparseable_file") for name in "cdf"),
    }


def test_text_behind_a_json_value_makes_it_unparseable(spark):
    from ledgerline.sources import order_feed

    # Made-up feed files with something left over behind a record or an array.
    lines = ['{"Row ID": 1} junk', '{"Row ID": 2}{"Row ID": 3}', '{"Row ID": 4},', '{"Row ID": 5}]', ' {"Row ID": 6}\t']
    files = [
        ("a.jsonl", "\n".join(lines)),
        ("b.json", '[{"Row ID": 7}] junk'),
        ("c.json", '[{"Row ID": 8}][{"Row ID": 9}]'),
        ("d.json", '[{"Row ID": 10}]}'),
        ("e.json", '\n[{"Row ID": 11}]\n'),
    ]
    feed = spark.createDataFrame(files, "file_name string, body string")
    assert [r.row_id for r in order_feed.scan_json_lines(feed).collect()] == [6]
    assert [r.row_id for r in order_feed.load_json_arrays(feed).collect()] == [11]
    kept = {r.corrupt_record for r in order_feed.scan_json_permissive(feed).collect()}
    assert kept == {*lines[:4], None}
    assert {tuple(r) for r in order_feed.quarantine(feed).collect()} == {
        *(("a.jsonl", n, "unparseable_record") for n in (1, 2, 3, 4)),
        *((f"{name}.json", None, "unparseable_file") for name in "bcd"),
    }
