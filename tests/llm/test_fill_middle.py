"""Fill-in-the-middle examples against plain string slicing."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerline.llm.fill_middle import LineIndex, MiddleRule, fill_in_middle, restored_text


def _expected(doc_id, text, seed=7, percent=100):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chosen, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= percent:
        return len(lines), "plain", None, None, text or ""
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_line_ends_are_found_in_any_block():
    draw = random.Random(4)
    for size in [*range(40), 500]:
        text = "".join(draw.choice("a\né€😀") for _ in range(size))
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        for block in (1, 3, 8):
            index = LineIndex(text.encode(), block)
            assert (index.lines, index.chars) == (len(lines), len(text))
            for k in range(len(lines) + 1):
                head = "".join(lines[:k])
                assert index.end_of(k) == (len(head.encode()), len(head))


def test_examples_match_slicing_and_restore_their_text(spark):
    draw = random.Random(9)
    # Made-up texts: empty, without line ends, with marks in them, with marks only half there, and a very long one.
    texts = [None, "", "\n", "no end", "a <P> b\nc\n", "x<S\n>M>\n<\n", "é\n\n\n€", "long line\n" * 300_000]
    texts += ["".join(draw.choice("ab\n é<>PSM") for _ in range(draw.randint(1, 80))) for _ in range(200)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a\nb\nc", "y"), (6, texts[6], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    for rule in (MiddleRule(), MiddleRule(seed=1, percent=60)):
        made = fill_in_middle(docs, rule).withColumn("restored", restored_text(F.col("output"), F.col("form")))
        got = sorted(((r.doc_id, tuple(r)[1:6], r.restored) for r in made.collect()), key=str)
        assert got == sorted(((i, _expected(i, t, rule.seed, rule.percent), t or "") for i, t, _ in rows), key=str)
    assert fill_in_middle(docs.limit(0)).count() == 0
