"""Statistics of texts as built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long")


def repeated_words(held: Column) -> Column:
    """Words that lie in a run of three words found at least twice; ``held`` is a bound array of words.

    Runs are sorted by hash, so equal ones are neighbours; the starts of those are then sorted, and each adds the
    words that the start before it has not covered.
    """
    runs = F.transform(
        F.slice(held, 1, F.greatest(F.size(held) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(held, i + 1), F.get(held, i + 2)).alias("h"), i.alias("i")),
    )

    def starts(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda r, k: F.coalesce(r["h"] == F.get(ordered, k - 1)["h"], F.lit(False))
            | F.coalesce(r["h"] == F.get(ordered, k + 1)["h"], F.lit(False)),
        )
        return F.sort_array(F.transform(twice, lambda r: r["i"]))

    return bind(
        bind(F.sort_array(runs), starts),
        lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(3), i - F.coalesce(F.get(at, k - 1), F.lit(-3)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )
