"""Exact sums of money columns.

Doubles added in a different order give different last bits, so a rounded double
sum can depend on partitioning. Money is therefore summed as decimals: each value
is taken at its shortest decimal form (the same form ``round`` uses), the sum is
exact, and only the final figure is rounded and returned as a double. Non-finite
inputs keep double semantics: one NaN makes the group's sum NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

SUM_TYPE = "decimal(38,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Aggregate: the exact sum of a double column as a double; NULLs are skipped.

    A group whose values are all NULL gives NULL. A NaN or infinite value makes
    the sum follow double arithmetic instead (NaN stays NaN).
    """
    c = _col(c)
    nonfinite = F.max(F.isnan(c) | c.isin(float("inf"), float("-inf")))
    return F.when(nonfinite, F.sum(c)).otherwise(F.sum(c.try_cast(SUM_TYPE)).cast("double"))


def rounded_money_sum(c: Column | str, scale: int = 2) -> Column:
    """Aggregate: the exact sum rounded to ``scale`` places, halves away from zero."""
    c = _col(c)
    nonfinite = F.max(F.isnan(c) | c.isin(float("inf"), float("-inf")))
    exact = F.round(F.sum(c.try_cast(SUM_TYPE)), scale).cast("double")
    return F.when(nonfinite, F.sum(c)).otherwise(exact)


def money_parts(c: Column | str, name: str) -> list[Column]:
    """Aggregates that let money sums be taken in two steps (per key, then per group).

    Gives ``<name>_exact`` (exact decimal sum), ``<name>_nonfinite`` (any NaN
    or infinity) and ``<name>_double`` (double sum, used only when non-finite).
    Combine them with :func:`rounded_money_total`.
    """
    c = _col(c)
    return [
        F.sum(c.try_cast(SUM_TYPE)).alias(f"{name}_exact"),
        F.max(F.isnan(c) | c.isin(float("inf"), float("-inf"))).alias(f"{name}_nonfinite"),
        F.sum(c).alias(f"{name}_double"),
    ]


def merged_money_parts(name: str) -> list[Column]:
    """Aggregates over rows of :func:`money_parts` that give the same parts for a larger group."""
    return [
        F.sum(f"{name}_exact").alias(f"{name}_exact"),
        F.max(f"{name}_nonfinite").alias(f"{name}_nonfinite"),
        F.sum(f"{name}_double").alias(f"{name}_double"),
    ]


def rounded_money_total(name: str, scale: int = 2) -> Column:
    """Aggregate over rows of :func:`money_parts`: equals ``rounded_money_sum`` of the raw values."""
    exact = F.round(F.sum(F.col(f"{name}_exact")), scale).cast("double")
    return F.when(F.max(f"{name}_nonfinite"), F.sum(f"{name}_double")).otherwise(exact)


# What is kept of a sum from which values can also be taken away again.
_LEDGER = ("exact", "nan", "up", "down")


def ledger_parts(c: Column | str, name: str) -> list[Column]:
    """Aggregates ``<name>_exact``, the sum of the finite values, and how many are NaN, infinite and minus infinite.

    Unlike a double, such a sum returns to what it was when an infinite value leaves it. See :func:`ledger_change`.
    """
    c = _col(c)
    inf = F.lit(float("inf"))
    parts = F.coalesce(F.sum(c.try_cast(SUM_TYPE)), F.lit(0).cast(SUM_TYPE)), F.count_if(F.isnan(c)), F.count_if(c == inf), F.count_if(c == -inf)
    return [part.alias(f"{name}_{kind}") for part, kind in zip(parts, _LEDGER)]


def ledger_change(name: str, sign: Column, out: str, times: Column | None = None) -> list[Column]:
    """Aggregates over rows of :func:`ledger_parts`: the sum of those with ``sign`` 1 less that of those with -1.

    With ``times``, each row counts that often; its amounts then keep cents only.
    """
    parts = {kind: F.col(f"{name}_{kind}") for kind in _LEDGER}
    if times is not None:
        parts = {kind: part * times for kind, part in parts.items()}
        parts["exact"] = F.col(f"{name}_exact").cast("decimal(27,2)") * times.cast("decimal(10,0)")
    return [
        F.coalesce(F.sum(F.when(sign == 1, part).when(sign == -1, -part)), F.lit(0)).alias(f"{out}_{kind}")
        for kind, part in parts.items()
    ]


def ledger_value(name: str, window: WindowSpec | None = None) -> Column:
    """A sum kept in parts as a double; with ``window``, the running total of such sums."""
    exact, nan, up, down = (F.sum(f"{name}_{k}").over(window) if window else F.col(f"{name}_{k}") for k in _LEDGER)
    return (
        F.when((nan > 0) | ((up > 0) & (down > 0)), F.lit(float("nan")))
        .when(up > 0, F.lit(float("inf")))
        .when(down > 0, F.lit(float("-inf")))
        .otherwise(exact.cast("double"))
    )
