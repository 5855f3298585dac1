"""Stored column names from raw header spellings.

A raw header is lower-cased, and each character of a fixed set becomes one
underscore. Runs are not merged, so ``Price (per product)`` gives
``price__per_product_``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters replaced by "_"; the range ",-;" holds , - . / 0-9 : ;
REPLACED = r"[ \t\n{}()=,-;]"


def normalize_column_name(raw: str) -> str:
    """The stored column name for one raw header."""
    return re.sub(REPLACED, "_", raw).lower()


def normalize_columns(df: DataFrame, on_collision: str = "keep") -> DataFrame:
    """Rename every top-level column of ``df`` with :func:`normalize_column_name`.

    ``on_collision`` is ``"keep"`` (duplicate names are allowed, as Spark allows
    them) or ``"raise"`` (a ``ValueError`` names the clashing raw headers).
    """
    if on_collision not in {"keep", "raise"}:
        raise ValueError("on_collision must be 'keep' or 'raise'")
    new_names = [normalize_column_name(c) for c in df.columns]
    if on_collision == "raise":
        seen: dict[str, str] = {}
        for raw, new in zip(df.columns, new_names):
            if new in seen:
                raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalize to {new!r}")
            seen[new] = raw
    return df.toDF(*new_names)


def normalized_name(c: Column | str) -> Column:
    """Column version of :func:`normalize_column_name` for a column of raw names."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(col), REPLACED, "_")


def name_mapping(raw_names: DataFrame) -> DataFrame:
    """Distinct raw names (``raw_name``) with their stored name and a collision flag.

    ``collides`` is true when another raw name gives the same ``column_name``.
    The names are few, so the count per stored name is a small aggregate joined back.
    """
    names = raw_names.select("raw_name").distinct().withColumn("column_name", normalized_name("raw_name"))
    counts = names.groupBy("column_name").agg(F.count(F.lit(1)).alias("_n"))
    return names.join(counts, "column_name").select(
        "raw_name", "column_name", (F.col("_n") > 1).alias("collides")
    )
