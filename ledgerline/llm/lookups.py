"""Joins with tables of one row per key, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import cut_lineage

# A key is frequent if it holds more than this part of the rows, so there are fewer frequent keys than 1,000.
FREQUENT = 1000


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has one row per ``key``; NULL is a key like any other.

    The rows of frequent keys stay where they are and meet a broadcast of fewer than ``FREQUENT`` table rows; only the
    others are shuffled. Rows without a match are left out. ``rows`` is read several times, so it should be stored.
    """
    sizes = rows.groupBy(F.col(key).alias("_of")).agg(F.count("*").alias("_rows"))
    limit = rows.count() // FREQUENT
    named = table.withColumnRenamed(key, "_key")
    frequent = cut_lineage(
        named.join(sizes.where(F.col("_rows") > limit), F.col("_key").eqNullSafe(F.col("_of"))).drop("_of", "_rows")
    )
    same = F.col(key).eqNullSafe(F.col("_key"))
    near = rows.join(F.broadcast(frequent), same).drop("_key")
    others = rows.join(F.broadcast(frequent.select("_key")), same, "left_anti")
    return near.unionByName(others.join(named, same).drop("_key"))
