"""Stratified sampling: up to ``per_stratum`` rows drawn uniformly from each stratum.

Every row gets a sort key from a 64-bit hash of the seed and the row's values,
which orders the rows of a stratum as a seeded random permutation. Keeping the
first rows of each stratum under that order is a uniform draw without
replacement; it does not depend on partitioning, so the same seed and input
give the same rows. The rank filter lets Spark keep only the first rows of each
stratum per task before the shuffle, so a stratum holding a large share of the
rows costs at most ``per_stratum`` rows per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(
    df: DataFrame, strata: list[str], per_stratum: int = 100, seed: int = 42
) -> DataFrame:
    """Up to ``per_stratum`` rows of each distinct ``strata`` value, rows unchanged."""
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    order = Window.partitionBy(*strata).orderBy(F.col("_key"), *[F.col(c).asc_nulls_last() for c in df.columns])
    ranked = df.withColumn("_key", key).withColumn("_pick", F.row_number().over(order))
    return ranked.where(F.col("_pick") <= per_stratum).drop("_key", "_pick")
