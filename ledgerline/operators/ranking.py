"""Ranks and running sums over a whole table without a single-task window.

A window with no partition key (or with a few huge groups) sorts every row in
one task. :func:`ordered_positions` spreads the work instead:

1. range-partition the rows on (group keys, order keys), so each partition
   holds one contiguous slice of the order and equal keys never straddle two
   partitions; the slice is checkpointed so later steps see one fixed split;
2. number, rank and sum rows inside each (partition, group) with an ordinary
   window, whose size is bounded by the partition size;
3. count and sum each (partition, group) - a table of at most partitions x
   groups rows - and turn those into offsets with a small window;
4. add the offsets back with an equi-join on (partition, group).

The result equals a global ``row_number``/``rank``/running sum per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

SUM_TYPE = "decimal(38,10)"


def ordered_positions(
    df: DataFrame,
    order: list[Column],
    group_keys: list[str] | None = None,
    sum_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_row`` (1-based position), ``_rank`` (1 + rows strictly ahead) and,
    with ``sum_col``, ``_running`` (sum of ``sum_col`` up to this row, exact) and
    ``_group_rows`` / ``_group_total`` (the group's row count and sum).

    ``order`` must be a list of sort expressions over plain columns. Row
    positions are unique only when ``order`` is total within the group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(group_keys or [])
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("_part", *keys).orderBy(*order)
    value = F.col(sum_col).try_cast(SUM_TYPE) if sum_col else None
    local = sliced.withColumn("_lrow", F.row_number().over(local_w)).withColumn(
        "_lrank", F.rank().over(local_w)
    )
    if value is not None:
        local = local.withColumn(
            "_lrun", F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
    per_slice = sliced.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_slice_rows"),
        *([F.sum(value).alias("_slice_sum")] if value is not None else []),
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_slice.select(
        "_part",
        *keys,
        F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_slice_rows").over(whole).alias("_group_rows"),
        *(
            [
                F.coalesce(F.sum("_slice_sum").over(before), F.lit(0).cast(SUM_TYPE)).alias("_sum_before"),
                F.sum("_slice_sum").over(whole).alias("_group_total"),
            ]
            if value is not None
            else []
        ),
    )
    # Groups with a NULL key are groups like any other.
    named = offsets.withColumnsRenamed({c: f"_of_{c}" for c in ["_part", *keys]})
    same = [local[c].eqNullSafe(named[f"_of_{c}"]) for c in ["_part", *keys]]
    joined = local.join(named, on=same, how="inner").drop(*(f"_of_{c}" for c in ["_part", *keys]))
    out = joined.withColumn("_row", F.col("_lrow") + F.col("_rows_before")).withColumn(
        "_rank", F.col("_lrank") + F.col("_rows_before")
    )
    if value is not None:
        out = out.withColumn("_running", (F.col("_lrun") + F.col("_sum_before")).cast("double")).withColumn(
            "_group_total", F.col("_group_total").cast("double")
        )
    drop = ["_part", "_lrow", "_lrank", "_rows_before", "_lrun", "_sum_before"]
    return out.drop(*[c for c in drop if c in out.columns])


def equal_groups(position: Column, total: Column, groups: int) -> Column:
    """Group number (1..groups) of a 1-based position when ``total`` ordered rows
    are cut into ``groups`` consecutive groups whose sizes differ by at most one,
    larger groups first."""
    q = F.floor(total / F.lit(groups))
    r = total - q * F.lit(groups)
    big = r * (q + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big - 1) / q) + 1)
        .cast("int")
    )
