"""Tables and Python code that the operators of this subpackage share with executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import checkpoint_root, new_work_folder, ship_package

__all__ = ["arrow_batches", "checkpoint_root", "cut_lineage", "new_work_folder", "read_table", "ship_package", "stored_table"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder, so lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back. Unlike after a checkpoint, Spark then knows its size."""
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Python steps that run inside this block get their rows in batches of about ``most_bytes``.

    Batches are otherwise cut by number of rows, so long texts make large ones, which both the JVM and the Python worker
    of every task then hold. The session's own setting is back after the block.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, most_bytes)
    try:
        yield
    finally:
        spark.conf.set(name, before)
