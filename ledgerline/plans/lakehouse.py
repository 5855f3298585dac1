"""Where a job run keeps its tables.

Jobs started from a session and a source folder write into a fresh lakehouse
root under the session's shared checkpoint folder, so runs never see each
other's tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerline.plans.sinks import TableStore
from ledgerline.session import new_work_folder

BRONZE = "bronze_layer"
SILVER = "silver_layer"
GOLD = "gold_layer"
QUALITY = "data_quality"


def fresh_store(spark: SparkSession, label: str = "lakehouse") -> TableStore:
    """A table store at a new folder under the session's shared checkpoint folder."""
    return TableStore(spark, new_work_folder(spark, label))
