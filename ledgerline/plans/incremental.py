"""Scheduled runs that append newly landed order lines and bring the layers up to date.

A run takes a landing-time cutoff. It appends to bronze ``orders_raw`` the
source lines with ``ingested_at`` after the previous cutoff and at or before its
own, records its cutoff in ``control.order_cutoffs``, then brings quality,
silver and gold up to date. Customers and products are reloaded as in a full
refresh. If they are as before, the new lines are added to the tables and gold is
rebuilt for their order years; otherwise every table is rebuilt from bronze.

Only a recorded cutoff says that a run is complete. If bronze already holds
lines after it, a run has stopped partway: the next one compares the window
row by row, repeats included, and appends what is missing. So a stop never loses
or doubles lines, and a run repeated with the same cutoff adds nothing. Markers
tell when the layers were begun and finished, so that after a stop all of them
are rebuilt.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.lakehouse import BRONZE, SILVER
from ledgerline.plans.markers import Markers
from ledgerline.plans.refresh import build_from_bronze, extend_from_bronze, read_raw, spread_lines
from ledgerline.plans.sinks import TableStore
from ledgerline.sources.tables import CUSTOMER_SOURCE, ORDER_SOURCE, PRODUCT_SOURCE

CONTROL = "control"
CUTOFF_TABLE = "order_cutoffs"


def _stored_max(store: TableStore, schema: str, table: str, column: str) -> dt.datetime | None:
    if not store.exists(schema, table):
        return None
    return store.read(schema, table).agg(F.max(column)).collect()[0][0]


def previous_cutoff(store: TableStore) -> dt.datetime | None:
    """Where the next run starts: the latest recorded cutoff."""
    return _stored_max(store, CONTROL, CUTOFF_TABLE, "cutoff")


def _layer_state(store: TableStore) -> str:
    """What the layers depend on besides the order lines: all customers and products, and the number of silver lines."""
    parts = []
    for table in ("customers_raw", "products_raw"):
        row = F.xxhash64(F.to_json(F.struct(*store.read(BRONZE, table).columns), {"ignoreNullFields": "false"}))
        parts += store.read(BRONZE, table).agg(F.count("*"), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).first()
    lines = store.read(SILVER, "orders_enriched").count() if store.exists(SILVER, "orders_enriched") else None
    return hashlib.sha256(repr([*parts, lines]).encode()).hexdigest()[:32]


def append_run(
    spark: SparkSession, folder: str, store: TableStore, cutoff: dt.datetime
) -> DataFrame:
    """One scheduled run up to ``cutoff``; returns the stored gold table."""
    for table, source in (("customers_raw", CUSTOMER_SOURCE), ("products_raw", PRODUCT_SOURCE)):
        store.write(read_raw(spark, folder, source), BRONZE, table)
    start = previous_cutoff(store)
    lines = read_raw(spark, folder, ORDER_SOURCE)
    window = F.col("ingested_at") <= F.lit(cutoff).cast("timestamp")
    if start is not None:
        window = window & (F.col("ingested_at") > F.lit(start).cast("timestamp"))
    missing = lines.where(window)
    newest = _stored_max(store, BRONZE, "orders_raw", "ingested_at")
    resumed = newest is not None and (start is None or newest > start)
    if resumed:
        missing = missing.exceptAll(store.read(BRONZE, "orders_raw").where(window).select(lines.columns))
    builds = Markers(spark, store.location(CONTROL, "layer_builds"))
    last = (builds.names() or ["0-none"])[-1]
    number, state = int(last.split("-")[0]), last.split("-")[1]
    builds.add(f"{number + 1:010d}-begun")
    store.write(spread_lines(missing), BRONZE, "orders_raw", mode="append")
    marker = spark.createDataFrame([(cutoff,)], "cutoff timestamp")
    store.write(marker, CONTROL, CUTOFF_TABLE, mode="append")
    if start is not None and not resumed and state == _layer_state(store):
        gold = extend_from_bronze(store, store.read(BRONZE, "orders_raw").where(window))
    else:
        gold = build_from_bronze(store)
    builds.add(f"{number + 2:010d}-{_layer_state(store)}")
    return gold


def yearly_cutoffs(spark: SparkSession, folder: str) -> list[dt.datetime]:
    """Year-end cutoffs covering every landed line, the last one at the newest landing."""
    lines = read_raw(spark, folder, ORDER_SOURCE)
    first, last = lines.agg(F.min("ingested_at"), F.max("ingested_at")).collect()[0]
    if first is None:
        return []
    marks = [dt.datetime(y, 12, 31, 23, 59, 59, 999999) for y in range(first.year, last.year)]
    return marks + [last]


def backfill(spark: SparkSession, folder: str, store: TableStore, cutoffs: list[dt.datetime]) -> DataFrame:
    """Run the scheduled job once per cutoff, in order; returns the final stored gold."""
    gold = None
    for cutoff in cutoffs:
        gold = append_run(spark, folder, store, cutoff)
    return gold
