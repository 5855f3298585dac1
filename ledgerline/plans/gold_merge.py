"""Scheduled runs that merge newly landed order lines into stored gold.

Each run reads only its own lines. It appends them to the bronze and silver order
tables and adds their sums to those of the gold groups they belong to. Gold keeps
sums in parts that can be added exactly. For the number of different orders, the
(group, order) pairs seen so far are stored too, and a run looks up its own pairs
among those of its order years.

Nothing stored is ever rewritten: a run adds rows to every table, and of a gold
group the row of its latest run counts. A run's rows become part of the tables
when its marker is added at the end. So a run that stopped partway is as if it
had never begun, and one that finished is not repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import money_parts
from ledgerline.operators.aggregates import GOLD_KEYS
from ledgerline.operators.facts import silver_orders
from ledgerline.plans.lakehouse import BRONZE, GOLD, SILVER
from ledgerline.plans.markers import Markers
from ledgerline.plans.refresh import spread_lines
from ledgerline.plans.sinks import TableStore, with_audit_columns

ORDERS_RAW = (BRONZE, "orders_raw")
ORDERS_SILVER = (SILVER, "orders_enriched")
GROUP_SUMS = (GOLD, "agg_sales_sums")
GROUP_ORDERS = (GOLD, "agg_sales_orders")


class GoldRuns:
    """The runs of one lakehouse, whose ``store`` has the silver customers and products they all use."""

    def __init__(self, store: TableStore) -> None:
        self._store = store
        self._finished = Markers(store.spark, store.location("control", "gold_runs"))

    def finished(self) -> dict[int, str]:
        """Folder name of every finished run."""
        return {int(name.split("-")[0]): name for name in self._finished.names()}

    def read(self, table: tuple[str, str]) -> DataFrame | None:
        """The rows that finished runs have added to a table; None before the first run."""
        paths = [f"{self._store.location(*table)}/{name}" for name in self.finished().values()]
        return self._store.spark.read.parquet(*paths) if paths else None

    def merge(self, run: int, lines: DataFrame) -> None:
        """Add the order lines of one run; does nothing if the run has finished before. Runs are numbered upwards."""
        if run in self.finished():
            return
        attempt = f"{run:010d}-{uuid.uuid4().hex[:12]}"

        def stored(table: tuple[str, str], rows: DataFrame) -> DataFrame:
            path = f"{self._store.location(*table)}/{attempt}"
            with_audit_columns(rows).write.parquet(path)
            return self._store.spark.read.parquet(path)

        lines = stored(ORDERS_RAW, spread_lines(lines))
        dimensions = (self._store.read(SILVER, f"{name}_enriched") for name in ("customers", "products"))
        silver = stored(ORDERS_SILVER, silver_orders(*dimensions, lines)).withColumnRenamed("order_year", "Year")
        # Late lines are few, so most order years of the past are not even read: their files lie outside this range.
        near = F.col("Year").isNull() | F.col("Year").between(*silver.agg(F.min("Year"), F.max("Year")).first())
        orders = stored(GROUP_ORDERS, self._unseen(silver, near))
        # A row for each line, and one for each new order, which has no amounts.
        measures = ["profit_rounded", "price", "quantity"]
        rows = silver.select(*GOLD_KEYS, *measures, F.lit(0).alias("orders")).unionByName(
            orders.select(*GOLD_KEYS, F.lit(1).alias("orders")), allowMissingColumns=True
        )
        merged = rows.groupBy(*GOLD_KEYS).agg(
            *money_parts("profit_rounded", "profit"), *money_parts("price", "sales"), F.sum("quantity").alias("units"),
            F.sum("orders").alias("orders"), F.lit(run).alias("last_run"),
        )
        before = self._sums(near)
        if before is not None:
            parts = merged.unionByName(before)
            merged = parts.groupBy(*GOLD_KEYS).agg(*(
                (F.max(name) if name.endswith(("nonfinite", "last_run")) else F.sum(name)).cast(kind).alias(name)
                for name, kind in parts.dtypes if name not in GOLD_KEYS
            )).where(F.col("last_run") == run)
        stored(GROUP_SUMS, merged)
        self._finished.add(attempt)

    def _unseen(self, silver: DataFrame, near: Column) -> DataFrame:
        """Pairs of gold group and order that no earlier run has had."""
        pairs = [*GOLD_KEYS, "order_id"]
        own = silver.where("order_id IS NOT NULL").select(pairs)
        seen = self.read(GROUP_ORDERS)
        if seen is None:
            return own.distinct()
        known = own.withColumn("known", F.lit(False)).unionByName(seen.where(near).select(*pairs, F.lit(True).alias("known")))
        return known.groupBy(*pairs).agg(F.max("known").alias("known")).where("NOT known").drop("known")

    def _sums(self, near: Column | None = None) -> DataFrame | None:
        """The latest row of every gold group, or of those where ``near`` holds."""
        rows = self.read(GROUP_SUMS)
        if rows is None:
            return None
        if near is not None:
            rows = rows.where(near)
        values = [name for name in rows.columns if name not in (*GOLD_KEYS, "inserted_at", "updated_at")]
        latest = rows.groupBy(*GOLD_KEYS).agg(F.max_by(F.struct(*values), "last_run").alias("latest"))
        return latest.select(*GOLD_KEYS, "latest.*")

    def gold(self) -> DataFrame:
        """The gold aggregate over all finished runs, with the ``last_run`` that brought each group a line."""
        sums = self._sums()
        if sums is None:
            raise LookupError("no run has finished yet")
        return sums.select(
            *GOLD_KEYS,
            _money("profit").alias("total_profit"),
            F.col("orders").alias("order_count"),
            F.col("units").alias("total_quantity"),
            _money("sales").alias("total_sales"),
            "last_run",
        )


def _money(name: str) -> Column:
    exact = F.round(f"{name}_exact", 2).cast("double")
    return F.when(F.col(f"{name}_nonfinite"), F.col(f"{name}_double")).otherwise(exact)
