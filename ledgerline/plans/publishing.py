"""Lakehouse versions that readers see only when they are complete.

A :class:`Publication` keeps each refresh in a folder of its own and publishes it
by adding one marker (see :mod:`ledgerline.plans.markers`). The marker's name holds the version, and readers open the version of
the last marker. So all tables of a refresh change together, a failed refresh is
never seen, and a reader that has begun on one version can finish on it. Earlier
versions stay until the storage's own retention removes them.

:func:`guarded_refresh` builds a new version, checks its tables against each
other, and publishes it only if every check holds.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_sum
from ledgerline.operators.quality import orphan_lines, unreported_lines
from ledgerline.plans.lakehouse import BRONZE, GOLD, QUALITY, SILVER
from ledgerline.plans.markers import Markers
from ledgerline.plans.refresh import BRONZE_TABLES, build_from_bronze, store_bronze
from ledgerline.plans.sinks import TableStore
from ledgerline.sources.tables import SalesSources

CHECK_TABLE = "refresh_checks"


@dataclass(frozen=True)
class Publication:
    """The versions of one lakehouse under ``root``, a folder that all readers and writers share."""

    spark: SparkSession
    root: str

    @property
    def _published(self) -> Markers:
        return Markers(self.spark, f"{self.root.rstrip('/')}/published")

    def _store(self, version: str) -> TableStore:
        return TableStore(self.spark, f"{self.root.rstrip('/')}/versions/{version}")

    def new_version(self) -> TableStore:
        """An empty table store that nobody reads yet."""
        return self._store(uuid.uuid4().hex[:12])

    def publish(self, store: TableStore) -> None:
        """Make all tables in ``store`` the ones that readers get from now on."""
        names = self._published.names()
        number = int(names[-1].split("-")[0]) + 1 if names else 1
        self._published.add(f"{number:010d}-{store.root.rsplit('/', 1)[1]}")

    def current(self) -> TableStore | None:
        """The tables published last; None before the first."""
        names = self._published.names()
        return self._store(names[-1].split("-")[1]) if names else None

    def log(self) -> TableStore:
        """Tables about the refreshes themselves, kept whether or not a refresh is published."""
        return TableStore(self.spark, f"{self.root.rstrip('/')}/log")


def refresh_checks(store: TableStore) -> DataFrame:
    """``check_name``, ``expected``, ``actual`` and ``passed`` for the tables of one refresh.

    * ``empty_sources``: no source is without rows.
    * ``lines``: every order line is in silver, an orphan or unreported.
    * ``customer_keys``, ``product_keys``: a silver dimension has one row per key.
    * ``profit``: gold and silver have the same profit, to the cent.
    """
    rows = F.count("*")
    raw = {table: store.read(BRONZE, table) for table in BRONZE_TABLES}
    orders, products = raw["orders_raw"], raw["products_raw"]
    silver = {name: store.read(SILVER, f"{name}_enriched") for name in ("customers", "products", "orders")}
    profit, total = exact_sum("profit_rounded"), exact_sum("total_profit")
    # Figures of each check: what they count for, and a table that gives one row.
    figures = [
        ("empty_sources", "expected", orders.limit(0).agg(rows)),
        *(("empty_sources", "actual", source.limit(1).agg(1 - rows)) for source in raw.values()),
        ("lines", "expected", orders.agg(rows)),
        ("lines", "actual", silver["orders"].agg(rows)),
        ("lines", "actual", orphan_lines(orders, products).agg(rows)),
        ("lines", "actual", unreported_lines(orders, products, silver["products"]).agg(rows)),
        ("customer_keys", "expected", silver["customers"].agg(rows)),
        ("customer_keys", "actual", silver["customers"].agg(F.count_distinct("customer_id"))),
        ("product_keys", "expected", silver["products"].agg(rows)),
        ("product_keys", "actual", silver["products"].agg(F.count_distinct("product_id"))),
        ("profit", "expected", silver["orders"].agg(profit)),
        ("profit", "actual", store.read(GOLD, "agg_sales").agg(total)),
    ]
    named = [
        table.toDF("figure").select(F.lit(check).alias("check_name"), F.lit(side).alias("side"), F.col("figure").cast("double"))
        for check, side, table in figures
    ]
    sums = {side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("figure"))), F.lit(0.0)) for side in ("expected", "actual")}
    checks = reduce(DataFrame.unionByName, named).groupBy("check_name").agg(*(total.alias(side) for side, total in sums.items()))
    return checks.withColumn("passed", F.round("expected", 2) == F.round("actual", 2))


def guarded_refresh(sources: SalesSources, publication: Publication) -> DataFrame:
    """Refresh all tables in a new version and publish it if its checks pass; returns the log of all checks so far.

    The log, table ``refresh_checks``, has one row per ``run`` (numbered from 1) and ``check_name``, with ``published``.
    """
    store, log = publication.new_version(), publication.log()
    store_bronze(sources, store)
    build_from_bronze(store)
    checks = refresh_checks(store).collect()  # five rows
    passed = all(check.passed for check in checks)
    run = 1
    if log.exists(QUALITY, CHECK_TABLE):
        run += log.read(QUALITY, CHECK_TABLE).agg(F.max("run")).first()[0]
    rows = [(run, *check, passed) for check in checks]
    schema = "run int, check_name string, expected double, actual double, passed boolean, published boolean"
    log.write(publication.spark.createDataFrame(rows, schema).coalesce(1), QUALITY, CHECK_TABLE, mode="append")
    if passed:
        publication.publish(store)
    return log.read(QUALITY, CHECK_TABLE)
