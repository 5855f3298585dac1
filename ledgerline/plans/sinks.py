"""Stored tables with audit columns.

A :class:`TableStore` keeps each table at ``<root>/<schema>/<table>`` and
registers it in the session catalog as ``<catalog>.<schema>.<table>``. Every
write stamps ``inserted_at`` and ``updated_at`` with one time for the whole
write. Overwrites rely on Spark's job commit: files of a write that stopped
partway are never committed, and the next overwrite replaces whatever the
location holds. Appends first re-register a location left by an earlier
session, so data written before is kept.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("inserted_at", "updated_at")
WRITE_MODES = ("overwrite", "append")
FORMATS = ("parquet", "orc", "delta", "json", "csv")


def quoted_name(*parts: str) -> str:
    """A name in SQL from its parts, outermost first."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


class TableWriteError(RuntimeError):
    """A write that did not finish; names the table and how it was written."""

    def __init__(self, name: str, mode: str, cause: Exception) -> None:
        super().__init__(f"{mode} of {name} did not finish: {cause}")


@dataclass(frozen=True)
class TableName:
    """A table's place in the catalog. Blank parts are refused, and every part is quoted in SQL."""

    catalog: str
    schema: str
    table: str

    def __post_init__(self) -> None:
        blank = [part for part, text in vars(self).items() if not (isinstance(text, str) and text.strip())]
        if blank:
            raise ValueError(f"A table name needs text for: {', '.join(blank)}")

    def __str__(self) -> str:
        return quoted_name(self.catalog, self.schema, self.table)


def quoted_text(text: str) -> str:
    """``text`` as a string in SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_mode(mode: str) -> str:
    """``overwrite`` or ``append`` from any spelling of it; anything else is an error."""
    known = str(mode).lower()
    if known not in WRITE_MODES:
        raise ValueError(f"{mode!r} is not a way to write a table; use one of {', '.join(WRITE_MODES)}")
    return known


def with_audit_columns(df: DataFrame, audit_time: dt.datetime | None = None) -> DataFrame:
    """Set ``inserted_at`` and ``updated_at`` to one time, replacing earlier values."""
    stamp: Column = F.current_timestamp() if audit_time is None else F.lit(audit_time).cast("timestamp")
    body = df.drop(*AUDIT_COLUMNS)
    return body.withColumns({"inserted_at": stamp, "updated_at": stamp})


class TableStore:
    """Tables of one lakehouse under a storage root shared by the cluster."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog_name: str = "spark_catalog",
        file_format: str = "parquet",
    ) -> None:
        if not root:
            raise ValueError("A table store needs a root folder")
        if file_format not in FORMATS:
            raise ValueError(f"Unsupported table format {file_format!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_name = catalog_name
        self.file_format = file_format

    def location(self, schema_name: str, table_name: str) -> str:
        return f"{self.root}/{schema_name}/{table_name}"

    def model_path(self, name: str) -> str:
        """Where a fitted model of this lakehouse is saved."""
        return f"{self.root}/models/{name}"

    def full_name(self, schema_name: str, table_name: str) -> str:
        return str(TableName(self.catalog_name, schema_name, table_name))

    def _location_has_data(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return False
        return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))

    def _ensure_schema(self, schema_name: str) -> None:
        # The namespace folder sits under this store's root, not under a
        # warehouse folder relative to the working directory.
        place = quoted_text(f"{self.root}/_namespaces/{schema_name}.db")
        name = quoted_name(self.catalog_name, schema_name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {place}")

    def _registered_location(self, name: str) -> tuple[str | None, str | None]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        info = {r[0].strip(): (r[1] or "").strip() for r in rows if r[0]}
        return info.get("Location"), info.get("Type")

    def _bind(self, schema_name: str, table_name: str) -> None:
        """Make the catalog entry of a table point at this store's location.

        An entry left by another store of the same session is unregistered when
        it is external (its files stay where they are); a managed table of the
        same name is left alone and the write fails instead.
        """
        name = self.full_name(schema_name, table_name)
        if not self.spark.catalog.tableExists(name):
            return
        where, kind = self._registered_location(name)
        mine = self.location(schema_name, table_name)
        if where and where.replace("file:", "").rstrip("/") != mine.replace("file:", "").rstrip("/"):
            if kind == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {name}")

    def _register_existing(self, schema_name: str, table_name: str) -> None:
        name = self.full_name(schema_name, table_name)
        path = self.location(schema_name, table_name)
        self._bind(schema_name, table_name)
        if not self.spark.catalog.tableExists(name) and self._location_has_data(path):
            self._ensure_schema(schema_name)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} USING {self.file_format} LOCATION {quoted_text(path)}"
            )

    def write(
        self,
        df: DataFrame,
        schema_name: str,
        table_name: str,
        mode: str = "overwrite",
        audit_time: dt.datetime | None = None,
        buckets: tuple[int, str] | None = None,
    ) -> str:
        """Write ``df`` with audit columns; returns the table's full name.

        ``buckets``, a number and a column, divides a new table into that many parts by the column's hash. The catalog
        keeps that layout, so it helps as long as the table is registered there.
        """
        mode = write_mode(mode)
        name = self.full_name(schema_name, table_name)
        path = self.location(schema_name, table_name)
        try:
            self._ensure_schema(schema_name)
            stamped = with_audit_columns(df, audit_time)
            self._bind(schema_name, table_name)
            if mode == "append":
                self._register_existing(schema_name, table_name)
                if self.spark.catalog.tableExists(name):
                    stamped.write.format(self.file_format).mode("append").saveAsTable(name)
                    return name
            writer = stamped.write.format(self.file_format).mode(mode).option("path", path)
            (writer.bucketBy(*buckets) if buckets else writer).saveAsTable(name)
        except Exception as exc:
            raise TableWriteError(name, mode, exc) from exc
        return name

    def exists(self, schema_name: str, table_name: str) -> bool:
        """True when the table is registered or its location holds data."""
        self._register_existing(schema_name, table_name)
        return self.spark.catalog.tableExists(self.full_name(schema_name, table_name))

    def read(self, schema_name: str, table_name: str, with_audit: bool = False) -> DataFrame:
        """A stored table, by default without its audit columns."""
        self._register_existing(schema_name, table_name)
        df = self.spark.table(self.full_name(schema_name, table_name))
        return df if with_audit else df.drop(*AUDIT_COLUMNS)
