"""Names kept as empty files, each created in one step.

Creating an empty file is atomic on every file system Hadoop supports, so work
that is announced by a marker is either seen whole or not at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Markers:
    """The markers in one shared folder."""

    spark: SparkSession
    folder: str

    def _resolve(self, *name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.folder.rstrip("/"), *name]))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """All names, sorted; none if the folder doesn't exist yet."""
        path, files = self._resolve()
        if not files.exists(path):
            return []
        names = (status.getPath().getName() for status in files.listStatus(path))
        return sorted(name for name in names if not name.startswith("."))

    def add(self, name: str) -> None:
        """Create a marker; one of that name must not exist."""
        path, files = self._resolve(name)
        files.create(path, False).close()
