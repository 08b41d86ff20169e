"""Tables published as committed snapshots.

Each publication writes its tables into new folders below ``<root>/<table>``,
whose names no other run uses, and then appends one commit record naming the version and the tables. A
reader takes, for each table, the newest committed version. A run that fails
before its commit record leaves only unreferenced folders behind, so several
tables land together or not at all, and no job ever overwrites a folder it
is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = "version long, tabla string, carpeta string"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest_version(self, table: str | None = None) -> int | None:
        log = self._log()
        if log is None:
            return None
        if table is not None:
            log = log.where(F.col("tabla") == table)
        return log.agg(F.max("version")).first()[0]

    def current(self, table: str, until: int | None = None) -> DataFrame | None:
        """The newest committed snapshot of ``table`` (as of version ``until``), or None."""
        log = self._log()
        if log is None:
            return None
        if until is not None:
            log = log.where(F.col("version") <= until)
        newest = log.where(F.col("tabla") == table).orderBy(F.desc("version")).first()
        if newest is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{table}/{newest.carpeta or f'v={newest.version}'}")

    def commit(self, tables: dict[str, DataFrame]) -> int:
        """Write every table as a new version, then record them in one commit."""
        previous = self.latest_version()
        version = 0 if previous is None else previous + 1
        folder = f"v={version}-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{folder}")
        record = self.spark.createDataFrame([(version, name, folder) for name in tables], _LOG_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self._log_path)
        return version
