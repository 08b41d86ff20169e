"""Keyed result log written by micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulebatch.sinks.snapshots import SnapshotStore

EPOCH = "epoch"


class EpochLog:
    """Rows written per micro-batch under ``<path>/epoch=<id>``.

    Writing a batch overwrites its own folder, so a batch replayed after a
    failure replaces its earlier partial output instead of adding to it. The
    current table holds, for each key, the row of the latest batch.

    ``compact`` settles all batches but the latest, which a restart may replay, in
    one snapshot beside the log. Later reads start from it and skip the batches it
    covers, whose folders may then be removed by whoever keeps the storage. A batch
    whose number is a multiple of ``compact_every`` settles those before it.
    """

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str], compact_every: int = 50):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every

    def initialise(self, spark: SparkSession) -> None:
        empty = spark.createDataFrame([], self.schema)
        empty.write.mode("overwrite").parquet(f"{self.path}/{EPOCH}=-1")

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.path}/{EPOCH}={epoch_id}"
        )
        if epoch_id and epoch_id % self.compact_every == 0:
            self.compact(batch.sparkSession)

    def current(self, spark: SparkSession) -> DataFrame:
        return self._latest(self._rows(spark)).drop(EPOCH)

    def compact(self, spark: SparkSession) -> None:
        rows = self._rows(spark)
        newest = rows.agg(F.max(EPOCH)).first()[0]
        if newest is not None:
            self._settled(spark).commit({"rows": self._latest(rows.where(F.col(EPOCH) < newest))})

    def _settled(self, spark: SparkSession) -> SnapshotStore:
        return SnapshotStore(spark, f"{self.path}_settled")

    def _rows(self, spark: SparkSession) -> DataFrame:
        """The settled rows and those of all later batches."""
        schema = T.StructType(self.schema.fields + [T.StructField(EPOCH, T.LongType())])
        logged = spark.read.schema(schema).parquet(self.path)
        settled = self._settled(spark).current("rows")
        until = None if settled is None else settled.agg(F.max(EPOCH)).first()[0]
        if until is None:
            return logged
        return logged.where(F.col(EPOCH) > until).unionByName(settled)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
