"""Parquet table reader that enforces the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rulebatch.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns do not have the declared types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and check it against its declared schema.

    The stored footer is compared with the declaration before anything runs:
    a missing column or a different type raises :class:`SchemaMismatch`.
    Extra stored columns are dropped, so the scan reads only declared columns
    (and Catalyst prunes further to what a plan uses).
    """
    declared = schema or INPUT_SCHEMAS[name]
    path = table_path(root, name)
    df = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


class Tables:
    """Lazy access to the input tables stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return self[name]
