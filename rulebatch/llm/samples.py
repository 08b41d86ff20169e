"""A bounded sample of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, usable: Column, most_rows: int
) -> DataFrame:
    """Rows of ``docs`` with ``label`` (0 or 1), at most ``most_rows`` of them.

    The rows are chosen by a hash of the id, so the choice is the same in every
    run and free of the order of the table. Only their ids are gathered, never
    more than ``most_rows``; that is why they may be broadcast.
    """
    chosen = (
        labels.where(usable & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(most_rows)
    )
    return docs.drop("label").join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).drop("_id")


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; splits rows for held-out tests."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
