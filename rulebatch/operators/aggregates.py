"""Grouped aggregates used across the jobs.

Aggregations are pre-combined on the map side before the shuffle, so a key
holding a large share of the rows (one very busy doctor, one large borrower)
arrives at its reducer as one partial row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_group_count(counts: DataFrame, count_col: str, name: str) -> DataFrame:
    """One row: the largest count, 0 when there are no groups."""
    return counts.agg(F.coalesce(F.max(count_col), F.lit(0)).cast("long").alias(name))


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """The whole row with the highest ``order_col`` for each key.

    Written as ``max`` over a struct led by the ordering column: this is an
    ordinary aggregate with map-side combining, so a key with many rows is
    reduced before the shuffle instead of sorted in one task. Identical copies
    of the top row collapse into one.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_top"))
        .select(*keys, *[F.col(f"_top.{c}").alias(c) for c in [order_col, *others]])
        .select(*df.columns)
    )
