"""Keyed lookups, upserts and existence checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every target row whose key appears in ``rows`` and add the new rows.

    Rerunning with the same rows gives the same table: old rows for those keys
    are gone, the new ones are identical.
    """
    keys = list(keys)
    kept = target.join(rows.select(*keys).dropDuplicates(), keys, "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def with_match_flag(
    df: DataFrame, key: str, reference: DataFrame, reference_key: str, flag: str
) -> DataFrame:
    """Add boolean ``flag``: the row's ``key`` occurs in ``reference``.

    Only the reference's distinct keys take part, so a repeated reference key
    never multiplies rows. A NULL key never matches.
    """
    matches = (
        reference.select(F.col(reference_key).alias(key))
        .where(F.col(key).isNotNull())
        .dropDuplicates()
        .withColumn(flag, F.lit(True))
    )
    return df.join(matches, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def missing_keys(
    facts: DataFrame, key: str, reference: DataFrame, reference_key: str
) -> DataFrame:
    """Distinct non-NULL ``key`` values of ``facts`` absent from ``reference``.

    Dangling references are few, so this set is small; joining the large fact
    table to it lets the adaptive planner broadcast it instead of shuffling
    the facts on a possibly skewed key.
    """
    used = facts.select(key).where(F.col(key).isNotNull()).dropDuplicates()
    known = reference.select(F.col(reference_key).alias(key))
    return used.join(known, key, "left_anti")


def flag_missing(
    facts: DataFrame, key: str, reference: DataFrame, reference_key: str, flag: str
) -> DataFrame:
    """Add ``flag``: the row's non-NULL ``key`` matches no reference row."""
    bad = missing_keys(facts, key, reference, reference_key).withColumn(flag, F.lit(True))
    return facts.join(bad, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct column names into one row.

    The frames are stacked (each fills only its own columns) and folded with
    ``max``, which avoids joining on a constant.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    columns = [c for frame in frames for c in frame.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
