"""Bounded-memory summaries: frequent keys and their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(
    df: DataFrame, key: str, share: float = 0.01, support: float | None = None
) -> DataFrame:
    """Non-NULL ``key`` values holding at least ``share`` of all rows, with
    their counts.

    A frequent-items summary (Karp-Papadimitriou-Shenker counters, at most
    ``1/support`` per partition, merged) proposes candidates; its ``support``
    is half the target share so every key at or above the share survives. The
    candidate list is therefore bounded by ``1/support`` entries, which makes
    broadcasting it safe; a second pass counts only rows of candidate keys.
    The counts are exact, and a candidate is kept only if it reaches the share
    of the total row count (NULL keys included in the total).
    """
    support = support or share / 2
    total = df.agg(F.count(F.lit(1)).alias("n"))
    candidates = (
        df.select(key)
        .where(F.col(key).isNotNull())
        .stat.freqItems([key], support)
        .select(F.explode(F.col(f"{key}_freqItems")).alias(key))
    )
    counts = (
        df.select(key)
        .join(F.broadcast(candidates), key, "left_semi")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_visitas"))
    )
    return counts.where(F.col("n_visitas") >= F.lit(share) * total.scalar()).select(
        key, F.col("n_visitas").cast("double").alias("n_visitas_aprox")
    )
