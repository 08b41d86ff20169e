"""Dense 1..N positions in a total order, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulebatch.session import checkpoint_dir

_PARTITION_BITS = 33


def dense_positions(
    df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Number the rows 1..N following ``order`` (which must be a total order).

    The rows are range-partitioned on the full sort key, so even a heavily
    repeated leading value is spread over several tasks, sorted within each
    partition and checkpointed to the shared checkpoint folder. From the
    checkpointed copy each row's place inside its partition is read off the
    partition-local id, and the offsets of earlier partitions come from a
    table with one row per partition (a proven small size, so it is
    broadcast). Both readings use the same stored rows, so the numbering is
    dense and stable even if tasks are retried.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    )
    local_id = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_id", local_id).withColumn(
        "_part", F.shiftright(F.col("_id"), _PARTITION_BITS)
    )
    tagged = tagged.withColumn(
        "_local", F.col("_id") - F.shiftleft(F.col("_part"), _PARTITION_BITS)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_id", "_part", "_local", "_offset")
    )
