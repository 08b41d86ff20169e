"""Sharding rows by size, with groups that must stay together.

Groups lie in a fixed order (that of their 64-bit key) and are cut into
contiguous shards. The smallest capacity that is enough for the wanted number of
shards is found by binary search; each try fills shards greedily. The cuts are
those of the smallest capacity.

The search runs on totals of key ranges instead of single groups, so the driver
sees a bounded table at any size of the data: 4,096 ranges at first, then only
ranges in which a cut may fall are split, 64 ways at a time, until each of them
holds a single group. The result is the exact optimum over all groups.

A group above its fair share would leave other shards uneven, so such groups
(fewer than the number of shards) get a shard of their own first.

Defined results: rows with a null key column form one group; a null size counts
as zero; an empty table gives no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.llm.storage import stored

SHARDS = 24
#: Rows numbered together when places within a shard are dealt out.
SLOT_ROWS = 50_000
_FIRST_BITS, _MORE_BITS = 12, 6
_LOWEST = -(1 << 63)


class _Range:
    """Total of the groups whose keys start with ``prefix`` (its first ``bits`` bits)."""

    def __init__(self, bits: int, prefix: int, total: int, groups: int):
        self.bits, self.prefix, self.total, self.groups = bits, prefix, total, groups
        self.first = prefix << (64 - bits)


def _fill(ranges: Sequence[_Range], capacity: int, shards: int) -> list[int] | None:
    """The first range of each shard but the first, or None if more shards are needed."""
    cuts, used = [], 0
    for i, r in enumerate(ranges):
        if r.total > capacity:
            return None
        if used + r.total > capacity:
            cuts.append(i)
            used = 0
            if len(cuts) >= shards:
                return None
        used += r.total
    return cuts


def _smallest(ranges: Sequence[_Range], shards: int, least: int) -> int:
    """The smallest capacity at which the ranges, kept whole, fill ``shards`` shards."""
    low, high = least, sum(r.total for r in ranges)
    while low < high:
        middle = (low + high) // 2
        if _fill(ranges, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return high


def _open_ranges(ranges: Sequence[_Range], shards: int, least: int, most: int) -> list[_Range]:
    """Ranges of several groups in which a cut can fall at a capacity from least to most."""
    ends, total = [], 0
    for r in ranges:
        total += r.total
        ends.append(total)
    found, start, i = set(), 0, 0
    for cut in range(1, shards):
        while i < len(ranges) and ends[i] <= start + least:
            i += 1
        start = ends[i - 1] if i else 0
        j = i
        while j < len(ranges) and (ends[j - 1] if j else 0) <= cut * most:
            if ranges[j].groups > 1:
                found.add(j)
            j += 1
    return [ranges[j] for j in sorted(found)]


def shard_cuts(groups: DataFrame, shards: int, total: int, largest: int) -> list[int]:
    """The first key of each shard but the first, as unsigned numbers, in order.

    ``groups`` has one row per group: ``key`` (long) and ``bytes``.
    """

    def totals(bits: int, within: Column | None = None) -> list[_Range]:
        rows = groups if within is None else groups.where(within)
        prefix = F.shiftrightunsigned("key", 64 - bits).alias("prefix")
        found = rows.groupBy(prefix).agg(F.sum("bytes").alias("total"), F.count(F.lit(1)).alias("groups"))
        return [_Range(bits, r.prefix % (1 << 64), r.total, r.groups) for r in found.collect()]

    ranges = sorted(totals(_FIRST_BITS), key=lambda r: r.first)
    bits = _FIRST_BITS
    least = max(-(-total // shards), largest)
    while True:
        capacity = _smallest(ranges, shards, least)
        split = _open_ranges(ranges, shards, least, capacity)
        if not split:
            return [ranges[i].first for i in _fill(ranges, capacity, shards)]
        finer = min(bits + _MORE_BITS, 64)
        chosen = F.lit(False)
        for depth in {r.bits for r in split}:
            own = [r.prefix for r in split if r.bits == depth]
            chosen = chosen | F.shiftrightunsigned("key", 64 - depth).isin(own)
        gone = {id(r) for r in split}
        ranges = [r for r in ranges if id(r) not in gone] + totals(finer, chosen)
        ranges.sort(key=lambda r: r.first)
        bits = finer


def assign_shards(rows: DataFrame, key: str, size: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) to rows; those with an equal ``key`` (long) stay together."""
    bytes_ = F.coalesce(F.col(size), F.lit(0)).cast("long")
    groups = stored(rows.groupBy(F.coalesce(F.col(key), F.lit(0)).alias("key")).agg(F.sum(bytes_).alias("bytes")))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    alone: list[int] = []
    largest = 0
    for row in groups.orderBy(F.desc("bytes"), "key").limit(shards).collect():
        if row.bytes * (shards - len(alone)) <= total:
            largest = row.bytes
            break
        alone.append(row.key)
        total -= row.bytes
    rest = groups.where(~F.col("key").isin(alone)) if alone else groups
    cuts = shard_cuts(rest, shards - len(alone), total, largest) if total else []
    own = F.coalesce(F.col(key), F.lit(0))
    ordered = own.bitwiseXOR(F.lit(_LOWEST))  # signed order equals the order of the ranges
    shard = F.lit(len(alone))
    for cut in cuts:
        shard = shard + (ordered >= F.lit(cut + _LOWEST)).cast("int")
    for number, big in enumerate(alone):
        shard = F.when(own == big, F.lit(number)).otherwise(shard)
    return rows.withColumn("shard", shard.cast("int"))


def number_slots(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each shard.

    Rows are dealt into buckets of bounded size by a hash of ``order``; a bucket
    is numbered by itself and starts where the earlier ones of its shard end.
    """
    buckets = max(-(-rows.count() // SLOT_ROWS), 1)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select(
        "shard", "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(*order))
    return (
        dealt.withColumn("slot", place)
        .join(before, ["shard", "_bucket"])
        .withColumn("slot", (F.col("slot") - 1 + F.col("_before")).cast("long"))
        .drop("_bucket", "_before")
    )


def shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document; equal texts share a shard, shards have near equal bytes."""
    text = F.col("text")
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    placed = number_slots(assign_shards(stored(docs), "group", "size"), ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
