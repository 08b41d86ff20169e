"""Packing documents into training sequences of a fixed number of tokens.

Bounded-space online packing: each partition keeps a fixed number of open
windows. A document's full windows leave at once; its rest goes into the open
window that it fills best. When none has room, the fullest leaves and a new one
opens. What is still open at the end of a partition is merged: those pieces are
laid end to end over all partitions and cut at every full window, which pads one
sequence of the whole table at most.

No text is shuffled; memory is that of the open windows. The packed pieces are
stored once, so a lost task repeats only its own partition.

Defined results: a null or empty text gives the end mark alone; repeated rows
are packed as often as they occur; an empty table gives no piece.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulebatch.llm.storage import stored
from rulebatch.llm.tokens import Tokenizer
from rulebatch.llm.words import slices

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 128
_PARTITION_BITS = 33
#: Sequences made of leftovers are numbered from here, above those of any partition.
_MERGED = 1 << 62


class _Packer:
    """The open windows of one partition."""

    def __init__(self, size: int, most_open: int, first_id: int):
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.free: list[tuple[int, int]] = []  # room left and key of each open window
        self.pieces: dict[int, list[tuple]] = {}
        self.opened = 0

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self.next_id, offset
            offset += piece[2]
        self.next_id += 1

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // 4
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            yield from self.close([(doc, start, self.size, ids[start * 4 : (start + self.size) * 4], total)])
        length = total - whole
        if not length:
            return
        place = bisect_left(self.free, (length, -1))
        if place < len(self.free):
            room, key = self.free.pop(place)
        else:
            if len(self.free) >= self.most_open:
                yield from self.close(self.pieces.pop(self.free.pop(0)[1]))
            room, key = self.size, self.opened
            self.pieces[key] = []
            self.opened += 1
        self.pieces[key].append((doc, whole, length, ids[whole * 4 :], total))
        if room > length:
            insort(self.free, (room - length, key))
        else:
            yield from self.close(self.pieces.pop(key))

    def leftovers(self) -> Iterator[tuple]:
        place = 0
        for _, key in self.free:
            for piece in self.pieces[key]:
                yield *piece, None, place
                place += piece[2]


def pack(
    docs: DataFrame,
    tokenizer_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SEQUENCE_TOKENS,
    open_windows: int = OPEN_WINDOWS,
    end_id: int = 0,
) -> DataFrame:
    """One row per piece of a document: where it comes from, its ids, where it lies.

    Columns: the document's id, ``start`` and ``length`` in its tokens, ``ids``
    (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[id_col].dataType)]
        + [T.StructField(n, T.LongType()) for n in ("start", "length")]
        + [T.StructField("ids", T.BinaryType())]
        + [T.StructField(n, T.LongType()) for n in ("doc_tokens", "sequence_id", "offset")]
        + [T.StructField("part", T.IntegerType())]
    )
    end = end_id.to_bytes(4, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        tokenizer = Tokenizer(tokenizer_dir)
        packer = _Packer(size, open_windows, part << _PARTITION_BITS)
        types = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*pieces), types)]
            return pa.RecordBatch.from_arrays([*columns, pa.repeat(pa.scalar(part, pa.int32()), len(pieces))], schema.names)

        for batch in slices(batches, 1):
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            done: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                done += packer.add(doc, tokenizer.ids(text) + end)
            if done:
                yield rows(done)
        if left := list(packer.leftovers()):
            yield rows(left)

    packed = stored(docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(pack_partition, schema))
    closed = packed.where(F.col("sequence_id").isNotNull()).drop("part")
    return closed.unionByName(_merge(packed.where(F.col("sequence_id").isNull()), size))


def _merge(left: DataFrame, size: int) -> DataFrame:
    """Lay leftover pieces end to end and cut them at every full sequence.

    The running total goes over one row per partition; within a partition the
    pieces know their place already.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        left.groupBy("part")
        .agg(F.sum("length").alias("tokens"))
        .select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    )
    first = F.col("before") + F.col("offset")
    placed = left.join(before, "part").withColumn("first", first).withColumn("end", first + F.col("length"))
    number = F.explode(
        F.sequence(F.expr(f"first div {size}"), F.expr(f"(end - 1) div {size}"))
    )
    cut = placed.withColumn("number", number)
    cut = cut.withColumn("from", F.greatest("first", F.col("number") * size))
    cut = cut.withColumn("length", F.least("end", (F.col("number") + 1) * size) - F.col("from"))
    skipped = F.col("from") - F.col("first")
    return cut.select(
        "doc_id",
        (F.col("start") + skipped).alias("start"),
        "length",
        F.substring("ids", (skipped * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        "doc_tokens",
        (F.col("number") + F.lit(_MERGED)).alias("sequence_id"),
        (F.col("from") - F.col("number") * size).alias("offset"),
    )


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack(docs, os.environ["TOKENIZER_DIR"]).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
