"""Exact joining of near-duplicate texts by the Jaccard distance of word shingles.

The distance is a metric, so a text near a pivot tells a lot about its others: two
texts whose distances to one pivot differ by more than the limit can't be linked,
and texts linked to the same pivot are in one group without being compared.

Unrelated texts all lie at distance 1 from each other, so pivots drawn at random
would have every text in every region. Regions are therefore made where texts can
be near at all. Shingles are put in one fixed order, the most frequent last. Linked
texts share one of their first shingles (the first 15 % and one more, at a
similarity of 0.85), so texts that share one form a region, and a text belongs to the
regions of all its first shingles. The steps:

1. Texts with equal shingle sets become one.
2. In each region the text with the fewest shingles before the shared one, the most
   central one, is the pivot. Texts in enough regions of a pivot are compared with it.
3. Regions that still hold several groups are joined again, but only texts outside the
   pivot's group with those of other groups, within the window that the triangle
   inequality leaves. Pairs whose common shingle comes too late in either text are left
   out at once, so a large group of near copies does not make all its pairs.
4. Links are joined to connected components.

Linked texts share not one but many of their first shingles: with 480 shingles each and
a similarity of 0.8, at least 43 of the first 97. Pivots are compared with texts that
share an eighth of these.

The pairs of step 3 are told apart by parity bits, about one for each shingle of a text:
whether an odd number of its shingles fall on that bit. Two texts have at least as many
different shingles as different bits. So pairs that merely have a passage in common are
left out by one look at a fiftieth of their texts' size, however many shingles they share.

Each linked pair is compared, unless it is in one group already. So components are
exact. How frequent a shingle is, which a sketch of fixed size tells, only decides how
large regions are.

Defined results: texts without words have no shingle and are linked with nothing; a
text with fewer words than a shingle is one shingle; rows with equal ids count as one
id; null ids are in groups like others and never name one with an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.llm.components import connected_components
from rulebatch.llm.storage import short_batches, stored, temporary_tables
from rulebatch.llm.words import between_blanks, mix, slices, split_words

WORDS = 5
PERCENT = 80
_SKETCH_BITS = 20
_CHUNKS = 16
_BRANCHES = 256
_FILTER_BITS = 24


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in rising order, and where each text's begin."""
    words = split_words(texts, between_blanks())
    counts = words.counts()
    values, inside = words.grams(size)
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.flatnonzero(inside)
    parts, owners = [values[at]], [owner[at]]
    for length in range(1, size):
        rows = np.flatnonzero(counts == length)
        if len(rows):
            parts.append(words.grams(length)[0][words.limits[rows]])
            owners.append(rows)
    values, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))


def _keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal numbers."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur, as powers of two, by the first bits of their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SKETCH_BITS, dtype=np.int64)
        for batch in slices(batches, 0):
            values, _ = shingle_sets(batch.column(0), size)
            total += np.bincount((values >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64), minlength=len(total))
        if total.any():
            parts = [x.tobytes() for x in np.minimum(total, 65535).astype(np.uint16).reshape(_CHUNKS, -1)]
            branch = TaskContext.get().partitionId() % _BRANCHES
            yield pa.RecordBatch.from_pydict(
                {"chunk": pa.array(range(_CHUNKS), pa.int32()), "branch": pa.array([branch] * _CHUNKS, pa.int32()), "n": parts}
            )

    def add(table: pa.Table) -> pa.Table:
        width = (1 << _SKETCH_BITS) // _CHUNKS
        total = np.zeros(width, dtype=np.int64)
        for part in table.column("n"):
            raw = part.as_buffer()
            total += np.frombuffer(raw, np.uint16 if len(raw) == 2 * width else np.int64)
        return pa.table({"chunk": table.column("chunk")[:1], "branch": table.column("branch")[:1], "n": [total.tobytes()]})

    schema = "chunk int, branch int, n binary"
    parts = texts.mapInArrow(count, schema).groupBy("chunk", "branch").applyInArrow(add, schema)
    rows = parts.groupBy("chunk").applyInArrow(add, schema).collect()
    total = np.zeros((_CHUNKS, (1 << _SKETCH_BITS) // _CHUNKS), dtype=np.int64)
    for row in rows:
        total[row.chunk] = np.frombuffer(row.n, np.int64)
    return np.log2(total.ravel() + 1).astype(np.uint8)


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the first bits of every key, to keep other texts from a join."""
    bit = F.shiftrightunsigned("key", 64 - _FILTER_BITS)
    word = keys.groupBy(F.shiftright(bit, 5).alias("word")).agg(
        F.bit_or(F.lit(1).cast("long") * F.pow(F.lit(2), bit % 32).cast("long")).alias("bits")
    )
    words = np.zeros(1 << (_FILTER_BITS - 5), dtype=np.uint32)
    rows = word.toArrow()
    words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return words


def parity_bits(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each set, which remainders of its shingles' hashes occur an odd number of times.

    A set has as many bits as shingles, rounded up to a power of two and 64 at least.
    """
    n = np.diff(first)
    bits = 1 << np.maximum(np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64), 6)
    limits = np.concatenate([[0], np.cumsum(bits)])
    place = (values & np.repeat(bits - 1, n).astype(np.uint64)).astype(np.int64) + np.repeat(limits[:-1], n)
    odd = np.bincount(place, minlength=limits[-1]) & 1
    buffers = [None, pa.py_buffer((limits // 8).astype(np.int32)), pa.py_buffer(np.packbits(odd.astype(bool), bitorder="little"))]
    return pa.Array.from_buffers(pa.binary(), len(n), buffers)


def least_difference(a: pa.Scalar, b: pa.Scalar) -> int:
    """How many shingles two sets with these parity bits have at least that the other has not."""
    a, b = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)), key=len)
    folded = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
    return int(np.bitwise_count(a ^ folded).sum())


def _keyed(rows: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``key``, ``n`` and ``parity`` of each text's shingle set."""

    def key_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            values, first = shingle_sets(batch.column(1), size)
            columns = [batch.column(0), pa.array(_keys(values, first)), pa.array(np.diff(first)), parity_bits(values, first)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n", "parity"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(key_texts, f"doc_id {id_type}, key long, n long, parity binary")


def _alike(pairs: DataFrame, keyed: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose parity bits leave room for a link."""
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    texts = stored(keyed.join(wanted, "key").groupBy("key", "n").agg(F.min("parity").alias("parity")))
    left, right = (texts.toDF(k, f"n_{k}", f"parity_{k}") for k in "ab")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("total").to_numpy()
            most = total - 2 * -(-total * percent // (100 + percent))
            least = [least_difference(a, b) for a, b in zip(batch.column("parity_a"), batch.column("parity_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(np.array(least, dtype=np.int64) <= most))

    joined = pairs.join(left, "a").join(right, "b")
    return joined.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), "parity_a", "parity_b").mapInArrow(check, "a long, b long")


def _packed_texts(texts: DataFrame, size: int, only: np.ndarray) -> DataFrame:
    """``key`` and compressed text of the rows whose key ``only`` may have.

    A third less than Spark's own compression moves in the shuffles that follow.
    """

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in slices(batches, 0):
            keys = _keys(*shingle_sets(batch.column(0), size))
            bit = keys.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)
            known = (only[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & np.uint32(1)
            found = pc.fill_null(batch.column(0).filter(pa.array(known.astype(bool))), "")
            packed = pa.array([pack(text.as_buffer()) for text in found], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(keys[known.astype(bool)]), packed], ["key", "packed"])

    return texts.mapInArrow(pack_texts, "key long, packed binary")


def _unpacked(batches: Iterator[pa.RecordBatch], limit: int = 1 << 23) -> Iterator[tuple[pa.RecordBatch, pa.Array, pa.Array]]:
    """Parts of the batches with both texts of each pair, near ``limit`` bytes of text at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        first, held, left, right = 0, 0, [], []
        for i, (a, b) in enumerate(zip(batch.column("packed_a"), batch.column("packed_b")), 1):
            left.append(unpack(a.as_buffer()))
            right.append(unpack(b.as_buffer()))
            held += len(left[-1]) + len(right[-1])
            if held >= limit or i == batch.num_rows:
                yield batch.slice(first, i - first), pa.array(left, pa.string()), pa.array(right, pa.string())
                first, held, left, right = i, 0, [], []


def _compare(pairs: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """Shared shingles ``both`` and all shingles ``any`` of each pair ``a``, ``b``."""
    sides = [pairs.select(F.col(side).alias("key"), F.lit(side == "a").alias("a"), F.lit(side == "b").alias("b")) for side in "ab"]
    wanted = sides[0].unionByName(sides[1]).groupBy("key").agg(F.bool_or("a").alias("a"), F.bool_or("b").alias("b"))
    packed = _packed_texts(rows.select("text"), size, _key_filter(wanted))
    texts = stored(packed.join(wanted, "key").groupBy("key", "a", "b").agg(F.min("packed").alias("packed")))
    left, right = (texts.where(k).select(F.col("key").alias(k), F.col("packed").alias(f"packed_{k}")) for k in "ab")

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_a, text_b in _unpacked(batches):
            (a, first_a), (b, first_b) = shingle_sets(text_a, size), shingle_sets(text_b, size)
            both = [
                len(np.intersect1d(a[p:q], b[r:s], assume_unique=True))
                for p, q, r, s in zip(first_a[:-1], first_a[1:], first_b[:-1], first_b[1:])
            ]
            both = np.array(both, dtype=np.int64)
            union = np.diff(first_a) + np.diff(first_b) - both
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(both), pa.array(union)], ["a", "b", "both", "any"])

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "packed_a", "packed_b")
    return stored(joined.mapInArrow(overlap, "a long, b long, both long, any long"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id linked) for each row."""
    short_batches(docs.sparkSession)
    with temporary_tables(docs.sparkSession):
        return stored(_groups(docs, id_col, text_col, words, percent), outlives=True)


def _groups(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    frequent = _frequencies(rows.select("text"), words)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            values, first = shingle_sets(batch.column(0), words)
            n, keys = np.diff(first), _keys(values, first)
            owner = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((values, frequent[(values >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)], owner))
            place = np.arange(len(values)) - first[owner]
            once = np.zeros(len(n), dtype=bool)
            once[np.unique(keys, return_index=True)[1]] = True
            kept = (place < n[owner] - -(-n[owner] * percent // 100) + 1) & once[owner]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(values[order][kept].view(np.int64)),
                    pa.array(keys[owner][kept]),
                    pa.array(n[owner][kept].astype(np.int32)),
                    pa.array(place[kept].astype(np.int32)),
                ],
                ["shingle", "key", "n", "place"],
            )

    firsts = rows.select("text").mapInArrow(first_shingles, "shingle long, key long, n int, place int")
    region = Window.partitionBy("shingle")
    other = F.max("key").over(region) != F.min("key").over(region)
    centre = F.min(F.struct("place", "n", "key")).over(region)
    members = firsts.withColumn("centre", centre).withColumn("other", other).where("other")
    regions = stored(
        members.select("shingle", "key", "n", "place", "centre.key", "centre.n", "centre.place")
        .toDF("shingle", "key", "n", "place", "pivot", "pivot_n", "pivot_place")
        .distinct()
    )

    def feasible(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
        """Whether two texts can share enough if this common shingle is their first one."""
        most = F.least(n - place, other_n - other_place)
        return most * 100 >= percent * (n + other_n - most)

    def least_common(n: Column, other_n: Column) -> Column:
        """First shingles that linked texts share at least: what the rest of the longer one can't hold."""
        shared = F.ceil(percent * (n + other_n) / (100.0 + percent) - 1e-6)
        return shared - F.ceil(percent * F.greatest(n, other_n) / 100.0 - 1e-6) + 1

    # Other texts may be the pivot in most regions of a pair, so an eighth of them is enough here.
    near = feasible(F.col("n"), F.col("place"), F.col("pivot_n"), F.col("pivot_place"))
    stars = regions.where("key != pivot").groupBy("key", "pivot").agg(
        F.count("*").alias("common"), F.bool_or(near).alias("near"), least_common(F.first("n"), F.first("pivot_n")).alias("least")
    ).where("near and common * 8 >= least")
    measured = _compare(stored(stars.select(F.col("key").alias("a"), F.col("pivot").alias("b"))), rows, words)
    linked = F.col("both") * 100 >= F.col("any") * percent
    links = measured.where(linked).select("a", "b")
    groups = connected_components(links)

    distance = measured.select(
        F.col("a").alias("key"), F.col("b").alias("pivot"), (1 - F.col("both") / F.col("any")).alias("distance")
    )
    placed = (
        regions.join(groups.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
        .join(distance, ["key", "pivot"], "left")
        .withColumn("distance", F.when(F.col("key") == F.col("pivot"), 0.0).otherwise(F.col("distance")))
    )
    # Texts outside the pivot's group meet all others; those inside need not meet each other.
    several = placed.groupBy("shingle").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.when(F.col("key") == F.col("pivot"), F.col("root"))).alias("main")
    )
    open_regions = stored(placed.join(several.where("low != high").select("shingle", "main"), "shingle"))
    a, b = open_regions.where("root != main").alias("a"), open_regions.alias("b")
    window = F.coalesce(F.abs(F.col("a.distance") - F.col("b.distance")), F.lit(0.0)) <= 1 - percent / 100 + 1e-9
    met = a.join(
        b,
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.root") != F.col("b.root"))
        & ((F.col("a.key") > F.col("b.key")) | (F.col("b.root") == F.col("b.main")))
        & feasible(F.col("a.n"), F.col("a.place"), F.col("b.n"), F.col("b.place"))
        & window,
    ).select(F.greatest("a.key", "b.key").alias("a"), F.least("a.key", "b.key").alias("b"))
    known = measured.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    candidates = stored(met.distinct().join(known, ["a", "b"], "left_anti"))
    narrow = stored(_keyed(rows, words))
    more = _compare(stored(_alike(candidates, narrow, percent)), rows, words).where(linked).select("a", "b")
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    rooted = narrow.select("doc_id", "key", "n").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = rooted.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("name"))
    named = rooted.join(names, "root", "left")
    return named.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("name")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicate_groups(docs, words=4, percent=85)
