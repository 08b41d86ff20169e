"""Benchmark decontamination by winnowing.

A benchmark window is ``window`` consecutive words of an item (a shorter item
is one window). A text is contaminated where it repeats a window word for word.

Winnowing finds these places without looking up every position: of each run of
``window - gram + 1`` word ``gram``-grams only the one with the smallest hash is
kept as a fingerprint. Equal windows keep equal fingerprints, so a text that
shares a window with an item shares a fingerprint at that place. Hits are then
extended: every window around a shared fingerprint is compared in full. Each
shared span of ``window`` or more words is therefore found.

A benchmark of up to ``block_windows`` windows is sent to the tasks, and the texts
are not shuffled. A larger one stays distributed: the texts' fingerprints are joined
with its own, the windows around shared ones are compared by a second join, and the
places found are joined to the texts. Only counts reach the driver then, besides the
windows of items shorter than ``window`` if these are few enough to be sent.

Defined results: a null or empty text has no words and no hits; a null or empty
item has no window; repeated items count by their id; an item without an id
still marks words, but is not listed. Extra columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulebatch.llm.storage import stored
from rulebatch.llm.words import letters_and_digits, slices, split_words

GRAM = 5
WINDOW = 10
#: Most windows of the benchmark that are sent to the tasks (about 50 bytes each).
BLOCK_WINDOWS = 500_000

_INDEX = T.StructType(
    [
        T.StructField("size", T.IntegerType()),
        T.StructField("window", T.LongType()),
        T.StructField("fingerprint", T.LongType()),
        T.StructField("item", T.StringType()),
    ]
)


def fingerprints(values: np.ndarray, inside: np.ndarray, run: int) -> np.ndarray:
    """The smallest hash of each ``run`` neighbouring grams, by first gram."""
    values = np.where(inside, values, np.uint64(0xFFFFFFFFFFFFFFFF))
    if len(values) < run:
        return values[:0]
    smallest = values[: len(values) - run + 1].copy()
    for i in range(1, run):
        np.minimum(smallest, values[i : i + len(smallest)], out=smallest)
    return smallest


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, gram: int, window: int) -> DataFrame:
    """Each distinct window of each item: its length in words, hash and fingerprint."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = split_words(batch.column(1), letters_and_digits())
            owner = np.repeat(np.arange(batch.num_rows), words.counts())
            ids = batch.column(0)
            whole, inside = words.grams(window)
            short, short_inside = words.grams(gram)
            marks = fingerprints(short, short_inside, window - gram + 1)
            at = np.flatnonzero(inside)
            parts = [(np.full(len(at), window), whole[at], marks[at], owner[at])]
            for size in range(1, window):
                rows = np.flatnonzero(words.counts() == size)
                at = words.limits[rows]
                values = words.grams(size)[0][at]
                parts.append((np.full(len(at), size), values, values, rows))
            size, whole, marks, rows = (np.concatenate(x) for x in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(size.astype(np.int32)),
                    pa.array(whole.view(np.int64)),
                    pa.array(marks.view(np.int64)),
                    ids.take(pa.array(rows)),
                ],
                names=_INDEX.names,
            )

    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(index, _INDEX).distinct()


class _Block:
    """One block of benchmark windows, arranged for lookups by hash."""

    def __init__(self, rows: pa.Table, gram: int, window: int):
        self.gram, self.window = gram, window
        size, whole, marks = (rows.column(i).to_numpy() for i in range(3))
        items = rows.column(3).to_numpy(zero_copy_only=False)
        whole, marks = whole.view(np.uint64), marks.view(np.uint64)
        self.marks = np.unique(marks[size == window])
        self.by_size = {}
        for length in np.unique(size):
            own = np.flatnonzero(size == length)
            own = own[np.argsort(whole[own], kind="stable")]
            self.by_size[int(length)] = (whole[own], items[own])


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _hits(words, block: _Block) -> tuple[np.ndarray, list[tuple[int, str]]]:
    """Which words lie in a benchmark window, and the items met, by text."""
    hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    found = []
    for size, (table, items) in block.by_size.items():
        whole, inside = words.grams(size)
        if size == block.window:
            run = size - block.gram + 1
            short, short_inside = words.grams(block.gram)
            marks = fingerprints(short, short_inside, run)[: len(whole)]
            kept = np.ones(len(marks), dtype=bool)
            kept[1:] = marks[1:] != marks[:-1]
            shared = np.flatnonzero(kept)[_among(marks[kept], block.marks)]
            # Extend: all windows with the same fingerprint follow its first one.
            groups = np.cumsum(kept)
            met = np.zeros(len(groups) + 1, dtype=bool)
            met[groups[shared]] = True
            at = np.flatnonzero(met[groups] & inside)
        else:
            at = np.flatnonzero(inside)
        at = at[_among(whole[at], table)]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + size, -1)
        owner = np.searchsorted(words.limits, at, side="right") - 1
        first, last = np.searchsorted(table, whole[at]), np.searchsorted(table, whole[at], side="right")
        for doc, lo, hi in set(zip(owner.tolist(), first.tolist(), last.tolist())):
            found += [(doc, item) for item in items[lo:hi] if item is not None]
    return np.cumsum(hit)[:-1] > 0, found


def _spans(hit: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """First word and end of each run of hit words, by text, in one flat list each."""
    out: list[list[int]] = [[] for _ in range(len(limits) - 1)]
    at = np.flatnonzero(hit)
    if len(at):
        for doc in np.unique(np.searchsorted(limits, at, side="right") - 1):
            own = np.concatenate([[0], hit[limits[doc] : limits[doc + 1]].astype(np.int8), [0]])
            out[doc] = np.flatnonzero(np.diff(own)).tolist()
    return out


_MARKS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("fingerprint", T.LongType()),
        T.StructField("starts", T.ArrayType(T.IntegerType())),
        T.StructField("windows", T.ArrayType(T.LongType())),
    ]
)


def text_marks(texts: DataFrame, sizes: list[int], gram: int, window: int) -> DataFrame:
    """Fingerprints of each text (``key``, ``text``) with the windows around them, for windows of ``sizes`` words."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = split_words(batch.column(1), letters_and_digits())
            for size in sizes:
                whole, inside = words.grams(size)
                at = np.flatnonzero(inside)
                if not len(at):
                    continue
                marks = whole[at]
                if size == window:
                    marks = fingerprints(*words.grams(gram), window - gram + 1)[at]
                owner = np.searchsorted(words.limits, at, side="right") - 1
                changes = (marks[1:] != marks[:-1]) | (owner[1:] != owner[:-1])
                first = np.concatenate([[0], np.flatnonzero(changes) + 1])
                limits = pa.array(np.append(first, len(at)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(owner[first])),
                        pa.array(np.full(len(first), size, dtype=np.int32)),
                        pa.array(marks[first].view(np.int64)),
                        pa.ListArray.from_arrays(limits, pa.array((at - words.limits[owner]).astype(np.int32))),
                        pa.ListArray.from_arrays(limits, pa.array(whole[at].view(np.int64))),
                    ],
                    names=_MARKS.names,
                )

    return texts.mapInArrow(mark, _MARKS)


def join_hits(docs: DataFrame, index: DataFrame, text_col: str, gram: int, window: int) -> DataFrame:
    """Add ``hit_spans`` and ``hit_items`` by joins with a benchmark of any size.

    Equal texts are looked up once, by the digest of the text. Spans may overlap.
    """
    key = F.unhex(F.md5(F.col(text_col).cast("string")))
    texts = docs.select(key.alias("key"), F.col(text_col).cast("string").alias("text"))
    sizes = sorted(r.size_ for r in index.select(F.col("size").alias("size_")).distinct().collect())
    near = text_marks(texts, sizes, gram, window).join(index, ["size", "fingerprint"], "left_semi")
    near = near.select("key", "size", F.explode(F.arrays_zip("starts", "windows")).alias("at"))
    near = stored(near.select("key", "size", F.col("at.starts").alias("start"), F.col("at.windows").alias("window")).distinct())
    place = F.array("start", (F.col("start") + F.col("size")).cast("int"))
    spans = near.join(index, ["size", "window"], "left_semi").groupBy("key").agg(F.flatten(F.collect_list(place)).alias("hit_spans"))
    named = near.select("key", "size", "window").distinct().join(index.where("item is not null"), ["size", "window"])
    items = named.groupBy("key").agg(F.collect_set("item").alias("hit_items"))
    found = stored(spans.join(items, "key", "left"))
    filled = [
        F.coalesce(name, F.array().cast(kind)).alias(name)
        for name, kind in (("hit_spans", "array<int>"), ("hit_items", "array<string>"))
    ]
    return docs.select(F.struct("*").alias("row"), key.alias("key")).join(found, "key", "left").select("row.*", *filled)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    gram: int = GRAM,
    window: int = WINDOW,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``hit_items`` to each row of ``docs``.

    ``n_hit`` counts the words that lie in a repeated benchmark window.
    ``hit_spans`` lists the repeated places as word positions, start and end
    (exclusive) in turn; ``hit_items`` the ids of the items repeated, as text
    and in order. Columns of these names are replaced.
    """
    index = stored(benchmark_windows(items, item_id_col, item_text_col, gram, window))
    sizes = {r.size_: r["count"] for r in index.groupBy(F.col("size").alias("size_")).count().collect()}
    docs = docs.drop("n_words", "n_hit", "hit_spans", "hit_items")
    kept = docs.schema.fields
    place = docs.columns.index(text_col)
    schema = T.StructType(
        kept
        + [
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("hit_spans", T.ArrayType(T.IntegerType())),
            T.StructField("hit_items", T.ArrayType(T.StringType())),
        ]
    )

    sent = F.lit(True)
    if sum(sizes.values()) > block_windows:
        short = sum(n for size, n in sizes.items() if size < window)
        sent = F.col("size") < window if short <= block_windows else F.lit(False)
        docs = join_hits(docs, index.where(~sent), text_col, gram, window)
    rows = index.where(sent).toArrow()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(rows, gram, window)
        for batch in slices(batches, place):
            words = split_words(batch.column(place), letters_and_digits())
            hit, found = _hits(words, block)
            names = [set() for _ in range(batch.num_rows)]
            for doc, item in found:
                names[doc].add(item)
            if batch.num_columns > len(kept):  # what the joins have found
                for doc, (spans, items) in enumerate(zip(*(batch.column(i).to_pylist() for i in (-2, -1)))):
                    for start, end in zip(spans[::2], spans[1::2]):
                        hit[words.limits[doc] + start : words.limits[doc] + end] = True
                    names[doc].update(items)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[: len(kept)],
                    pa.array(words.counts()),
                    pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[words.limits])),
                    pa.array(_spans(hit, words.limits), pa.list_(pa.int32())),
                    pa.array([sorted(x) for x in names], pa.list_(pa.string())),
                ],
                names=schema.names,
            )

    return docs.mapInArrow(match, schema)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = find_contamination(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
