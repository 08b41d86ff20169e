"""Nearest neighbours by cosine through a forest of random-projection trees.

Each tree splits the space again and again by a plane halfway between two random
points of a sample; its leaves hold neighbouring vectors. All rows are sent down
every tree. A query keeps one priority queue over all trees, which gives up the
leaves nearest to it first, whichever tree they belong to. The vectors of these
leaves are its candidates, and their exact cosines in double precision decide.

How far a query has to search depends on the vectors: clusters need few leaves,
vectors without any structure need many. So the search is measured first: the true
neighbours of a few trial vectors among all rows tell how many leaves have to be
taken to meet them, and how far apart neighbours lie across a plane.

The trees are fitted to a bounded sample; every row is indexed. Leaves grow with the
table, so the task that holds one goes on splitting it by planes between its own rows,
and a query enters only the sides that lie within the measured distance. Leaves with
many rows or many queries are dealt over several tasks. Of equal vectors only those
with the smallest ids can be results, so just these are kept, and equal queries are
searched once.

Defined results: vectors that are null, zero, of another length than most, or that
hold null or non-finite components take no part, nor do rows without an id; ties go to the smaller id; with
few rows each query gets all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.llm.storage import stored, temporary_tables

SAMPLE_ROWS = 20_000
TREES = 10
LEAF_ROWS = 100
#: Share of the trial vectors' true neighbours that the search has to meet.
RECALL = 0.97
#: Vectors whose true neighbours are looked up among all rows to measure the search.
TRIALS = 100
#: Most rows, and most queries, of a leaf that one task holds.
PART_ROWS = 20_000
#: Cosines held at once while candidates are compared.
BLOCK_SCORES = 200_000


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _split(rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float] | None:
    """A plane between two random rows with at least a quarter of all rows on each side."""
    for _ in range(5):
        a, b = rows[rng.choice(len(rows), 2, replace=False)]
        length = float(np.linalg.norm(a - b))
        if length > 0:
            plane = (a - b) / length
            sides = rows @ plane
            shift = float(np.median(sides))
            if 0.25 <= np.mean(sides > shift) <= 0.75:
                return plane, shift
    return None


class Forest:
    """Planes of all trees in one array; children below zero are leaves."""

    def __init__(self, sample: np.ndarray, trees: int, leaf_rows: int, seed: int = 1):
        self.rng = np.random.default_rng(seed)
        self.planes: list[np.ndarray] = []
        self.shifts: list[float] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        unit = _unit(sample)
        self.roots = [self._grow(unit, leaf_rows) for _ in range(trees)]
        self.planes = np.array(self.planes, dtype=np.float64).reshape(len(self.shifts), sample.shape[1])
        self.shifts = np.array(self.shifts)
        self.children = np.array(self.children, dtype=np.int64).reshape(-1, 2)

    def _grow(self, rows: np.ndarray, leaf_rows: int) -> int:
        found = _split(rows, self.rng) if len(rows) > leaf_rows else None
        if found is None:
            self.leaves += 1
            return -self.leaves
        plane, shift = found
        node = len(self.shifts)
        self.planes.append(plane)
        self.shifts.append(shift)
        self.children.append([0, 0])
        right = rows @ plane > shift
        self.children[node] = [self._grow(rows[~right], leaf_rows), self._grow(rows[right], leaf_rows)]
        return node

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree, as positive numbers."""
        unit = _unit(rows)
        out = np.empty((len(rows), len(self.roots)), dtype=np.int64)
        for tree, root in enumerate(self.roots):
            node = np.full(len(rows), root)
            while len(at := np.flatnonzero(node >= 0)):
                own = node[at]
                right = np.einsum("ij,ij->i", unit[at], self.planes[own]) > self.shifts[own]
                node[at] = self.children[own, right.astype(np.int64)]
            out[:, tree] = -node
        return out

    def nearest_leaves(self, query: np.ndarray, visits: int) -> list[int]:
        """Leaves in order of the farthest plane crossed on the way, over all trees."""
        sides = self.planes @ (query / np.linalg.norm(query)) - self.shifts
        queue = [(-np.inf, root) for root in self.roots]
        heapq.heapify(queue)
        found: list[int] = []
        while queue and len(found) < visits:
            crossed, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node)
                continue
            side = sides[node]
            near, far = self.children[node][[1, 0]] if side > 0 else self.children[node]
            heapq.heappush(queue, (crossed, int(near)))
            heapq.heappush(queue, (max(crossed, abs(side)), int(far)))
        return found


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def exact_cosines(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosines in double precision, the same for equal rows wherever they stand.

    ``query`` is one vector for all rows or one for each row.
    """
    return (rows * query).sum(axis=1) / (np.sqrt((rows * rows).sum(axis=1)) * np.sqrt((query * query).sum(axis=-1)))


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each query; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    own = query[order]
    first = np.searchsorted(own, own)
    return order[np.arange(len(own)) - first < k]


def near_pairs(
    rows: np.ndarray, queries: np.ndarray, reach: float, leaf_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of rows, each with the queries that lie no farther than ``reach`` beyond its planes."""
    rng = np.random.default_rng(1)
    waiting = [(np.arange(len(rows)), np.arange(len(queries)))]
    while waiting:
        own, asked = waiting.pop()
        found = _split(rows[own], rng) if len(own) > leaf_rows else None
        if found is None:
            yield own, asked
            continue
        plane, shift = found
        right, side = rows[own] @ plane > shift, queries[asked] @ plane - shift
        for part in ((own[~right], asked[side <= reach]), (own[right], asked[side >= -reach])):
            if len(part[1]):
                waiting.append(part)


def best_in_leaf(
    queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, reach: float, leaf_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query position, id and exact cosine of the ``k`` nearest rows found for each query."""
    order = np.argsort(ids, kind="stable")  # the same planes if the task runs again
    rows, ids = rows[order], ids[order]
    unit, asked_unit = _unit(rows), _unit(queries)
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for own, asked in near_pairs(unit, asked_unit, reach, leaf_rows):
        step = max(1, BLOCK_SCORES // len(own))
        for some in (asked[i : i + step] for i in range(0, len(asked), step)):
            near = asked_unit[some] @ unit[own].T
            if len(own) > k:
                # Rounding may swap neighbours, so near ties stay until the exact scores decide.
                least = np.partition(near, -k, axis=1)[:, -k, None]
                query, row = np.nonzero(near >= least - 1e-9)
            else:
                query, row = (x.ravel() for x in np.indices(near.shape))
            query, row = some[query], own[row]
            scores = exact_cosines(queries[query], rows[row])
            kept = _best(query, ids[row], scores, k)
            out.append((query[kept], ids[row][kept], scores[kept]))
    query, found, scores = (np.concatenate(x) for x in zip(*out))
    kept = _best(query, found, scores, k)
    return query[kept], found[kept], scores[kept]


def measure_search(rows: DataFrame, forest: Forest, trials: np.ndarray, k: int, recall: float) -> tuple[int, float]:
    """Leaves to take from the queue, and how far neighbours lie apart across a plane.

    The ``k`` nearest of each trial vector come from all ``rows``; only these reach the driver.
    """
    wanted = _unit(trials)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, wanted.shape[1]))
        best = np.zeros((len(wanted), 0))
        at = np.zeros((len(wanted), 0), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch.column(1)))
                near = wanted @ unit.T
                near[near > 1 - 1e-9] = -2  # the trial vector itself and its copies
                best = np.hstack([best, near])
                at = np.hstack([at, np.broadcast_to(len(held) + np.arange(len(unit)), near.shape)])
                first = np.argsort(-best, axis=1, kind="stable")[:, :k]
                best, at = (np.take_along_axis(x, first, axis=1) for x in (best, at))
                used, at_used = np.unique(at, return_inverse=True)
                held, at = np.vstack([held, unit])[used], at_used.reshape(at.shape)
        trial, place = np.nonzero(best > -2)
        vectors = held[at[trial, place]]
        limits = np.arange(len(vectors) + 1) * wanted.shape[1]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(trial.astype(np.int32)),
                pa.array(best[trial, place]),
                pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(vectors.ravel())),
            ],
            names=["trial", "score", "v"],
        )

    near = rows.select("id", "v").mapInArrow(nearest, "trial int, score double, v array<double>")
    rank = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score"), "v"))
    found = near.withColumn("n", rank).where(F.col("n") <= k).select("trial", "v").toArrow()
    if not found.num_rows:
        return forest.leaves, float("inf")
    trial, vectors = found.column("trial").to_numpy(), _matrix(found.column("v"))
    taken = np.empty(len(trial), dtype=np.int64)
    leaves = forest.leaves_of(vectors)
    for number in np.unique(trial):
        turn = np.empty(forest.leaves + 1, dtype=np.int64)
        turn[forest.nearest_leaves(wanted[number], forest.leaves)] = np.arange(forest.leaves)
        own = trial == number
        taken[own] = turn[leaves[own]].min(axis=1)
    apart = np.abs((wanted[trial] - vectors) @ forest.planes[:1000].T)
    reach = float(np.quantile(apart, 0.9)) if apart.size else float("inf")
    return int(np.quantile(taken, recall, method="higher")) + 1, reach


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    rows: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    trees: int = TREES,
    leaf_rows: int = LEAF_ROWS,
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The ``k`` nearest found for each row that ``is_query``: query_id, rank, vec_id, score."""
    spark = rows.sparkSession
    leaf_rows = max(leaf_rows, 4 * (k + 1))  # a quarter of a split leaf still holds k others
    vector = F.col(vector_col)
    usable = rows.where(_usable(vector)).select(
        F.col(id_col).cast("long").alias("id"), vector.cast("array<double>").alias("v"), is_query.alias("is_query")
    )
    length = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("v") == length.n)
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    with temporary_tables(spark):
        kept = stored(usable.where("id is not null").select("id", "v").withColumn("n", first).where(F.col("n") <= k + 1).drop("n"))
        sample = _matrix(kept.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toArrow().column("v"))
        if not len(sample):
            return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
        forest = Forest(sample, trees, leaf_rows)
        visits, reach = measure_search(kept, forest, sample[:TRIALS], k, recall)

        def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaves = forest.leaves_of(_matrix(batch.column(1)))
                    at = pa.array(np.repeat(np.arange(batch.num_rows), leaves.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array(leaves.ravel()), *batch.take(at).columns], ["leaf", "id", "v"])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaves = [forest.nearest_leaves(q, visits) for q in _matrix(batch.column(1))]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], ["id", "v", "leaves"])

        def rerank(asked: pa.Table, held: pa.Table) -> pa.Table:
            found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
            if asked.num_rows and held.num_rows:
                ids = held.column("id").to_numpy()
                at, *found = best_in_leaf(_matrix(asked.column("v")), _matrix(held.column("v")), ids, k + 1, reach, leaf_rows)
                found = [asked.column("id").to_numpy()[at], *found]
            return pa.table([pa.array(c) for c in found], ["key", "vec_id", "score"])

        queries = usable.where("is_query").where("id is not null").select("id", "v")
        keys = queries.groupBy("v").agg(F.min("id").alias("id")).select("id", "v")
        keys = stored(keys.mapInArrow(search, "id long, v array<double>, leaves array<long>"))
        visited = keys.select("id", "v", F.explode("leaves").alias("leaf"))
        indexed = kept.mapInArrow(index, "leaf long, id long, v array<double>")
        # One row per leaf, a number fixed by the sample, so it may be broadcast.
        share = lambda name: F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias(name)
        sizes = indexed.groupBy("leaf").agg(share("parts")).join(visited.groupBy("leaf").agg(share("blocks")), "leaf")
        sizes = F.broadcast(stored(sizes))
        every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
        own = lambda name: F.pmod(F.xxhash64("id"), name).cast("int")
        visited = visited.join(sizes, "leaf").select("leaf", every("parts").alias("part"), own("blocks").alias("block"), "id", "v")
        members = indexed.join(sizes, "leaf").select("leaf", own("parts").alias("part"), every("blocks").alias("block"), "id", "v")
        group = ["leaf", "part", "block"]
        hits = (
            visited.groupBy(*group)
            .cogroup(members.groupBy(*group))
            .applyInArrow(rerank, "key long, vec_id long, score double")
            .distinct()
        )
        order = [F.desc("score"), F.asc("vec_id")]
        best = hits.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy(*order))).where(F.col("n") <= k + 1)
        named = queries.join(keys.select(F.col("id").alias("key"), "v"), "v").select(F.col("id").alias("query_id"), "key")
        others = named.join(best, "key").where(F.col("vec_id") != F.col("query_id"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
        return stored(
            others.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k), outlives=True
        )


def neighbour_report(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id, searched among all rows."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(rows, F.col("vec_id") % 50 == 0)
