"""Neighbours against a comparison with every row."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rulebatch.llm.neighbours import Forest, exact_cosines, measure_search, near_pairs, nearest_neighbours
from tests.conftest import data_root

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k=5):
    rows = {i: np.array(v, dtype=np.float64) for i, v in rows}
    ids, vectors = np.array(list(rows)), np.array(list(rows.values()))
    out = {}
    for query in ids[ids % 50 == 0]:
        scores = exact_cosines(rows[query], vectors)
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != query][:k]
        out[int(query)] = [(int(ids[j]), float(scores[j])) for j in best]
    return out


def found(frame, **options):
    out = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 50 == 0, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_clusters_and_repeated_vectors(spark, monkeypatch):
    monkeypatch.setattr("rulebatch.llm.neighbours.PART_ROWS", 150)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = (centres[rng.integers(40, size=4000)] + rng.normal(size=(4000, 16))).astype(np.float32)
    vectors[::3] = vectors[0]  # a third of the rows are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = found(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), leaf_rows=40)
    want = brute_force(rows)
    assert got.keys() == want.keys()
    hits = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert hits / (5 * len(want)) >= 0.9
    assert all(got[q] == want[q] for q in want if q % 3 == 0)


def test_unusable_vectors_and_few_rows(spark):
    bad = [(50, None), (100, [0.0, 0.0]), (150, [None, 1.0]), (200, [float("nan"), 1.0]), (250, [float("inf"), 1.0]), (300, [1.0])]
    good = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 2.0]), (3, [-1.0, 0.0]), (350, [2.0, 0.0])]
    frame = spark.createDataFrame([(*r, "x") for r in bad + good], SCHEMA)
    assert found(frame) == brute_force(good)
    assert found(frame.limit(0)) == {}


def test_recall_on_stored_vectors(spark):
    frame = spark.read.parquet(f"{data_root('sf0.1')}/embeddings.parquet")
    want = brute_force([tuple(r) for r in frame.select("vec_id", "embedding").collect()])
    got = found(frame)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits / sum(map(len, want.values())) >= 0.9


def test_queries_compare_a_falling_share_of_clustered_rows(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(500, 32))
    shares = []
    for size in (20_000, 200_000):
        rows = centres[rng.integers(500, size=size)] + rng.normal(size=(size, 32)) / 2
        unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        vectors = pa.ListArray.from_arrays(pa.array(np.arange(size + 1, dtype=np.int32) * 32), pa.array(rows.ravel()))
        frame = spark.createDataFrame(pa.table({"id": pa.array(np.arange(size)), "v": vectors}))
        forest = Forest(rows[:20_000], 10, 100)
        visits, reach = measure_search(frame, forest, rows[:50], 5, 0.97)
        leaves = forest.leaves_of(rows)
        compared = hits = 0
        for query in range(100, 130):
            seen = set()
            for leaf in forest.nearest_leaves(rows[query], visits):
                held = np.flatnonzero((leaves == leaf).any(axis=1))
                for own, _ in near_pairs(unit[held], unit[[query]], reach, 100):
                    compared += len(own)
                    seen.update(held[own].tolist())
            hits += len(seen & set(np.argsort(-unit @ unit[query])[:6].tolist()))
        assert hits / (6 * 30) >= 0.9
        shares.append(compared / 30 / size)
    assert shares[0] < 0.15 and shares[1] < shares[0] / 2, shares
