"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from rulebatch.llm.components import connected_components
from rulebatch.llm.near_duplicates import least_difference, near_duplicate_groups, parity_bits


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def invented(rng, copies):
    """Texts with a shared passage, exact copies, and copies changed a little or much."""
    words = lambda n: [f"W{rng.randrange(400)}" for _ in range(n)]
    passage = words(40)
    texts = [None, "", "\n ", "one", "ONE", "one two", "One\ttwo", *[" ".join(words(rng.randrange(3, 60)) + passage) for _ in range(60)]]
    for size in (8, 30, 150):
        source = words(size)
        for _ in range(copies):
            copy = list(source)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(size)] = f"x{rng.randrange(9)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    texts = invented(random.Random(size), 90)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = near_duplicate_groups(docs.repartition(4), words=size, percent=percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == brute_force(texts, size, percent)


def test_empty_table_and_long_chain(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    chain = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(99, 98), (98, 98)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(chain).collect()}
    assert roots == {**{i: 0 for i in range(61)}, 98: 98, 99: 98}


def test_parity_bits_tell_a_common_passage_from_a_link():
    """Random sets: the bits never claim a difference that is not there, and see most of a large one."""
    rng = np.random.default_rng(3)
    for size in (1, 5, 70, 500, 3000):
        for kept in (1.0, 0.93, 0.5, 0.0):
            a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            other = rng.integers(0, 1 << 63, size // 9 + size - int(size * kept), dtype=np.uint64)
            b = np.concatenate([a[: int(size * kept)], other])
            bits = parity_bits(np.concatenate([a, b]), np.array([0, size, size + len(b)]))
            differ = len(np.setxor1d(a, b))
            least = least_difference(bits[0], bits[1])
            assert least == least_difference(bits[1], bits[0]) <= differ
            if size >= 500 and kept <= 0.5:
                allowed = size + len(b) - 2 * -(-85 * (size + len(b)) // 185)
                assert least > 1.5 * allowed
