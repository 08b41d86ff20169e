"""Shards against the optimum found by trying every capacity."""

import random

import pytest

from rulebatch.llm.sharding import assign_shards, number_slots, shard_report


def smallest_capacity(sizes, shards):
    def fits(capacity):
        used, count = 0, 1
        for size in sizes:
            if size > capacity:
                return False
            if used + size > capacity:
                used, count = 0, count + 1
            used += size
        return count <= shards

    low, high = max(sizes), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


@pytest.mark.parametrize("shards,groups,near", [(5, 300, False), (24, 2000, False), (4, 200, True)])
def test_cuts_are_the_optimum(spark, shards, groups, near):
    """``near``: all keys lie within one small range, so the search has to go deep."""
    rng = random.Random(groups)
    keys = [rng.randrange(1 << 10) if near else rng.randrange(-(1 << 63), 1 << 63) for _ in range(groups)]
    rows = [(k, rng.randrange(1, 50)) for k in keys for _ in range(rng.randrange(1, 4))]
    placed = assign_shards(spark.createDataFrame(rows, "key long, size long"), "key", "size", shards).collect()
    totals, where, filled = {}, {}, {}
    for r in placed:
        assert where.setdefault(r.key, r.shard) == r.shard
        totals[r.key] = totals.get(r.key, 0) + r.size
        filled[r.shard] = filled.get(r.shard, 0) + r.size
    ordered = sorted(totals, key=lambda k: k % (1 << 64))
    assert [where[k] for k in ordered] == sorted(where.values())
    assert max(filled.values()) == smallest_capacity([totals[k] for k in ordered], shards)


def test_large_group_gets_its_own_shard_and_slots_have_no_gap(spark, monkeypatch):
    monkeypatch.setattr("rulebatch.llm.sharding.SLOT_ROWS", 40)
    rows = [(7, 10, i) for i in range(300)] + [(None, 5, i) for i in range(9)] + [(i * 10**15, None, i) for i in range(9)]
    rows += [(i * 10**16 + 1, 10, i) for i in range(400)]
    frame = spark.createDataFrame(rows, "key long, size long, id long")
    placed = number_slots(assign_shards(frame, "key", "size", 6), ["id", "key"]).collect()
    assert len(placed) == len(rows)
    assert len({r.shard for r in placed if r.key is None}) == 1
    big = {r.shard for r in placed if r.key == 7}
    assert len(big) == 1 and all(r.key == 7 for r in placed if r.shard in big)
    for shard in range(6):
        own = sorted(r.slot for r in placed if r.shard == shard)
        assert own == list(range(len(own))) and own
    assert assign_shards(frame.limit(0), "key", "size").count() == 0


def test_report_keeps_equal_texts_together(spark, tmp_path):
    texts = [None, None, "", "", "é", "é"] + [f"text {i % 150}" for i in range(400)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    shards = {}
    rows = shard_report(spark, str(tmp_path)).collect()
    for r in rows:
        text = texts[r.doc_id]
        assert r.size == len((text or "").encode()) + 8
        assert shards.setdefault(text, r.shard) == r.shard
    assert len(rows) == len(texts)
