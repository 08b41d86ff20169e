"""Winnowing against a search of every position."""

import hashlib
import random
import re

from rulebatch.llm.winnowing import contamination_report, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    doc = words(text)
    hit, met = set(), set()
    for name, item in items:
        item = words(item)
        size = min(10, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                met.add(str(name))
    return len(doc), sorted(hit), sorted(met)


def covered(spans):
    return [i for a, b in zip(spans[::2], spans[1::2]) for i in range(a, b)]


def invented(seed):
    """Made-up texts over few words, so that chance repeats abound, with copied passages."""
    rng = random.Random(seed)
    vocabulary = ["Alpha", "beta", "gämma", "delta7", "ε", "Z", "ω-x"]
    passage = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, passage(rng.choice([1, 3, 9, 10, 11, 30]))) for i in range(12)]
    items += [(3, items[0][1]), (None, passage(12)), (90, None), (91, ""), (92, "...")]
    texts = [None, "", "  --  ", passage(3), passage(2000)]
    for _ in range(40):
        source = words(rng.choice(items)[1] or "")
        start = rng.randrange(len(source) + 1)
        texts.append(passage(rng.randrange(15)) + " " + " ".join(source[start:]) + " " + passage(5))
    return texts, items


def test_equals_brute_force_whether_sent_or_joined(spark):
    texts, items = invented(1)
    docs = spark.createDataFrame(
        [(i, t, "kept", 5) for i, t in enumerate(texts)], "doc_id long, text string, item string, n_words int"
    ).repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    named = [(n, t) for n, t in items if n is not None]
    for block_windows in (1000, 20, 1):  # all sent, long windows joined, all joined
        found = find_contamination(docs, bench, block_windows=block_windows)
        assert found.columns == ["doc_id", "text", "item", "n_words", "n_hit", "hit_spans", "hit_items"]
        rows = {r.doc_id: r for r in found.collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            n, hit, _ = brute_force(text, items)
            assert (rows[i].n_words, rows[i].n_hit, covered(rows[i].hit_spans)) == (n, len(hit), hit)
            assert rows[i].hit_items == brute_force(text, named)[2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, bench).collect()[0].hit_spans == []
    assert find_contamination(docs.limit(0), bench).count() == 0


def test_report_digests(spark, tmp_path):
    texts, items = invented(2)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items[:12], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for row in contamination_report(spark, str(tmp_path)).collect():
        n, hit, met = brute_force(texts[row.doc_id], items[:12])
        digest = hashlib.sha256(",".join(met).encode()).hexdigest()
        assert tuple(row)[1:] == (n, len(hit), len(met), digest, bool(hit))
