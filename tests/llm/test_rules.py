"""The rule ledger against the rules written out in plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rulebatch.llm import rules

WORD = r"[^\x20\x09-\x0D]+"


def measure(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    places = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(places))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n \t", "a", "a b", "a b c", "a a a a", "a b c a b c", " x y  z\x0bq\n", "𝒳 é ñ", "|#|", "a\nb\na\na \n"]
    for _ in range(150):
        vocabulary = rng.choice(["ab", "abcdefgh", [f"w{i}" for i in range(400)], ["A#", "b", "C%%", "D"]])
        texts.append("".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\n", "\r\n"]) for _ in range(rng.randrange(120))))
    texts.append("one line that comes again\n" * 3000)
    return texts


def test_measurements(spark, texts):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in rules.rule_ledger(docs.repartition(4)).collect()}
    for i, text in enumerate(texts[:-1]):
        assert got[i] == measure(text), text
    assert got[len(texts) - 1] == (15000, 63000, 0, 2999, 15000)
    assert rules.rule_ledger(docs.limit(0)).count() == 0


def test_policies_and_ablation(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    ledger = rules.rule_ledger(docs)
    conditions = [F.expr(condition).alias(name) for name, condition in rules.RULES]
    rows = ledger.select("failed", rules.passes(F.col("failed"), "1").alias("old"), rules.passes(F.col("failed")).alias("new"), *conditions).collect()
    fails = lambda r, version: {name for name in rules.POLICIES[version] if r[name]}
    assert all(r.old == (not fails(r, "1")) and r.new == (not fails(r, "2")) for r in rows)
    want = {n: (sum(n in fails(r, "2") for r in rows), sum(fails(r, "2") == {n} for r in rows)) for n in rules.POLICIES["2"]}
    assert {r.rule: (r.n_failed, r.n_alone) for r in rules.ablation(ledger).collect()} == want
    assert any(alone for _, alone in want.values())


def test_report(spark, tmp_path):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(1, clean), (2, None), (3, "same old words " * 40), (4, clean + " ###" * 9)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.base_failed, r.kept) for r in rules.rule_report(spark, str(tmp_path)).collect()}
    assert got == {1: (False, True), 2: (True, False), 3: (True, False), 4: (False, False)}
