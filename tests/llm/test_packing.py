"""Packing: every token in one piece, and ids equal to the reference tokenizer's."""

import os
import random

import numpy as np
from tokenizers import Tokenizer as Reference

from rulebatch.llm.packing import pack
from rulebatch.llm.tokens import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    "", " ", "a  b", "a \n b\n\n", "x\t\ty  ", "don't we'll  'tis", "<|endoftext|>", "a  <|endoftext|>  b",
    "a\x1cb \x1f c", " x  y　", "naïve Ünï ½ ² ١٢ 漢字かな", "🙂👍🏽 é́", "9" * 300, "=" * 200,
    "w" * 3000, "\r\n\r\n end", "﻿mark​zero", "A" + " " * 50 + "B",
]


def reference_ids(texts):
    model = Reference.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return [e.ids for e in model.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_the_reference_tokenizer():
    rng = random.Random(3)
    signs = ["a", "bc", " ", "  ", "\n", "'s", "7", "é", "%", " ", "\x1d", "漢", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choice(signs) for _ in range(rng.randrange(30))) for _ in range(500)]
    own = Tokenizer(FOLDER)
    for text, ids in zip(texts, reference_ids(texts)):
        assert np.frombuffer(own.ids(text), "<u4").tolist() == ids, repr(text)


def test_a_text_takes_one_call_of_the_model(monkeypatch):
    own = Tokenizer(FOLDER)
    encode, calls = own.model.encode_to_numpy, []
    monkeypatch.setattr(own.model, "encode_to_numpy", lambda text, **options: calls.append(text) or encode(text, **options))
    text = " ".join(f"word{i}" for i in range(1000))
    assert np.frombuffer(own.ids(text), "<u4").tolist() == reference_ids([text])[0]
    assert calls == [text]


def packed(spark, texts, **options):
    docs = spark.createDataFrame([(i % 90, t, i) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    return pack(docs.repartition(5), FOLDER, **options).collect()


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(4)
    texts = [None, *ODD] + [" ".join("tea rose" for _ in range(rng.randrange(400))) for _ in range(70)]
    rows = packed(spark, texts, size=64, open_windows=4)
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, ids in enumerate(reference_ids([t or "" for t in texts])):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        whole = b"".join(p.ids for p in pieces)
        assert np.frombuffer(whole, "<u4").tolist() == [*ids, 0]
        assert {p.doc_tokens for p in pieces} == {len(ids) + 1}
        assert [p.start for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
        assert sum(p.length for p in pieces) <= 64
    used = sum(r.length for r in rows)
    assert used / (64 * len(by_sequence)) > 0.9


def test_empty_table_and_repeated_rows(spark):
    assert packed(spark, ["x"])[0].offset == 0
    docs = spark.createDataFrame([(1, "same")] * 3, "doc_id long, text string")
    assert sum(r.length for r in pack(docs, FOLDER).collect()) == 3 * 2
    assert pack(docs.limit(0), FOLDER).count() == 0
