"""Stages of the corpus pipeline on made-up documents."""

import os

import pyarrow as pa

import corpus_pipeline


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    text = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    rows = [
        (1, text("a")), (1, text("a")), (1, text("b")), (0, text("b")), (2, text("b", 41)),
        (None, text("c")), (None, text("c")), (None, text("c", 41)), (None, text("d")), (None, text("e")), (5, text("e")),
        (7, ""), (7, ""), (None, None), (None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    c = [r for r in got if r[1] and r[1].startswith("c0 ")]
    assert len(c) == 1 and c[0][0] is None
    want = [(1, text("a")), (0, text("b")), (None, text("d")), (5, text("e")), (7, ""), (7, ""), (None, None), (None, None)]
    assert sorted(map(str, set(got) - set(c))) == sorted(map(str, set(want))) and len(got) == len(want) + 1


def test_all_stages_on_a_small_table(spark, tmp_path):
    """Odd rows and columns named like those that the stages use themselves."""
    good = lambda i: "\n".join(" ".join(f"river{i}x{j}x{k}" for k in range(12)) + "." for j in range(6))
    junk = "\n".join("@@ | BUY ## | 99" for _ in range(9))
    item = " ".join(f"question{i}" for i in range(30))
    key = "password=" + "Zx81mQ" * 4  # made up
    texts = [good(i) for i in range(40)] + [junk] * 20 + [good(1), good(2) + " more", f"{good(50)}\n{item}", f"{good(51)}\n{key}", None, ""]
    rows = [(i, text, "s", "b", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string, _base string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(text != junk)) for i, text in enumerate(texts[:60])], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "secrets", "_base", "n_chars"]
        left.append({r.doc_id: r for r in docs.collect()})
    assert set(range(40)) <= set(left[0]) and not set(range(40, 60)) & set(left[0])
    assert set(left[0]) - set(left[1]) == {60, 61}
    assert set(left[1]) - set(left[2]) == {62} and set(left[3]) == set(left[2])
    masked = left[3][63]
    assert masked.text == f"{good(51)}\n[secret]" and masked.n_chars == len(masked.text) and masked.secrets == "s"
    stored = f"{spark.conf.get('spark.checkpoint.dir')}/stored"
    before = set(os.listdir(stored))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left[3])
    # What is left: the documents after the last filter and the packed pieces.
    assert len(set(os.listdir(stored)) - before) <= 3


def test_stages_send_long_texts_once_and_in_short_batches(spark):
    docs = spark.range(300, numPartitions=1).selectExpr("id AS doc_id", "repeat('made up ', 12500) AS text")  # 30 MB
    rows, columns = corpus_pipeline.text_apart(docs)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([batch.num_rows], pa.int64()), "bytes": pa.array([batch.nbytes], pa.int64())})

    got = rows.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r.rows for r in got) == 300 and sum(r.bytes for r in got) < 31_000_000
    assert max(r.bytes for r in got) < 5_000_000
    assert rows.select(*columns.values()).columns == docs.columns
