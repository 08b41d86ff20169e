"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns what it keeps, with the columns
of ``docs``; the last returns packed pieces. ``root`` holds the tables that stages
look things up in: ``labels`` and ``benchmark``.

A null or empty text passes every stage unless the quality model rejects it. Each row
is a document of its own, also if its id is null or occurs again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.llm import near_duplicates, packing, quality, secrets, winnowing
from rulebatch.llm.storage import discard, short_batches, stored, temporary_tables


def text_apart(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``text`` beside one column ``doc`` with all others, and how to get each column back.

    An operator may add columns of any name then, and each text is sent to its tasks once.
    """
    short_batches(docs.sparkSession)
    others = {name: f"c{i}" for i, name in enumerate(docs.columns) if name != "text"}
    row = F.struct(F.lit(False).alias("none"), *[F.col(f"`{name}`").alias(place) for name, place in others.items()])
    columns = {name: F.col("doc")[place] for name, place in others.items()} | {"text": F.col("text")}
    return docs.select(row.alias("doc"), F.col("text").alias("text")), {name: columns[name].alias(name) for name in docs.columns}


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose lines are mostly bad."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    rows, columns = text_apart(docs)
    return quality.score_quality(rows, model).where(F.col("score") >= quality.PREDICT_FROM).select(*columns.values())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id; null ids come last."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row"), F.col("text").alias("text"))
    with temporary_tables(spark):
        groups = near_duplicates.near_duplicate_groups(keyed, "row").where("n_shingles > 0")
        rows = groups.groupBy(F.col("doc_id").alias("row"), (F.col("doc_id") == F.col("component_id")).alias("first")).count()
        marked = stored(rows.where("not first or count > 1"), outlives=True)
    kept = keyed.join(marked, "row", "left_anti").select("doc.*")
    repeated = marked.where("first")
    if repeated.isEmpty():  # spares another pass over the texts
        return kept
    return kept.unionByName(keyed.join(repeated, "row", "left_semi").dropDuplicates(["row"]).select("doc.*"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    rows, columns = text_apart(docs)
    found = winnowing.find_contamination(rows, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.where(F.col("n_hit") == 0).select(*columns.values())


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mask; no document goes."""
    rows, columns = text_apart(docs)
    clean = secrets.redact(secrets.find_secrets(rows))
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return clean.select(*columns.values())


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut and pack all texts into sequences of token ids."""
    short_batches(spark)
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again for the next.

    What a stage stored on the way goes as soon as its result is written, and that result
    once the next stage has one.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        with temporary_tables(spark):
            kept = stored(stage(spark, docs, sf_dir), outlives=True)
        discard(docs)
        docs = kept
    return STAGES[-1][1](spark, docs, sf_dir)
