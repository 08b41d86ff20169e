"""Prefix tree of conversations: which openings are shared, and what sharing them saves.

Many conversations start alike (a system prompt, a common first question, a retried
reply). A node of the tree is a distinct sequence of first turns. Trained or served from
the tree, a shared opening is worked through once instead of once for each conversation.

The tree is built from whole sequences instead of from all prefixes of all conversations:

1. Equal conversations collapse into one sequence with a weight and the list of their ids.
2. Sequences that are a proper prefix of another one are found by an anti-join; the others
   are the leaves.
3. Only the prefixes of distinct sequences are grouped, each with its sequence's weight.

Turns are compared by a 128-bit hash, so texts never move between machines, and no
conversation or node is gathered in one row.

Defined results: a null role or text counts as empty. Turns without a number come first;
equal numbers are ordered by the turns' hash. Repeated rows are turns of their own. Rows
without a conversation id are left out. Without any conversation there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulebatch.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Ids from a range of this length are written into one text before they are digested.
_ID_RANGE = 1024


def _node(*columns):
    """A 128-bit hash of the columns as a struct of two numbers."""
    return F.struct(F.xxhash64(F.lit(0), *columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def _root():
    """The node of the empty sequence."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def conversation_paths(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per turn: the node it leads to and the one it comes from.

    Columns: ``conv_id``, ``depth``, ``node``, ``parent``, ``words`` of the turn, ``last``.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        _node(text(role_col), text(text_col)).alias("said"),
        F.regexp_count(text(text_col), F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    numbered = rows.select("conv_id", "words", "said", F.row_number().over(order).cast("long").alias("depth"))
    # The hashes of a prefix's turns, each with its depth, are combined by exclusive or.
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = _node("depth", "said.a", "said.b")
    node = F.struct(*(F.bit_xor(step[part]).over(so_far).alias(part) for part in "ab"))
    in_order = Window.partitionBy("conv_id").orderBy("depth")
    return numbered.select("conv_id", "depth", "words", node.alias("node")).select(
        "*",
        F.coalesce(F.lag("node").over(in_order), _root()).alias("parent"),
        F.lead("depth").over(in_order).isNull().alias("last"),
    )


def _with_root(sequences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The prefixes of all sequences, the empty one included."""
    zero = F.lit(0).cast("long")
    nothing = F.lit(None).cast("struct<a:bigint,b:bigint>")
    root = sequences.select(
        "first_id", "weight", zero.alias("depth"), zero.alias("words"), _root().alias("node"), nothing.alias("parent")
    )
    return prefixes.select(root.columns).unionByName(root)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    ``conversations`` names ids (``conv_id``) that count also if they have no turn.
    ``columns`` are those of :func:`conversation_paths`.

    Nodes: ``node``, ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (words that need no second reading
    below and at the node). Ends: ``conv_id`` and its last ``node``.
    """
    paths = stored(conversation_paths(turns, **columns))
    ends = paths.where("last").select("conv_id", "node")
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id is not null").distinct()
        ends = ends.unionByName(ids.join(ends, "conv_id", "left_anti").select("conv_id", _root().alias("node")))
    ends = stored(ends)
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("first_id"), F.count("*").alias("weight"))
    sequences = stored(sequences)
    collapsed = paths.join(sequences.select(F.col("first_id").alias("conv_id"), "weight"), "conv_id")
    prefixes = stored(_with_root(sequences, collapsed.withColumnRenamed("conv_id", "first_id")))

    # A sequence from which another one goes on is no leaf.
    inner = prefixes.where("parent is not null").groupBy("parent").agg(F.count_distinct("node").alias("n_children"))
    inner = stored(inner.withColumnRenamed("parent", "node"))
    leaves = sequences.join(inner, "node", "left_anti").select("first_id", F.lit(1).cast("long").alias("leaf"))

    nodes = stored(
        prefixes.groupBy("node").agg(
            F.min("first_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first("parent").alias("parent"),
            F.sum("weight").alias("n_convs"),
            F.first("words").alias("words"),
        )
    )
    # Each node's saving is booked on the sequence of its smallest member. Summed from the end of
    # every sequence, the bookings of all sequences through a node add up to its whole subtree.
    booked = nodes.select(
        F.col("conv_id").alias("first_id"), "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    from_end = Window.partitionBy("first_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    below = (
        prefixes.select("first_id", "depth", "node")
        .join(booked, ["first_id", "depth"], "left")
        .join(leaves, "first_id", "left")
        .select("node", "leaf", F.sum(F.coalesce("saved", F.lit(0))).over(from_end).alias("saved"))
        .groupBy("node")
        .agg(F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(parents, "parent", "left").join(below, "node").join(inner, "node", "left")
    return tree.select(
        "node",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
    ), ends


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, joined by commas; a node's rows follow each other."""
    names = ["a", "b", "ends_sha256"]
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(name) for name in ("a", "b", "ids"))):
            key, text = (a.as_py(), b.as_py()), ids.as_py().encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*node, digest.hexdigest())], names)


def digest_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 (lowercase hex) of the ids that end at each node: ascending, comma-joined.

    A digest has to read its ids one after the other, however many they are. They are
    joined to short texts first and then streamed, so memory doesn't grow with them.
    """
    texts = ends.groupBy("node", F.floor(F.col("conv_id") / _ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    in_order = texts.select("node.a", "node.b", "range", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "range")
    digests = in_order.mapInArrow(_digest, "a long, b long, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("node"), "ends_sha256")


def conversation_tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix tree with a digest of the conversations that end there."""
    nodes, ends = prefix_tree(turns, conversations)
    nothing = hashlib.sha256(b"").hexdigest()
    found = nodes.join(digest_ids(ends), "node", "left")
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing))).drop("node")
