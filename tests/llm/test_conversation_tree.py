"""The prefix tree against one built node by node in plain Python."""

import hashlib
import random

from rulebatch.llm.conversation_tree import conversation_tree_report, prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(talks):
    """``talks``: id -> list of (role, text)."""
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: [m for m in members if len(m) == len(n) + 1 and m[:-1] == n]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(talks[c]) == len(node)))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
                     sum(not children(n) for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_every_node_as_in_a_plain_tree(spark):
    rng = random.Random(4)
    # Made-up turns: few different ones, so that many conversations share their start or are equal.
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no  no\tno", "a b c d"]))
    talks = {rng.randrange(0, 10**6): [say() for _ in range(rng.choice([0, 1, 2, 2, 3, 6]))] for _ in range(300)}
    talks |= {10**7 + i: [("user", "same question")] for i in range(1500)}
    rows = [(c, i, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = conversation_tree_report(turns, ids).select(COLUMNS).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_tree(talks)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "first"), (1, 3, "user", "b"), (1, 3, "user", "b"), (None, 1, "user", "nobody's"),
            (2, 0, "user", "first"), (2, 1, "user", "b"), (3, 7, None, None), (4, 7, "", "")]
    nodes, ends = prefix_tree(spark.createDataFrame(rows, schema))
    got = {(r.conv_id, r.depth): (r.n_convs, r.n_leaves) for r in nodes.collect()}
    assert got == {(1, 0): (4, 2), (1, 1): (2, 1), (1, 2): (2, 1), (1, 3): (1, 1), (3, 1): (2, 1)}
    assert ends.count() == 4
    assert conversation_tree_report(spark.createDataFrame([], schema)).count() == 0
