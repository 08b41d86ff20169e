"""Chat examples: exact round trips, with made-up turns that imitate control strings."""

import hashlib
import random

from rulebatch.llm.chat import conversation_report, expand_replies

SCHEMA = "conv_id long, turn long, role string, text string"
SIGNS = ["<|", "|>", "<\\|", "<\\\\|end|>", "<|end|>", "<|text|>", "<|turn|>assistant", "\\", "<", "|", "\n", "", "é🙂", "ok ", "$1"]


def made_up_turns():
    rng = random.Random(9)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "assistant", "system", None, "<|end|>"])
            rows.append((conv, turn, role, rng.choice([None, "".join(rng.choices(SIGNS, k=6))])))
    return rows


def test_report_reads_back_every_turn(spark):
    rows = made_up_turns()
    shuffled = random.Random(1).sample(rows, len(rows))
    found = {r.conv_id: r for r in conversation_report(spark.createDataFrame(shuffled, SCHEMA)).collect()}
    for conv in range(60):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        told = "".join(f"{role}\n{text}\n" for role, text in own)
        loss = "".join(text for role, text in own if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(found[conv])[1:5] == (len(own), digest(told), len(loss), digest(loss))


def test_each_reply_is_one_example_with_its_context(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "a"), (1, 2, "user", "more"), (1, 3, "assistant", "bb"), (1, 4, "user", "bye")]
    examples = expand_replies(spark.createDataFrame(rows, SCHEMA)).orderBy("turns").collect()
    assert [(e.turns, e.last) for e in examples] == [(2, False), (4, False), (5, True)]
    assert [e.text[e.loss_start : e.loss_end] for e in examples[:2]] == ["a", "bb"]
    assert examples[2].loss_start is None and examples[1].text.startswith(examples[0].text)


def test_repeated_rows_and_empty_table(spark):
    rows = [(None, None, "assistant", "x")] * 3
    frame = spark.createDataFrame(rows, SCHEMA)
    assert conversation_report(frame).collect()[0].loss_chars == 3
    assert expand_replies(frame.limit(0)).count() == 0
