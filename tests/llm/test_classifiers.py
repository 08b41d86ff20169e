"""Quality and toxicity models on made-up labelled texts, judged on rows they never saw."""

import random

import numpy as np
import pyarrow as pa

from rulebatch.llm import quality, toxicity

SCHEMA = "doc_id long, text string, score string, label int"


def made_up(rng, rows, write):
    return [(i, write(rng, i % 3 == 0), "x", int(i % 3 == 0)) for i in range(rows)]


def accuracy(scored, rows):
    found = {r.doc_id: r.score for r in scored.collect()}
    return np.mean([(found[i] >= 0.5) == bool(label) for i, _, _, label in rows])


def test_line_field_finds_bad_lines(spark):
    words = lambda rng, n: " ".join(rng.choice(["river", "stone", "walks", "over"]) for _ in range(n)) + "."
    good = lambda rng: "\n".join(words(rng, rng.randrange(4, 20)) for _ in range(rng.randrange(1, 9)))
    bad = lambda rng: words(rng, 3) + "\n" + "\n".join("@@ | BUY ## | 99" for _ in range(rng.randrange(3, 9)))
    write = lambda rng, label: good(rng) if label else bad(rng)
    train, test = made_up(random.Random(1), 400, write), made_up(random.Random(2), 200, write)
    model = quality.fit_quality(spark.createDataFrame(train, SCHEMA))
    assert accuracy(quality.score_quality(spark.createDataFrame(test, SCHEMA), model), test) > 0.97


def test_forward_backward_equals_all_labellings():
    rng = np.random.default_rng(0)
    unary, stay = rng.normal(size=5), np.array([0.7, 0.2])
    weight = np.zeros((5, 2))
    for labels in np.ndindex(*[2] * 5):
        same = [stay[1 - a] for a, b in zip(labels, labels[1:]) if a == b]
        p = np.exp(sum(unary[i] for i in range(5) if labels[i]) + sum(same))
        for i, label in enumerate(labels):
            weight[i, label] += p
    ahead, behind = quality.forward_backward(unary, np.array([0, 5]), stay)
    assert np.allclose(ahead + behind, np.log(weight[:, 1] / weight[:, 0]))


def test_pairs_of_harmless_terms_are_toxic(spark):
    def write(rng, label):
        filler = [f"w{rng.randrange(3000)}" for _ in range(30)]
        pair = ["zork", "blims"] if label else rng.choice([["zork"], ["blims"], []])
        return " ".join(rng.sample(filler + pair, len(filler) + len(pair)))

    train, test = made_up(random.Random(3), 1500, write), made_up(random.Random(4), 300, write)
    model = toxicity.fit_toxicity(spark.createDataFrame(train, SCHEMA))
    assert accuracy(toxicity.score_toxicity(spark.createDataFrame(test, SCHEMA), model), test) > 0.97


def test_rare_pairs_with_a_common_harmless_term_are_toxic(spark):
    def rows(seed):
        rng, found = random.Random(seed), []
        for i in range(10_000):
            common, other = i < 2000, i < 50 or i >= 9800
            insult = 2000 <= i < 3050
            words = [f"w{rng.randrange(3000)}" for _ in range(20)] + ["zork"] * common + ["blims"] * other + ["gnarfle"] * insult
            found.append((i, " ".join(words), "x", int(i < 50 or insult)))
        return found

    model = toxicity.fit_toxicity(spark.createDataFrame(rows(5), SCHEMA))
    test = rows(6)
    toxic = model.scores(pa.array([text for _, text, *_ in test])) >= toxicity.PREDICT_FROM
    assert np.mean(toxic[:50]) > 0.9 and np.mean(toxic[50:2000]) < 0.01 and np.mean(toxic[9800:]) < 0.1


def test_score_is_the_sum_over_terms_and_pairs():
    rng = np.random.default_rng(2)
    texts = ["a b c", "a a d", "", "c d"]
    owner, terms = toxicity.hashed_terms(pa.array(texts))
    known = np.unique(terms)[::2]
    w, v = rng.normal(size=len(known)), rng.normal(size=(len(known), 3))
    scores = toxicity.FactorizationMachine(0.3, known, w, v).scores(pa.array(texts))
    for i in range(len(texts)):
        own = [k for k, term in enumerate(known) if term in terms[owner == i]]
        raw = 0.3 + sum(w[k] for k in own) + sum(v[a] @ v[b] for a in own for b in own if a < b)
        assert np.isclose(scores[i], 1 / (1 + np.exp(-raw)), atol=1e-6)


def test_all_telling_terms_take_part():
    """Made-up texts, a sixth of them toxic, each of which has one of 600 telling terms."""
    labels = np.array([1.0] * 4800 + [0.0] * 24_000)
    found = [np.array([i % 600] if toxic else [5000 + i % 7], np.uint32) for i, toxic in enumerate(labels)]
    terms = toxicity.fit(found, labels, steps=3).terms
    assert set(range(600)) <= set(terms.tolist())


def test_null_empty_and_unlabelled(spark):
    rows = spark.createDataFrame([(1, None, "x", 1), (2, "", "x", 1), (3, "\n\n", "x", 1)], SCHEMA)
    for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
        model = fit(rows.limit(0))
        assert all(0 <= r.score <= 1 for r in score(rows, model).collect())
        assert score(rows.limit(0), fit(rows)).count() == 0
    assert len(quality.line_signs(pa.array(["a\nb\n", None, ""]))[0]) == 5
