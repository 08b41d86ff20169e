"""Document quality from lines labelled by a conditional random field.

Every line of a text is good or bad. A linear-chain conditional random field reads
the signs of a line and of its neighbours (lengths, shares of capitals, digits and
symbols, repeated words and lines) and how labels follow each other. The forward-
backward pass gives each line's chance of being good; their mean, weighted by
length, is the document's, and a last curve turns it into the score.

Labels exist for documents only. A document's label is first taken for all of its
lines; then lines of bad documents that look good are relabelled and the field is
fitted to those labels.

Defined results: a null or empty text is one empty line; without labels of both
kinds every score is the share of label 1 (1 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulebatch.llm.samples import id_remainder, labelled_sample
from rulebatch.llm.words import between_blanks, slices, split_words, text_bytes

TRAIN_ROWS = 10_000
PREDICT_FROM = 0.3
SIGNS = 12


def _table(characters: str) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(characters.encode())] = True
    return flags


_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _table("0123456789")
_STOPS = _table(".,;:!?'\"()-")
_SYMBOLS = _table("#$%&*+/<=>@[\\]^_`{|}~")
_BLANKS = ~between_blanks()


def line_signs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signs of every line, the lines' lengths in bytes, and the first line of each text."""
    data, limits = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(limits, breaks, side="right") - 1
    text = np.concatenate([np.arange(len(texts)), owner])
    starts = np.concatenate([limits[:-1], breaks + 1])
    ends = np.concatenate([breaks, limits[1:]])
    end_text = np.concatenate([owner, np.arange(len(texts))])
    order, end_order = np.lexsort((starts, text)), np.lexsort((ends, end_text))
    starts, ends, text = starts[order], ends[end_order], text[order]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    size = (ends - starts).astype(float)

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags[data], dtype=np.int64)])
        return (sums[ends] - sums[starts]) / np.maximum(size, 1)

    words = split_words(texts, between_blanks())
    before, after = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    count = (after - before).astype(float)
    repeats = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    same = words.hashes[1:] == words.hashes[:-1]
    same[1:] |= words.hashes[2:][: len(same) - 1] == words.hashes[: max(len(same) - 1, 0)]
    repeats[2:] = np.cumsum(same)
    repeated = np.maximum(repeats[after] - repeats[np.minimum(before + 1, after)], 0)
    content = np.concatenate([[0], np.cumsum(words.hashes)]).astype(np.uint64)
    content = content[after] - content[before]
    again = np.zeros(len(starts))
    again[1:] = (content[1:] == content[:-1]) & (count[1:] > 0) & (text[1:] == text[:-1])
    last = data[np.maximum(ends - 1, 0)] if len(data) else np.zeros(len(ends), np.uint8)
    signs = np.stack(
        [
            np.ones(len(starts)),
            np.log1p(size) / 5,
            np.log1p(count) / 3,
            share(_CAPITALS) * 5,
            share(_DIGITS) * 5,
            share(_STOPS) * 5,
            share(_SYMBOLS) * 10,
            share(_BLANKS) * 5,
            repeated / np.maximum(count, 1) * 3,
            again,
            ((size > 0) & _STOPS[last]).astype(float),
            np.minimum(size / np.maximum(count, 1), 50) / 10,
        ],
        axis=1,
    )
    return signs, size, first


def with_neighbours(signs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's signs, then those of the line before and after it in the same text."""
    before, after = np.zeros_like(signs), np.zeros_like(signs)
    before[1:], after[:-1] = signs[:-1], signs[1:]
    if len(signs):
        before[first[:-1]] = 0
        after[first[1:] - 1] = 0
    return np.concatenate([signs, before, after], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _passed(x: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Log odds of a label after one transition; ``stay`` rewards good-good and bad-bad."""
    x = np.clip(x, -40, 40)
    return np.logaddexp(x + stay[0], 0) - np.logaddexp(x, stay[1])


def forward_backward(unary: np.ndarray, first: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of good by the lines up to each one, and by those after it.

    All texts advance together, the longest ones alone at the end.
    """
    ahead, behind = unary.copy(), np.zeros(len(unary))
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, ends, lengths = first[:-1][order], first[1:][order] - 1, lengths[order]
    for step in range(1, int(lengths[0]) if len(lengths) else 0):
        active = int(np.searchsorted(-lengths, -step, side="left"))
        at = starts[:active] + step
        ahead[at] += _passed(ahead[at - 1], stay)
        at = ends[:active] - step
        behind[at] = _passed(unary[at + 1] + behind[at + 1], stay)
    return ahead, behind


@dataclass
class LineField:
    weights: np.ndarray
    stay: np.ndarray
    slope: float
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        signs, size, first = line_signs(texts)
        return self.score_lines(with_neighbours(signs, first), size, first)

    def good_share(self, signs: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        ahead, behind = forward_backward(signs @ self.weights, first, self.stay)
        weight = size + 1
        total = np.add.reduceat(_sigmoid(ahead + behind) * weight, first[:-1]) if len(size) else np.zeros(0)
        return total / np.add.reduceat(weight, first[:-1]) if len(size) else total

    def score_lines(self, signs: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.good_share(signs, size, first) + self.shift)


def _adam(params: list[np.ndarray], slopes, steps: int, rate: float) -> None:
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        for p, g, (m, s) in zip(params, slopes(*params), moments):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)


def fit(signs: np.ndarray, size: np.ndarray, first: np.ndarray, labels: np.ndarray) -> LineField:
    """Fit to texts given by their lines' signs and a label for each text."""
    share = labels.mean() if len(labels) else 1.0
    shift = float(np.log((share + 1e-9) / (1 - share + 1e-9)))
    field = LineField(np.zeros(SIGNS * 3), np.zeros(2), 0.0, shift)
    if share in (0.0, 1.0):
        return field
    x = with_neighbours(signs, first)
    text = np.repeat(np.arange(len(labels)), np.diff(first))
    # Each text weighs as much as its label's share asks for, however many lines it has.
    weight = (size + 1) / np.add.reduceat(size + 1, first[:-1])[text]
    weight *= np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))[text]
    weight /= weight.sum()
    lines = labels[text].astype(float)

    def by_line(w):
        return [x.T @ (weight * (_sigmoid(x @ w) - lines)) + 1e-5 * w]

    weights = field.weights
    _adam([weights], by_line, 400, 0.1)
    lines = np.where((labels[text] == 0) & (x @ weights > 0), 1.0, lines)

    inner = np.ones(len(size), dtype=bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    good, was_good = lines[at], lines[at - 1]

    def by_field(w, stay):
        unary = x @ w
        ahead, behind = forward_backward(unary, first, stay)
        slope = x.T @ (weight * (_sigmoid(ahead + behind) - lines)) + 1e-5 * w
        before, now = ahead[at - 1], unary[at] + behind[at]
        joint = np.stack([before + stay[0] + now, stay[1] + 0 * now, before, now])
        joint = np.exp(joint - joint.max(axis=0))
        joint /= joint.sum(axis=0)
        kept = [joint[0] - good * was_good, joint[1] - (1 - good) * (1 - was_good)]
        return [slope, np.array([(weight[at] * k).sum() for k in kept]) + 1e-3 * stay]

    _adam([weights, field.stay], by_field, 100, 0.03)

    good = field.good_share(x, size, first)
    curve = [np.array([4.0, -2.0])]

    def by_text(c):
        error = (_sigmoid(c[0] * good + c[1]) - labels) / len(labels)
        return [np.array([(error * good).sum(), error.sum()]) + 1e-5 * c]

    _adam(curve, by_text, 1500, 0.05)
    field.slope, field.shift = map(float, curve[0])
    return field


def fit_quality(sample: DataFrame, text_col: str = "text") -> LineField:
    """Fit on ``sample``, a bounded table with ``label``; only line signs reach the driver."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            signs, size, first = line_signs(batch.column(0))
            flat = np.concatenate([signs[:, 1:], size[:, None]], axis=1).astype(np.float32).ravel()
            limits = pa.array((first * SIGNS).astype(np.int32))
            lists = pa.ListArray.from_arrays(limits, pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column(1), lists], ["label", "lines"])

    rows = sample.select(F.col(text_col).cast("string"), "label").mapInArrow(gather, "label int, lines array<float>").toArrow()
    lines = [x.values.to_numpy().reshape(-1, SIGNS) for x in rows.column("lines")]
    first = np.cumsum([0] + [len(x) for x in lines])
    flat = np.concatenate(lines).astype(float) if lines else np.zeros((0, SIGNS))
    signs = np.concatenate([np.ones((len(flat), 1)), flat[:, :-1]], axis=1)
    return fit(signs, flat[:, -1], first, rows.column("label").to_numpy())


def score_quality(docs: DataFrame, model: LineField, text_col: str = "text") -> DataFrame:
    """Add ``score`` from 0 (bad) to 1 (good) to each row."""
    docs = docs.drop("score")
    place = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place):
            scores = pa.array(model.scores(batch.column(place)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], schema.names)

    return docs.mapInArrow(score, schema)


def learn_quality(docs: DataFrame, labels: DataFrame) -> LineField:
    """The model of documents' quality labels, a fifth of which is held out for testing."""
    usable = id_remainder("doc_id", 5) != 0
    return fit_quality(labelled_sample(docs, labels, "doc_id", "quality", usable, TRAIN_ROWS))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    held_out = id_remainder("doc_id", 5) == 0
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted")
    )
