"""Toxicity by a factorization machine over hashed terms.

A text is the set of its terms: its words and their beginnings, hashed to 32 bits.
The model adds a weight for each term and the product of two short vectors for each
pair of terms. Pairs matter where two terms are harmless alone, such as an insult
and the mention of a group, which a sum of single weights can't tell.

Terms that differ clearly between the two labels in the sample take part, alone or
next to another term: a common word may be harmless everywhere but beside one other.
Such pairs are looked for where a first fit on single terms leaves toxic texts unclear.
All other terms have no weight, so a long text is not judged by its length. The model is
fitted on a bounded sample and has a fixed size; scoring runs over the texts where
they lie.

Defined results: a null or empty text has no term and gets the score of such;
without labels of both kinds every score is the share of label 1 (0 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulebatch.llm.samples import id_remainder, labelled_sample
from rulebatch.llm.words import letters_and_digits, mix, slices, split_words

#: A word counts whole and by its first bytes, which inflected forms share.
BEGINNINGS = (None, 4, 6, 8)
TRAIN_ROWS = 10_000
FACTORS = 8
#: Chi-squared value from which a term takes part; chance passes it once in millions.
CLEAR = 28.0
LEAST_TEXTS = 4
#: Likelihood (as a negative logarithm) of a pair's labels by chance from which its terms take part;
#: among the tens of millions of pairs of a sample none should pass by chance.
PAIR_CLEAR = 25.0
#: Score from which a toxic text needs no further terms.
EXPLAINED = 0.9
PREDICT_FROM = 0.3


def hashed_terms(texts: pa.Array, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text number and hashed term, in order; only terms in ``among``, if given."""
    texts = pc.utf8_lower(texts)
    pairs = []
    for kind, first_bytes in enumerate(BEGINNINGS):
        words = split_words(texts, letters_and_digits(), first_bytes)
        owner = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts())
        term = mix(words.hashes + np.uint64(kind)) >> np.uint64(32)
        if among is not None:
            known = among[np.minimum(np.searchsorted(among, term), len(among) - 1)] == term
            owner, term = owner[known], term[known]
        pairs.append((owner << np.uint64(32)) | term)
    pairs = np.unique(np.concatenate(pairs))
    return (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)


@dataclass
class FactorizationMachine:
    """``terms`` are in order; ``weights`` and ``factors`` have a row for each."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        n = len(texts)
        total = np.full(n, self.bias)
        if len(self.terms):
            owner, term = hashed_terms(texts, self.terms.astype(np.uint64))
            place = np.searchsorted(self.terms, term)
            total += np.bincount(owner, self.weights[place], n)
            for factor in self.factors.T:
                sums = np.bincount(owner, factor[place], n)
                total += (sums**2 - np.bincount(owner, factor[place] ** 2, n)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _counts(found: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms in order, and how many texts and toxic texts have each."""
    terms, counts = np.unique(np.concatenate(found), return_counts=True)
    both = np.zeros(len(terms))
    toxic, times = np.unique(np.concatenate([x for x, label in zip(found, labels) if label]), return_counts=True)
    both[np.searchsorted(terms, toxic)] = times
    return terms, counts, both


def _columns(place: np.ndarray, row: np.ndarray, first: int, last: int, rows: int) -> np.ndarray:
    """Which rows have the terms ``first`` to ``last``, from pairs of term and row in order."""
    a, b = np.searchsorted(place, (first, last))
    x = np.zeros((rows, last - first), dtype=np.float32)
    x[row[a:b], place[a:b] - first] = 1
    return x


def paired_terms(found: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Terms that are clearly more toxic together than each is alone, clearest pairs first.

    A pair's toxic texts also count for its terms, so one term of each pair is at least
    a little more toxic than the average; only pairs with such a term are looked at.
    """
    if not labels.any():
        return np.zeros(0, np.uint32)
    share, width = labels.mean(), 1024
    terms, counts, toxic = _counts(found, labels)
    able = np.flatnonzero(-toxic * np.log(share) >= PAIR_CLEAR)
    counts, toxic = counts[able], toxic[able]
    rate = np.maximum(toxic / counts, share)
    raised = toxic - counts * share >= 2 * np.sqrt(counts * share * (1 - share))
    order = np.argsort(~raised, kind="stable")
    able, counts, rate = able[order], counts[order], rate[order]
    number = np.full(len(terms), -1, dtype=np.int32)
    number[able] = np.arange(len(able))
    kept = [own[own >= 0] for own in (number[np.searchsorted(terms, x)] for x in found)] if len(able) else []
    if not kept:
        return np.zeros(0, np.uint32)
    row = np.repeat(np.arange(len(found), dtype=np.int32), [len(x) for x in kept])
    place = np.concatenate(kept)
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    is_toxic = labels > 0
    pairs = [np.zeros((3, 0))]
    for a in range(0, int(raised.sum()), width):
        until = min(a + width, int(raised.sum()))
        left = _columns(place, row, a, until, len(found)).T.copy()
        left_toxic = left[:, is_toxic]
        for b in range(a, len(able), width):
            right = _columns(place, row, b, min(b + width, len(able)), len(found))
            both = left_toxic @ right[is_toxic]
            alone = np.maximum(rate[a:until, None], rate[None, b : b + width])
            i, j = np.nonzero(-both * np.log(alone) >= PAIR_CLEAR)
            if not len(i):
                continue
            n, t, alone = (left @ right)[i, j].astype(float), both[i, j].astype(float), alone[i, j]
            harmless = n - t
            clear = t * np.log(t / n / alone) + harmless * np.log(np.maximum(harmless, 1e-9) / n / (1 - alone + 1e-9))
            good = (t > n * alone) & (clear >= PAIR_CLEAR)
            pairs.append(np.stack([clear[good], i[good] + a, j[good] + b]))
    clear, a, b = np.concatenate(pairs, axis=1)
    chosen = np.stack([a, b], axis=1)[np.argsort(-clear, kind="stable")].astype(int).ravel()
    _, first = np.unique(chosen, return_index=True)
    return terms[able[chosen[np.sort(first)]]]


def fit(found: list[np.ndarray], labels: np.ndarray, steps: int = 200) -> FactorizationMachine:
    """Fit by Adam over the whole sample; ``found`` has the distinct terms of each text."""
    share = labels.mean() if len(labels) else 0.0
    bias = float(np.log((share + 1e-9) / (1 - share + 1e-9)))
    if share in (0.0, 1.0):
        return FactorizationMachine(bias, np.zeros(0, np.uint32), np.zeros(0), np.zeros((0, FACTORS)))
    terms, with_term, both = _counts(found, labels)
    spread = with_term * share * (1 - share) * (1 - with_term / len(labels)) + 1e-9
    clear = np.where(with_term >= LEAST_TEXTS, (both - with_term * share) ** 2 / spread, 0)
    terms = terms[clear >= CLEAR]
    model, scores = _fit_terms(found, labels, terms, bias, steps)
    unclear = np.flatnonzero((labels == 0) | (scores < EXPLAINED))
    paired = paired_terms([found[i] for i in unclear], labels[unclear])
    paired = paired[~np.isin(paired, terms)]
    if len(paired):
        model, _ = _fit_terms(found, labels, np.union1d(terms, paired), bias, steps)
    return model


def _fit_terms(
    found: list[np.ndarray], labels: np.ndarray, terms: np.ndarray, bias: float, steps: int
) -> tuple[FactorizationMachine, np.ndarray]:
    """The machine over ``terms`` and its score of each text.

    Only the terms that a text has are kept, so memory grows with them and not with all terms.
    """
    own = [np.flatnonzero(np.isin(terms, x, assume_unique=True)) for x in found]
    row, place = np.repeat(np.arange(len(found)), [len(x) for x in own]), np.concatenate([*own, np.zeros(0, int)]).astype(int)
    filled, row_starts = np.unique(row, return_index=True)
    by_term = np.argsort(place, kind="stable")
    used, term_starts = np.unique(place[by_term], return_index=True)

    def over_terms(values: np.ndarray) -> np.ndarray:
        """For each text the sum of its terms' values."""
        total = np.zeros((len(found), values.shape[1]), np.float32)
        if len(filled):
            total[filled] = np.add.reduceat(values[place], row_starts, axis=0)
        return total

    def over_texts(values: np.ndarray) -> np.ndarray:
        """For each term the sum of its texts' values."""
        total = np.zeros((len(terms), values.shape[1]), np.float32)
        if len(used):
            total[used] = np.add.reduceat(values[row[by_term]], term_starts, axis=0)
        return total

    def raw_scores(b: np.ndarray, w: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = over_terms(np.column_stack([w, (v**2).sum(axis=1), v]))
        sums = parts[:, 2:]
        return b + parts[:, 0] + ((sums**2).sum(axis=1) - parts[:, 1]) / 2, sums

    rng = np.random.default_rng(0)
    params = [np.array([bias]), np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), FACTORS))]
    params = [p.astype(np.float32) for p in params]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        b, w, v = params
        score, sums = raw_scores(b, w, v)
        error = ((1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / len(labels)).astype(np.float32)
        slope = over_texts(np.column_stack([error, error[:, None] * sums]))
        pull = slope[:, 1:] - v * slope[:, :1]
        slopes = [np.array([error.sum()]), slope[:, 0] + 1e-5 * w, pull + 1e-5 * v]
        for p, g, (m, s) in zip(params, slopes, moments):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    b, w, v = params
    score, _ = raw_scores(b, w, v)
    return FactorizationMachine(float(b[0]), terms, w, v), 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_toxicity(sample: DataFrame, text_col: str = "text") -> FactorizationMachine:
    """Fit on ``sample``, a bounded table with ``label``; only hashed terms reach the driver."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            owner, terms = hashed_terms(batch.column(0))
            limits = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(limits), pa.array(terms.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(1), lists], ["label", "terms"])

    rows = sample.select(F.col(text_col).cast("string"), "label").mapInArrow(gather, "label int, terms array<int>").toArrow()
    found = [x.values.to_numpy().view(np.uint32) for x in rows.column("terms")]
    return fit(found, rows.column("label").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """Add ``score`` from 0 to 1 to each row."""
    docs = docs.drop("score")
    place = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place):
            scores = pa.array(model.scores(batch.column(place)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], schema.names)

    return docs.mapInArrow(score, schema)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labels is held out for testing."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = id_remainder("doc_id", 4) == 2
    model = fit_toxicity(labelled_sample(docs, labels, "doc_id", "toxic", ~held_out, TRAIN_ROWS))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted")
    )
