"""Whitening of embeddings: directions without correlation, each with variance 1.

Similarities between raw embeddings are ruled by a few strong directions. Whitening
centres the vectors and rescales their principal components, so that all count alike.

The components come from a QR factorisation of the centred rows, Q R, of which only the
small factor R is ever on the driver. It is found by Cholesky factors of Gram matrices
(shifted CholeskyQR): each pass over the rows sums the products of their dimensions,
factors the sum, and the next pass divides the rows by that factor through a triangular
solve. The first sums carry a small shift, so that nearly dependent dimensions can't
break the factorisation; the later passes remove what it costs in accuracy. R is the
product of all factors, and its singular value decomposition gives the components. This
is more accurate than the eigenvectors of a covariance matrix summed up once.

Vectors count once in the fit, however often they occur, so copies can't bend it.

Defined results: a vector that is null, empty or holds null, NaN or infinite entries takes
no part, nor does one of another length than most. Components without variance are left
out, so there is none for fewer than two different vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.llm.storage import stored

COMPONENTS = 16
#: Passes that orthogonalise the rows: one with the shift that matters, two that refine it.
PASSES = 3


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening. ``components`` has one column per component, the strongest first."""

    count: int
    sums: list  # per dimension, exact for whole-number vectors
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])


def is_finite(vector: Column) -> Column:
    """Whether a vector has entries and all of them are numbers."""
    entry = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, entry), F.lit(False))


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is finite and as long as most of them are (of equally common lengths, the larger)."""
    finite = rows.where(is_finite(F.col(vector_col)))
    lengths = finite.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    most = lengths.first()
    return finite.where(F.size(vector_col) == (most.length if most else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    found = np.empty_like(rows)
    for j in range(len(factor)):
        found[:, j] = (rows[:, j] - found[:, :j] @ factor[:j, j]) / factor[j, j]
    return found


def _gram(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the products of their dimensions, after ``change``.

    A task sends one matrix, row by row; equal rows of all matrices are added in parallel.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = change(_matrix(batch.column(0)))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], ["place", "products"])

    parts = vectors.mapInArrow(partial, "place long, products array<double>")
    sums = parts.groupBy("place").agg(vector_to_array(Summarizer.sum(array_to_vector("products"))).alias("products"))
    return np.array([r.products for r in sums.orderBy("place").collect()])


def fit_whitening(rows: DataFrame, vector_col: str, most: int = COMPONENTS) -> Whitening | None:
    """Fit to the different vectors of ``rows``; None if there is no vector."""
    vectors = stored(rows.select(F.col(vector_col).alias("vector")).distinct())
    totals = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("sum"))
    totals = totals.orderBy("pos").collect()
    if not totals:
        return None
    count, sums = totals[0].n, [t.sum for t in totals]
    mean = np.array([s / count for s in sums])
    size = len(sums)
    tiny = np.finfo(float).eps

    factors: list[np.ndarray] = []

    def orthogonal(batch: np.ndarray) -> np.ndarray:
        batch = batch - mean
        for factor in factors:
            batch = _solve(batch, factor)
        return batch

    gram = _gram(vectors, orthogonal)
    total_variance = float(np.trace(gram)) / count
    composed = np.eye(size)
    if total_variance > 0:
        for step in range(PASSES):
            norm = np.linalg.norm(gram, 2)
            shift = 11 * tiny * norm * (count * size + size * (size + 1) if step == 0 else size)
            factor = np.linalg.cholesky(gram + min(shift, norm / 1000) * np.eye(size)).T
            factors.append(factor)
            composed = factor @ composed
            gram = _gram(vectors, orthogonal)
    # What the last sums still lack of the identity joins the product, also where a dimension has no variance.
    values, turns = np.linalg.eigh(gram)
    last = np.sqrt(np.clip(values, 0, None))[:, None] * turns.T
    _, strengths, directions = np.linalg.svd(last @ composed)
    variances = strengths**2 / count
    # A spread below the rounding of the stored numbers is no variance.
    rounding = size * tiny * (np.abs(mean).max() + total_variance**0.5)
    used = min(most, int(np.sum(variances > rounding**2)))
    components, variances = directions[:used].T, variances[:used]
    error = 0.0
    if used:
        scaled = components / np.sqrt(variances)
        error = float(np.abs(_gram(vectors, lambda batch: (batch - mean) @ scaled) / count - np.eye(used)).max())
    return Whitening(count, sums, components, variances, total_variance, error)


def whiten(rows: DataFrame, vector_col: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Add the whitened vector, one entry per component."""
    mean, scaled = model.mean, model.components / np.sqrt(model.variances)
    schema = pa.list_(pa.float64())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = (_matrix(batch.column(vector_col)) - mean) @ scaled
                yield batch.append_column(pa.field(name, schema), pa.array(values.tolist(), schema))

    result = rows.drop(name)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in result.schema)
    return result.mapInArrow(apply, f"{fields}, `{name}` array<double>")


def whitening_report(rows: DataFrame) -> DataFrame:
    """Whitened components of every usable row of ``vec_id`` and ``vector`` (whole numbers), one per row.

    ``deviation`` is the row's squared distance from the mean, times the squared number of
    fitted vectors: a whole number, so it shows that the sums are exact. It is null beyond 64 bits.
    """
    usable = usable_vectors(rows.select("vec_id", F.col("vector").cast("array<long>").alias("vector")), "vector")
    model = fit_whitening(usable, "vector")
    if model is None or not len(model.variances):
        names = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return rows.sparkSession.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {names}")
    sums = F.array(*(F.lit(s).cast("long") for s in model.sums))
    apart = F.zip_with("vector", sums, lambda x, s: x * model.count - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    whitened = whiten(usable.withColumn("deviation", deviation), "vector", model)
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
