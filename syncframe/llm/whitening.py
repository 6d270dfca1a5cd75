"""Whitening of vectors: uncorrelated components of equal variance, from a distributed covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.llm.eigen import refined_eigenvectors

COMPONENTS = 32
# A component with less than this share of the largest variance is rounding, and can't be scaled to 1.
MIN_VARIANCE = 1e-13

_OUTPUT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


@dataclass
class Whitening:
    """What all vectors of one length share: their number and sums, and the directions to project on."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray | None = None
    explained: np.ndarray | None = None
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean, without rounding before the division."""
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.scaled


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the rows whose vector and all its entries are finite numbers."""
    vectors = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, up to ``components``, by falling variance.

    ``vectors`` has vec_id and ``fixed``, an array of whole numbers: embeddings in
    fixed point, so that sums are exact in any order of rows. The columns returned:

    * ``n``: the number of vectors, repeated rows included;
    * ``deviation``: the squared distance from the mean, times n², exact; null if that passes 64 bits;
    * ``whitened``: the vector less the mean along the component, over its standard deviation;
    * ``explained``: the component's share of the total variance;
    * ``identity_error``: how far the covariance of all whitened vectors is from the identity, at most.

    The sums, the covariance and the check are passes over all rows; every task
    sends sums only, and the driver holds nothing but matrices of one row and column per
    dimension. Components without variance are left out, as are null vectors,
    those with null entries and those without any. Vectors of different
    lengths are whitened apart. An empty table gives no rows.
    """
    rows = vectors.select("vec_id", "fixed").where("size(fixed) > 0 and forall(fixed, x -> x is not null)")
    fits = {}
    for length, (total,) in _summed(rows, lambda x: np.column_stack([x, np.ones(len(x), np.int64)]).sum(axis=0, keepdims=True), "bigint").items():
        fits[length] = Whitening(int(total[-1]), total[:-1])
    for length, covariance in _covariances(rows, fits, Whitening.centred).items():
        values, directions = refined_eigenvectors(covariance)
        used = int((values[:components] > MIN_VARIANCE * values[0]).sum()) if values[0] > 0 else 0
        fits[length].scaled = directions[:, :used] / np.sqrt(values[:used])
        fits[length].explained = values[:used] / np.trace(covariance) if used else values[:0]
    for length, covariance in _covariances(rows, fits, Whitening.whitened).items():
        fits[length].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return rows.mapInArrow(lambda batches: _projected(batches, fits), _OUTPUT)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(ids, matrix) of the vectors in a batch, one matrix per length."""
    for batch in batches:
        lists = batch.column("fixed")
        lengths = np.diff(lists.offsets.to_numpy())
        for length in np.unique(lengths):
            part = pa.array(lengths == length)
            yield batch.column("vec_id").filter(part), lists.filter(part).flatten().to_numpy().reshape(-1, length)


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """For each length of vectors, the sum over all of them of a matrix that ``of`` computes from many at once.

    A task adds up its own rows first. The sums of all tasks are then dealt by
    matrix row, so that no task holds more than its rows of the result.
    """
    schema = f"length int, place int, total array<{kind}>"

    def packed(totals: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        if totals:
            keys = np.array(list(totals), np.int32)
            yield pa.record_batch([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(list(totals.values()))], ["length", "place", "total"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for _, x in _by_length(batches):
            sums[x.shape[1]] = sums.get(x.shape[1], 0) + of(x)
        yield from packed({(length, place): row for length, matrix in sums.items() for place, row in enumerate(matrix)})

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for length, place, total in zip(batch.column("length").to_pylist(), batch.column("place").to_pylist(), batch.column("total")):
                totals[length, place] = totals.get((length, place), 0) + total.values.to_numpy()
        yield from packed(totals)

    found: dict[int, dict[int, list]] = {}
    for row in rows.mapInArrow(partial, schema).repartition("length", "place").mapInArrow(combined, schema).collect():
        found.setdefault(row["length"], {})[row["place"]] = row["total"]
    return {length: np.array([rows[place] for place in sorted(rows)]) for length, rows in found.items()}


def _covariances(rows: DataFrame, fits: dict[int, Whitening], of: Callable[[Whitening, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each length, the covariance of what ``of`` makes of the vectors, whose mean it must have taken off."""

    def products(x: np.ndarray) -> np.ndarray:
        y = of(fits[x.shape[1]], x)
        return y.T @ y

    return {length: total / fits[length].n for length, total in _summed(rows, products, "double").items()}


def _deviations(fit: Whitening, x: np.ndarray) -> pa.Array:
    off = fit.n * x - fit.sums
    fits_long = (off.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
    return pa.array(np.where(fits_long[:, None], off, 0).__pow__(2).sum(axis=1), mask=~fits_long)


def _projected(batches: Iterator[pa.RecordBatch], fits: dict[int, Whitening]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _OUTPUT.split(", ")]
    for ids, x in _by_length(batches):
        fit = fits[x.shape[1]]
        rows, used = len(x), fit.scaled.shape[1]
        each = pa.array(np.repeat(np.arange(rows), used))
        columns = [
            ids.take(each),
            pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), rows)),
            pa.array(np.full(rows * used, fit.n)),
            _deviations(fit, x).take(each),
            pa.array(fit.whitened(x).ravel()),
            pa.array(np.tile(fit.explained, rows)),
            pa.array(np.full(rows * used, fit.identity_error, float)),
        ]
        yield pa.record_batch(columns, names)
