"""Whitening of embeddings from an exact covariance.

Entries are rounded down to whole steps. Each block of rows is turned into bit
planes: for every dimension and bit, one long run of bits across the rows. The
number of rows where two planes are both set, weighted by the planes' bits, gives
the cross-products without rounding. They are added up over all tasks as whole
numbers and centred as whole numbers, so neither the order of the rows nor their
number costs any precision before the eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloader.llm.frames import without
from lakeloader.llm.vectors import as_matrix, finite_vectors

STEPS = 64
MOST_COMPONENTS = 32
BLOCK_ROWS = 2**16
# Larger entries count as this many steps, so that every entry fits a 64-bit integer.
MOST_STEPS = 2**61
LIMB_BITS = 40
LIMBS = 5


def to_steps(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole numbers of ``1 / STEPS``, rounded down."""
    return np.clip(np.floor(STEPS * vectors), -MOST_STEPS, MOST_STEPS).astype(np.int64)


def bit_planes(shifted: np.ndarray) -> np.ndarray:
    """Bit ``b`` of column ``i`` of non-negative integers, packed across the rows into the words ``[b, i]``."""
    bits = max(1, int(shifted.max()).bit_length())
    rows, columns = shifted.shape
    planes = np.zeros((bits, columns, -(-rows // 64) * 8), np.uint8)
    across = np.ascontiguousarray(shifted.T)
    for bit in range(bits):
        planes[bit, :, : -(-rows // 8)] = np.packbits((across >> np.uint64(bit)) & np.uint64(1) != 0, axis=1)
    return planes.view(np.uint64)


def cross_products(steps: np.ndarray) -> np.ndarray:
    """``A.T @ A`` in Python integers, where ``A`` is the block of rows with a last column of ones."""
    low = steps.min(axis=0)
    planes = bit_planes((steps - low).astype(np.uint64))
    bits, columns, _ = planes.shape
    size = columns + 1
    found = np.zeros((size, size), object)
    for a in range(bits):
        found[:columns, columns] += np.bitwise_count(planes[a]).sum(axis=1, dtype=np.int64).astype(object) << a
        for b in range(a, bits):
            common = np.array([np.bitwise_count(planes[a, i] & planes[b]).sum(axis=1, dtype=np.int64) for i in range(columns)]).astype(object)
            found[:columns, :columns] += (common if a == b else common + common.T) << (a + b)
    low, sums, rows = low.astype(object), found[:columns, columns], len(steps)
    found[:columns, :columns] += np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    found[:columns, columns] = found[columns, :columns] = sums + rows * low
    found[columns, columns] = rows
    return found


def _moments(vectors: DataFrame) -> np.ndarray | None:
    """The cross-products over all rows of a one-column frame; None without rows. Tasks send one number a pair of dimensions, cut into limbs."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                found = cross_products(to_steps(as_matrix(batch.column(0).slice(at, BLOCK_ROWS))))
                total = found if total is None else total + found
        if total is None:
            return
        i, j = np.triu_indices(len(total))
        rest = total[i, j]
        for limb in range(LIMBS):
            value = rest & (2**LIMB_BITS - 1) if limb < LIMBS - 1 else rest
            rest = rest >> LIMB_BITS
            some = value != 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(i[some].astype(np.int32)), pa.array(j[some].astype(np.int32)), pa.array(np.full(some.sum(), limb, np.int32)), pa.array(value[some].astype(np.int64))],
                ["i", "j", "limb", "value"],
            )

    rows = vectors.mapInArrow(scatter, "i int, j int, limb int, value long").groupBy("i", "j", "limb").agg(F.sum("value").alias("value")).collect()
    if not rows:
        return None
    size = max(row["j"] for row in rows) + 1
    found = np.zeros((size, size), object)
    for row in rows:
        found[row["i"], row["j"]] += row["value"] << (LIMB_BITS * row["limb"])
    return found + np.triu(found, 1).T


@dataclass(frozen=True)
class Whitening:
    """What whitening a table needs: row count, sums of steps, and the strongest components with their variances."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors' whitened coordinates; a component without variance has none (NaN)."""
        mean = np.array([s / self.n for s in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, (to_steps(vectors) - mean) @ self.components / np.sqrt(self.variances), np.nan)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Per vector the sum of ``(n * x - sum of x) ** 2`` over its dimensions, exactly; None if it exceeds 64 bits."""
        steps, sums = to_steps(vectors), np.array(self.sums, object)
        reach = max(abs(self.n * int(end) - s) for ends in (steps.min(axis=0), steps.max(axis=0)) for end, s in zip(ends, self.sums)) if len(steps) else 0
        if reach * reach * len(self.sums) < 2**63:
            return ((self.n * steps - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * steps.astype(object) - sums) ** 2).sum(axis=1)
        return [int(value) if value < 2**63 else None for value in exact]


def fit_whitening(rows: DataFrame, vector: str = "embedding", most_components: int = MOST_COMPONENTS) -> Whitening | None:
    """The whitening of all usable vectors of a table; None if there are none.

    Only sums over all rows reach the driver, one for each pair of dimensions.
    """
    moments = _moments(finite_vectors(rows, vector).select(vector))
    if moments is None:
        return None
    n, sums = moments[-1, -1], moments[:-1, -1]
    centred = n * moments[:-1, :-1] - np.outer(sums, sums)
    covariance = np.array([[value / (n * n) for value in row] for row in centred], float)
    values, columns = np.linalg.eigh(covariance)
    values, columns = values[::-1], columns[:, ::-1]
    trace = np.trace(covariance)
    real = values > trace * len(values) * np.finfo(float).eps
    values = np.where(real, values, 0.0)[:most_components]
    explained = values / trace if trace > 0 else np.zeros(len(values))
    return Whitening(int(n), tuple(int(s) for s in sums), columns[:, :most_components].copy(), values, explained)


def whiten(rows: DataFrame, whitening: Whitening, vector: str = "embedding") -> DataFrame:
    """The usable rows with ``whitened`` (one value a component) and ``deviation`` added or replaced.

    Rows whose vector is NULL, empty, of an unusual length, or holds a NULL or
    non-finite entry are left out. ``whitened`` is NULL in components along which
    the table does not vary; ``deviation`` is NULL where it exceeds 64 bits.
    """

    @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def apply(vectors: pa.Array) -> pa.Array:
        found = as_matrix(vectors)
        if not len(found):
            return pa.array([], pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())]))
        values = whitening.project(found)
        flat = pa.array(values.ravel(), mask=np.isnan(values).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), flat)
        return pa.StructArray.from_arrays([lists, pa.array(whitening.deviations(found), pa.int64())], ["whitened", "deviation"])

    usable = finite_vectors(rows, vector)
    rest = without(usable, ["whitened", "deviation"])
    found = usable.select(F.struct(*[rest[f"`{c}`"] for c in rest.columns]).alias("row"), apply(F.col(vector)).alias("found"))
    return found.select("row.*", "found.whitened", "found.deviation")


def identity_error(rows: DataFrame, whitening: Whitening, vector: str = "embedding") -> float:
    """The largest entry, in absolute value, of the whitened rows' covariance minus the identity, measured on all usable rows."""
    varied = whitening.variances > 0
    size = int(varied.sum())

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            values = whitening.project(as_matrix(batch.column(0)))[:, varied]
            total[:size] += values.T @ values
            total[size] += values.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["at", "value"])

    if not size:
        return 0.0
    sums = finite_vectors(rows, vector).select(vector).mapInArrow(multiply, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
    found = np.array([value for _, value in sorted(map(tuple, sums))]).reshape(size + 1, size) / whitening.n
    return float(np.abs(found[:size] - np.outer(found[size], found[size]) - np.eye(size)).max())
