"""Which rows of a table of vectors can be compared, and how tasks read them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, vector: str, length: int | None = None) -> DataFrame:
    """The rows whose vector has entries, all of them finite numbers, and the given length or the table's usual one.

    The usual length is the most frequent one among such vectors, and the larger of two equally frequent ones.
    """
    entry_is_number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    finite = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(F.forall(vector, lambda c: F.coalesce(entry_is_number(c), F.lit(False))))
    if length is None:
        usual = finite.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
        length = usual["length"] if usual else 0
    return finite.where(F.size(vector) == length)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)
