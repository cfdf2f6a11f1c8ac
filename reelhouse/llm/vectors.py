"""Embedding vectors as whole numbers, so that scores and distances are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sums of squares below this keep every score, distance and percentage of them within 64 bits.
LARGEST_SQUARE = 2.0**55


def whole_vectors(rows: DataFrame, key: Column, vector: Column, scale: int, **more: Column) -> DataFrame:
    """``rows`` as ``id``, ``vector`` (each component times ``scale``, rounded down) and the columns in ``more``.

    Left out are rows without a key or a vector, and those with a component
    that is null, NaN or infinite. So are vectors of another length than that of
    the smallest id, and ones too large for exact sums in 64 bits.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, 2.0))
    kept = (
        rows.where(key.isNotNull() & vector.isNotNull() & finite & (square < LARGEST_SQUARE))
        .select(key.alias("id"), whole.alias("vector"), *[c.alias(name) for name, c in more.items()])
    )
    first = kept.agg(F.min_by(F.size("vector"), "id")).first()[0]
    return kept.where(F.size("vector") == F.lit(first))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of whole vectors as a matrix with a row for each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = np.asarray(column.flatten()).astype(np.int64)
    return flat.reshape(len(column), len(flat) // len(column) if len(column) else 0)
