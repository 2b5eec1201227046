"""Vectors as whole numbers, so that distances, sums and ties are exact on every machine."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Components further from 0 than this, after scaling, count as this; squared distances then fit in 64 bits.
LARGEST = 1 << 27


def whole_vectors(df: DataFrame, dims: int, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` and ``units``: floor(256 * x) of each component x.

    Rows whose vector is null, has other than ``dims`` components, or holds a null, NaN or
    infinite component are left out.
    """
    x = F.col(vector).cast("array<double>")
    complete = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    scaled = F.transform(x, lambda c: F.floor(F.greatest(F.least(SCALE * c, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return df.where((F.size(x) == dims) & complete).select(*(keep or []), scaled.alias("units"))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centre."""
    largest = max(np.abs(points).max(initial=0), np.abs(centres).max(initial=0))
    if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53:  # every step is exact in doubles
        p, c = points.astype(np.float64), centres.astype(np.float64)
        return ((p * p).sum(1)[:, None] - 2 * (p @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(1) for c in centres], 1)


def summed(df: DataFrame, shape: tuple[int, ...], add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """Totals of ``shape`` over all rows: ``add`` adds a batch to them.

    Each task sends its own totals once, so no more than tasks times cells are exchanged.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            add(totals, batch)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(totals.ravel()[at], pa.int64())], ["cell", "total"])

    totals = np.zeros(shape, np.int64)
    for cell, total in df.mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        totals.flat[cell] = total
    return totals


def digest(numbers: np.ndarray) -> str:
    """SHA-256, in hex, of whole numbers written in decimal with commas between them."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()
