"""Vectors compressed to one byte for each part, with codebooks found by ball k-means.

Vectors are cut into equal parts, and each part position has its own codebook.  The parts
that an entry stands for form a ball around it.  When entries move, a part at distance ``d``
from its entry can only be nearer to entries within ``2 d`` of that one.  So:

* a ball's radius names its neighbour entries; a ball without any is left alone;
* a part in the stable core, nearer to its entry than half the way to the first neighbour, is left alone;
* any other part lies in a ring between two such half-ways, and is compared with the neighbours inside it.

All comparisons are between whole numbers, so the codes equal those of a full search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstore.llm import vectors
from dimstore.session import saved_table


def neighbours(codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of each part position, the other entries nearest first, and their squared distances."""
    parts, size, _ = codebooks.shape
    gaps = np.stack([vectors.squared_distances(book, book) for book in codebooks])
    gaps[:, range(size), range(size)] = -1  # the entry itself comes first and is cut off
    order = np.argsort(gaps, 2, kind="stable")[:, :, 1:]
    return order.reshape(parts * size, size - 1), np.take_along_axis(gaps, order, 2).reshape(parts * size, size - 1)


def reassign(points: np.ndarray, codebooks: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry for each part of each point, and its squared distance; ties go to the lower index.

    ``codes`` are the entries whose balls hold the parts now.
    """
    parts, size, width = codebooks.shape
    order, gaps = neighbours(codebooks)
    flat, entries = points.reshape(-1, width), codebooks.reshape(-1, width)
    first = np.tile(np.arange(parts) * size, len(points))  # where each part's codebook begins
    ball = first + codes.ravel()
    own = ((flat - entries[ball]) ** 2).sum(1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, ball, own)
    reached = (gaps <= 4 * radius[:, None]).sum(1)
    best, distance = codes.ravel().astype(np.int64), own.copy()
    active = np.flatnonzero(reached[ball])
    for ring in range(reached.max(initial=0)):
        active = active[gaps[ball[active], ring] <= 4 * own[active]]
        rival = order[ball[active], ring]
        away = ((flat[active] - entries[first[active] + rival]) ** 2).sum(1)
        nearer = (away < distance[active]) | (away == distance[active]) & (rival < best[active])
        best[active[nearer]], distance[active[nearer]] = rival[nearer], away[nearer]
    return best.reshape(codes.shape), distance.reshape(codes.shape)


def _recoded(state: DataFrame, codebooks: np.ndarray) -> DataFrame:
    parts, _, width = codebooks.shape
    names = state.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            points = vectors.matrix(columns["units"], parts * width).reshape(-1, parts, width)
            codes = np.frombuffer(b"".join(columns["code"].to_pylist()), np.uint8).reshape(-1, parts)
            codes, distance = reassign(points, codebooks, codes)
            columns["code"] = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            columns["error"] = pa.array(distance.sum(1), pa.int64())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return state.mapInArrow(run, state.schema)


def _means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floor of its parts' mean; unused entries stay."""
    parts, size, width = codebooks.shape

    def add(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        points = vectors.matrix(batch.column(0), parts * width).reshape(-1, parts, width)
        codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts)
        counted = np.concatenate([points, np.ones((*codes.shape, 1), np.int64)], 2)
        np.add.at(totals, (np.arange(parts), codes), counted)

    totals = vectors.summed(state.select("units", "code"), (parts, size, width + 1), add)
    count = totals[:, :, width:]
    return np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), codebooks)


def compress(df: DataFrame, dims: int = 64, parts: int = 16, size: int = 64, rounds: int = 2, key: str = "vec_id",
             vector: str = "embedding", keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Columns ``key`` and ``keep`` with ``code`` (binary, one byte for each part) and ``error``; and the codebooks.

    ``error`` is the squared distance between the vector and its entries, in units of 1/256.  The
    codebooks are an array by part, entry and position within the part.

    ``size`` is at most 256.  Codebooks start as the parts of the vectors with the smallest keys
    (null keys last, equal keys by vector); a table with fewer vectors has smaller codebooks.
    Incomplete vectors and those without ``dims`` components are left out
    (:func:`dimstore.llm.vectors.whole_vectors`).  Repeated rows count and are coded each.  An empty table gives an empty one.
    """
    if dims % parts or not 0 < size <= 256:
        raise ValueError("parts must divide the components, and a code has one byte")
    kept = [key, *(c for c in keep or [] if c != key)]
    named = df.select(F.col(vector).alias("__vector"), *(F.col(c).alias(f"__{i}") for i, c in enumerate(kept)))
    state = vectors.whole_vectors(named, dims, "__vector", [f"__{i}" for i in range(len(kept))])
    start = state.orderBy(F.col("__0").asc_nulls_last(), "units").limit(size).select("units").collect()
    codebooks = np.array([row[0] for row in start], np.int64).reshape(-1, parts, dims // parts).transpose(1, 0, 2)
    state = state.select("*", F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error"))
    if start:
        for _ in range(rounds):
            state = saved_table(_recoded(state, codebooks), "vector-codes")
            codebooks = _means(state, codebooks)
        state = saved_table(_recoded(state, codebooks).drop("units"), "vector-codes")
    return state.select(*(F.col(f"__{i}").alias(c) for i, c in enumerate(kept)), "code", "error"), codebooks
