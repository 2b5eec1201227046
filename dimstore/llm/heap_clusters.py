"""K-means in which a vector is looked at again only when its cluster may have changed.

A vector nearest to its centroid by some gap stays there until the centroids have moved that
far: its own centroid away from it, and any other one towards it.  Each cluster adds up those
moves, and keeps its vectors in a heap by the total at which their gap is used up.  After
centroids move, the vectors at the top of each heap whose total is reached are popped and
compared with all centroids; nobody touches the rest.

A heap is a stored table, sorted by cluster and expiry.  Popped vectors are written to a new
table with their new expiry; the old tables are never rewritten, as the totals alone say which
of their vectors are still valid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstore.llm import vectors
from dimstore.session import saved_table

# Rounding in a gap stays far below this; gaps that close count as used up.
SLACK = 1e-6


def _reached(moves: np.ndarray) -> Column:
    """Whether the cluster's total of moves has used up the vector's gap."""
    totals = F.lit((moves + SLACK * (1 + moves)).tolist())
    return F.col("expires") <= F.get(totals, F.col("cluster"))


def scan(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point (ties: the smaller number), and by how much the next one is further away."""
    away = vectors.squared_distances(points, centroids)
    nearest = away.argmin(1)
    if len(centroids) == 1:
        return nearest, np.full(len(points), np.inf)
    first, second = np.sqrt(np.partition(away, 1, 1)[:, :2].astype(np.float64)).T
    return nearest, second - first


def _scanned(popped: DataFrame, centroids: np.ndarray, moves: np.ndarray) -> DataFrame:
    """Popped vectors with their nearest cluster, the total of its moves at which they expire, and the cluster before."""
    names = popped.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            nearest, gap = scan(vectors.matrix(columns["units"], centroids.shape[1]), centroids)
            columns |= {"before": columns["cluster"], "cluster": pa.array(nearest, pa.int32()), "expires": pa.array(gap + moves[nearest])}
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return popped.mapInArrow(run, popped.schema).sortWithinPartitions("cluster", "expires")


def _moved_sums(heap: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """What vectors that changed cluster add to and take from each cluster's sums; the last column counts them."""
    def add(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        points = vectors.matrix(batch.column(0), shape[1] - 1)
        counted = np.concatenate([points, np.ones((len(points), 1), np.int64)], 1)
        cluster, before = (batch.column(i).to_numpy() for i in (1, 2))
        np.add.at(totals, cluster, counted)
        np.subtract.at(totals, before[before >= 0], counted[before >= 0])

    return vectors.summed(heap.where("cluster <> before").select("units", "cluster", "before"), shape, add)


def _distances(heap: DataFrame, centroids: np.ndarray) -> DataFrame:
    names = heap.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            away = vectors.matrix(columns["units"], centroids.shape[1]) - centroids[columns["cluster"].to_numpy()]
            columns["distance"] = pa.array((away ** 2).sum(1), pa.int64())
            columns.pop("units")
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return heap.mapInArrow(run, T.StructType([f for f in heap.schema if f.name != "units"] + [T.StructField("distance", T.LongType())]))


def cluster(df: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2, key: str = "vec_id",
            vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``key`` with its ``cluster`` and the squared ``distance`` to the centroid; and the centroids.

    Distances and centroids are in units of 1/256.  Centroids start as the ``k`` vectors with the
    smallest hashes of ``seed`` and key (null keys count as empty text, equal keys go by vector); a
    table with fewer vectors has fewer clusters.  Each of ``rounds`` rounds assigns vectors to the
    nearest centroid and moves it to the floor of their mean; a centroid without vectors stays.
    Incomplete vectors and those without ``dims`` components are left out
    (:func:`dimstore.llm.vectors.whole_vectors`).  Repeated rows count each.  An empty table gives an empty one.
    """
    named = df.select(F.col(key).alias("__key"), F.col(vector).alias("__vector"))
    popped = vectors.whole_vectors(named, dims, "__vector", ["__key"])
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("__key").cast("string"), F.lit(""))), 256)
    centroids = np.array([row[0] for row in popped.orderBy(draw, "units").limit(k).select("units").collect()], np.int64).reshape(-1, dims)
    popped = popped.select("*", F.lit(-1).alias("cluster"), F.lit(-1).alias("before"), F.lit(0.0).alias("expires"))
    if not len(centroids):
        return popped.select(F.col("__key").alias(key), "cluster", F.lit(0).cast("long").alias("distance")), centroids
    heaps: list[DataFrame] = []
    sums, moves = np.zeros((len(centroids), dims + 1), np.int64), np.zeros(len(centroids))
    for turn in range(rounds + 1):
        newest = saved_table(_scanned(popped, centroids, moves), "cluster-heap")
        valid = [heap.where(~_reached(moves)) for heap in heaps] + [newest]
        heaps.append(newest)
        if turn == rounds:
            break
        sums += _moved_sums(newest, sums.shape)
        count = sums[:, dims:]
        means = np.where(count > 0, sums[:, :dims] // np.maximum(count, 1), centroids)
        moved = np.sqrt(((means - centroids) ** 2).sum(1).astype(np.float64))
        others = np.array([np.delete(moved, i).max(initial=0) for i in range(len(moved))])
        centroids, moves = means, moves + moved + others
        popped = _union([heap.where(_reached(moves)) for heap in valid])
    return saved_table(_distances(_union(valid).select("__key", "units", "cluster"), centroids), "clusters").withColumnRenamed("__key", key), centroids


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.union(table)
    return out
