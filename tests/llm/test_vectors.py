"""Vector codes and clusters against full searches, on small vectors made up for the tests."""

import hashlib
import math
import os
import random

import numpy as np
import pytest

from dimstore.llm import codebooks, heap_clusters, queries, vectors

SCHEMA = "vec_id long, embedding array<double>, label string, units string"  # "units" clashes with a name used inside


def _rows(n, dims, seed=3, spread=0.3):
    draw = random.Random(seed)
    centres = [[draw.uniform(-1, 1) for _ in range(dims)] for _ in range(5)]
    made = [(i, [c + draw.gauss(0, spread) for c in draw.choice(centres)], draw.choice(["a", "b", None]), "u") for i in range(n)]
    made += [(n + i, list(made[0][1]), "a", "u") for i in range(n // 3)]  # many copies of one vector
    odd = [None, [], [0.5], [None] * dims, [math.nan] * dims, [math.inf, *[0.0] * (dims - 1)]]
    return made + [(2 * n + i, v, None, "u") for i, v in enumerate(odd)] + [made[1], (None, list(made[2][1]), "b", None)]


def _whole(rows, dims):
    good = [r for r in rows if r[1] is not None and len(r[1]) == dims and all(x is not None and math.isfinite(x) for x in r[1])]
    return good, np.array([[math.floor(256 * x) for x in r[1]] for r in good], np.int64).reshape(-1, dims)


def _full_search(points, centres):
    away = ((points[:, None] - centres[None]) ** 2).sum(2)
    return away.argmin(1), away.min(1)


def _lloyd(points, centres, rounds):
    centres = centres.copy()
    for turn in range(rounds + 1):
        nearest, away = _full_search(points, centres)
        for c in range(len(centres)) if turn < rounds else []:
            if (nearest == c).any():
                centres[c] = points[nearest == c].sum(0) // (nearest == c).sum()
    return nearest, away, centres


@pytest.mark.parametrize("rounds", [0, 3])
def test_codes_equal_a_full_search(spark, rounds):
    rows = _rows(300, 8)
    coded, books = codebooks.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), dims=8, parts=4, size=16, rounds=rounds, keep=["units"])
    good, points = _whole(rows, 8)
    start = sorted(range(len(good)), key=lambda i: (good[i][0] is None, good[i][0] or 0, points[i].tolist()))[:16]
    codes, error = [], 0
    for part in range(4):
        own = points[:, 2 * part:2 * part + 2]
        nearest, away, entries = _lloyd(own, own[start], rounds)
        assert (books[part] == entries).all()
        codes.append(nearest)
        error = error + away
    expected = [(good[i][0], bytes(int(c[i]) for c in codes), int(error[i]), good[i][3]) for i in range(len(good))]
    assert coded.columns == ["vec_id", "units", "code", "error"]
    assert sorted(((r.vec_id, bytes(r.code), r.error, r.units) for r in coded.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("k,rounds,spread", [(12, 6, 0.3), (3, 4, 0.01), (1, 2, 0.3), (10_000, 1, 0.3)])
def test_clusters_equal_a_full_search(spark, k, rounds, spread):
    rows = _rows(200, 6, spread=spread)
    placed, centroids = heap_clusters.cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), k=k, rounds=rounds, dims=6)
    good, points = _whole(rows, 6)
    draw = lambda i: hashlib.sha256(f"2:{'' if good[i][0] is None else good[i][0]}".encode()).hexdigest()
    start = sorted(range(len(good)), key=lambda i: (draw(i), points[i].tolist()))[:k]
    nearest, away, centres = _lloyd(points, points[start], rounds)
    assert (centroids == centres).all()
    expected = [(good[i][0], int(nearest[i]), int(away[i])) for i in range(len(good))]
    assert sorted(map(tuple, placed.collect()), key=repr) == sorted(expected, key=repr)


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, None, None)]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert codebooks.compress(df)[0].collect() == [] and heap_clusters.cluster(df)[0].collect() == []


def test_distances_of_huge_components_are_exact():
    points = np.array([[vectors.LARGEST, -vectors.LARGEST], [3, 4]], np.int64)
    assert vectors.squared_distances(points, -points).tolist() == [[2 * (2 * vectors.LARGEST) ** 2, (vectors.LARGEST + 3) ** 2 + (vectors.LARGEST - 4) ** 2],
                                                                   [(vectors.LARGEST + 3) ** 2 + (vectors.LARGEST - 4) ** 2, 100]]


def test_reports_over_stored_vectors(spark, small_dir):
    coded = queries.compressed_vectors(spark, small_dir).collect()
    totals = {}
    for r in coded:
        totals[r.label_error] = totals.get(r.label_error, 0) + r.error
    assert all(total % own == 0 for own, total in totals.items()) and all(len(r.code) == 32 for r in coded)
    placed = queries.vector_clusters(spark, small_dir).collect()
    assert len(placed) == len(coded) == spark.read.parquet(os.path.join(small_dir, "embeddings.parquet")).count()
    assert {r.inertia for r in placed} == {sum(r.distance for r in placed)}
    for c in {r.cluster for r in placed}:
        assert {r.cluster_inertia for r in placed if r.cluster == c} == {sum(r.distance for r in placed if r.cluster == c)}
