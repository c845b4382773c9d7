"""Clustering against a version that compares every vector with every centroid."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from trackwell.llm.centroids import cluster_vectors


def plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> dict:
    order = sorted(range(len(rows)), key=lambda i: sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    points = np.floor(64 * np.array([vector for _, vector in rows])).astype(int)
    centroids = points[order[:clusters]]
    for turn in range(rounds + 1):
        distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        near = distances.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([points[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    low = distances.min(axis=1)
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {row[0]: (near[i], low[i], low[near == near[i]].sum(), low.sum(), digests[near[i]]) for i, row in enumerate(rows)}


@pytest.mark.parametrize("clusters, spread", [(16, 0.3), (5, 0.02), (1, 1.0), (500, 1.0)])
def test_same_clusters_as_comparing_everything(spark, clusters, spread):
    draw = np.random.default_rng(clusters)
    middles = draw.normal(size=(9, 3))
    rows = [(i, (middles[i % 9] + spread * draw.normal(size=3)).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)]  # a third place for ties: one vector many times
    odd = [(2000, None), (2001, [1.0]), (2002, [1.0, None, 0.0]), (2003, [float("nan"), 0.0, 0.0]), (2004, [float("inf"), 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "own") for i, v in rows + odd], "key long, point array<double>, distance string")
    found = {r.key: tuple(r)[1:] for r in cluster_vectors(table, "key", "point", size=3, clusters=clusters, rounds=4).collect()}
    assert found == plain_clusters(rows, clusters, 4)


def test_no_vectors_give_no_rows(spark):
    table = spark.createDataFrame([(1, None)], "key long, point array<float>")
    assert cluster_vectors(table, "key", "point", size=3).collect() == []
