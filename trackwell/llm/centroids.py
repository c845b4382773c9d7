"""Clustering of whole-number vectors around centroids, exact and without comparing every vector with every centroid.

Each vector remembers its centroid, the second-nearest one, and bounds on the
distances to both. While the bounds show that nothing changed, no distance is
computed. Otherwise the search starts from the closer of the two remembered
centroids and walks through that one's neighbours in order of distance; the
ball that can still hold a nearer centroid shrinks with every find. Bounds are
rough numbers with a margin; the survivors are compared in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwell.llm.tables import saved

MARGIN = 1e-9
MAX_COMPONENT = 1 << 27
_STATE = "centroid int, second int, upper double, lower double, distance long"


def whole_vector(vector: str, size: int, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector has another size or a null or non-finite component.

    Components of ``MAX_COMPONENT`` or more would overflow squared distances and stop the job.
    """
    def rounded(component: Column) -> Column:
        value = F.floor(component.cast("double") * scale)
        return F.when(F.abs(value) < MAX_COMPONENT, value.cast("int")).otherwise(
            F.raise_error(F.lit("a vector component is too large to cluster")).cast("int"))
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(vector) == size) & ~unfit, F.transform(vector, rounded))


def cluster_vectors(vectors: DataFrame, id_column: str, vector_column: str, size: int, scale: int = 64,
                    clusters: int = 16, rounds: int = 3) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector that ``whole_vector`` accepts.

    The first centroids are the vectors whose ids have the smallest checksums. Every round assigns all vectors to the
    nearest centroid (of equals the first) and moves each centroid to the rounded-down mean of its vectors; one without
    vectors stays. A last assignment follows. Other columns are ignored, repeated rows count each, null ids come last.
    With fewer vectors than ``clusters``, each starts a cluster; no vectors give no rows.
    """
    kept = saved(vectors.select(F.col(id_column).alias("id"), whole_vector(vector_column, size, scale).alias("vector"))
                 .where("vector is not null"), "vectors")
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)
    if not len(centroids):
        return _report(kept.selectExpr("id", "0 centroid", "0L distance"), id_column, centroids)
    states = kept.selectExpr("id", "vector", "0 centroid", f"{min(1, len(centroids) - 1)} second",
                             "double('inf') upper", "0D lower", "0L distance")
    layout = f"id {kept.schema['id'].dataType.simpleString()}, vector array<int>, {_STATE}"
    moved = np.zeros(len(centroids))
    for turn in range(rounds + 1):
        states = saved(states.mapInArrow(_assign(centroids, moved), layout), "vector-states")
        if turn < rounds:
            before, centroids = centroids, _means(states, centroids)
            moved = np.sqrt(((centroids - before) ** 2).sum(axis=1))
    return _report(states, id_column, centroids)


def _report(states: DataFrame, id_column: str, centroids: np.ndarray) -> DataFrame:
    inertia = {row.centroid: row.total for row in states.groupBy("centroid").agg(F.sum("distance").alias("total")).collect()}
    facts = [(number, inertia.get(number, 0), sum(inertia.values()), sha256(",".join(map(str, centroid)).encode()).hexdigest())
             for number, centroid in enumerate(centroids.tolist())]
    facts = states.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (states.select(F.col("id").alias(id_column), F.col("centroid").alias("cluster"), "distance")
            .join(F.broadcast(facts), "cluster")
            .select(id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def _numbers(column: pa.Array) -> np.ndarray:
    """A column of equally long whole-number lists as a matrix."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _means(states: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of every centroid's vectors. Each batch is summed before the shuffle."""
    count, size = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, vectors = batch["centroid"].to_numpy(), _numbers(batch["vector"])
            for number in np.unique(near):
                own = vectors[near == number]
                yield pa.RecordBatch.from_pydict({"centroid": pa.array(np.full(size + 1, number), pa.int32()),
                                                  "place": pa.array(np.arange(size + 1), pa.int32()),
                                                  "total": pa.array(np.append(own.sum(axis=0), len(own)))})

    sums = np.zeros((count, size + 1), np.int64)
    rows = states.select("centroid", "vector").mapInArrow(summed, "centroid int, place int, total long")
    for row in rows.groupBy("centroid", "place").agg(F.sum("total").alias("total")).collect():
        sums[row.centroid, row.place] = row.total
    rows_of = sums[:, -1:]
    return np.where(rows_of > 0, sums[:, :-1] // np.maximum(rows_of, 1), centroids)


def _assign(centroids: np.ndarray, moved: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that brings the states of vectors up to date after their centroids moved."""
    gaps = np.sqrt(((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2))
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    other_moves = np.array([np.delete(moved, number).max(initial=0) for number in range(len(moved))])

    def squared(vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((vectors - centroids[numbers]) ** 2).sum(axis=1)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _numbers(batch["vector"])
            near, second, upper, lower = (batch[name].to_numpy().copy() for name in ("centroid", "second", "upper", "lower"))
            lower = lower - other_moves[near]
            distance = squared(vectors, near)
            upper = np.minimum(upper + moved[near], np.sqrt(distance))
            open_ = np.flatnonzero(upper * (1 + MARGIN) >= lower * (1 - MARGIN))
            near[open_], second[open_], distance[open_], beyond = _two_nearest(
                vectors[open_], near[open_], second[open_], squared, gaps, neighbours)
            upper[open_], lower[open_] = np.sqrt(distance[open_]), beyond
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "vector": batch["vector"], "centroid": near, "second": second,
                                              "upper": upper, "lower": lower, "distance": distance})
    return assigned


def _two_nearest(vectors: np.ndarray, near: np.ndarray, second: np.ndarray, squared: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 gaps: np.ndarray, neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest and second-nearest centroid of each vector, the squared distance to the first and the distance to the second."""
    one, two = squared(vectors, near), squared(vectors, second)
    swap = (two < one) | ((two == one) & (second < near))
    near, second = np.where(swap, second, near), np.where(swap, near, second)
    one, two = np.where(swap, two, one), np.where(swap, one, two)
    start, radius = near.copy(), np.sqrt(one)
    alone = len(gaps) == 1
    searching = np.arange(0 if alone else len(vectors))
    for rank in range(len(gaps)):
        number = neighbours[start[searching], rank]
        inside = gaps[start[searching], number] * (1 - MARGIN) <= (radius + np.sqrt(two))[searching] * (1 + MARGIN)
        searching, number = searching[inside], number[inside]
        fresh = (number != near[searching]) & (number != second[searching])
        at, number = searching[fresh], number[fresh]
        found = squared(vectors[at], number)
        first = (found < one[at]) | ((found == one[at]) & (number < near[at]))
        then = ~first & ((found < two[at]) | ((found == two[at]) & (number < second[at])))
        second[at[first]], two[at[first]] = near[at[first]], one[at[first]]
        near[at[first]], one[at[first]] = number[first], found[first]
        second[at[then]], two[at[then]] = number[then], found[then]
    return near, second, one, np.full(len(vectors), np.inf) if alone else np.sqrt(two)
