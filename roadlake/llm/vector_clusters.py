"""Clusters of vectors around centroids: exact Lloyd rounds that skip most comparisons.

Each vector remembers its nearest and second-nearest centroid, an upper bound of its distance from the
first and a lower bound of its distance from all others. While the bounds stay apart nothing is computed.
Otherwise the search starts at the closer of the two remembered centroids and visits its neighbours from
near to far, in a ball that shrinks with the second-best distance found. Survivors are compared as whole numbers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.frames import table
from roadlake.llm.vector_blocks import (Round, in_blocks, means, next_round, squared_distances, sums_by, total, unpacked,
                                        whole_vector)

#: Bounds are rounded this much apart, more than floating point can err.
SLACK = 1 + 1e-9
NEAR, SECOND, DISTANCE, UPPER, LOWER = range(5)  # columns of a vector's state; bounds are floats in disguise


def two_nearest(distances: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per row, the places and values of the smallest and the second-smallest entry; ties go to the lower place."""
    rows = np.arange(len(distances))
    near = distances.argmin(axis=1)
    best = distances[rows, near]
    rest = distances.copy()
    rest[rows, near] = np.iinfo(np.int64).max
    second = rest.argmin(axis=1)
    return near, best, second, rest[rows, second]


def ball_search(vectors: np.ndarray, centres: np.ndarray, first: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
    """The two nearest centres of each vector, as from ``two_nearest``, given two different candidates."""
    between = squared_distances(centres, centres)
    order = np.argsort(between, axis=1, kind="stable")
    gap = np.sqrt(np.take_along_axis(between, order, axis=1))
    exact = lambda rows, to: np.square(vectors[rows] - centres[to]).sum(axis=1)
    everything = np.arange(len(vectors))
    a, b = exact(everything, first), exact(everything, other)
    swap = (b < a) | ((b == a) & (other < first))
    near, second = np.where(swap, other, first), np.where(swap, first, other)
    best, next_best = np.where(swap, b, a), np.where(swap, a, b)
    start, known, from_start = near.copy(), second.copy(), np.sqrt(best)
    radius = (from_start + np.sqrt(next_best)) * SLACK + 1e-6
    active = everything
    for step in range(len(centres)):
        active = active[gap[start[active], step] <= radius[active]]  # farther ones can't be among the two nearest
        if not len(active):
            break
        to = order[start[active], step]
        fresh = (to != start[active]) & (to != known[active])
        rows, to = active[fresh], to[fresh]
        d = exact(rows, to)
        wins = (d < best[rows]) | ((d == best[rows]) & (to < near[rows]))
        closer = ~wins & (d < next_best[rows])
        w = rows[wins]
        second[w], next_best[w] = near[w], best[w]
        near[w], best[w] = to[wins], d[wins]
        second[rows[closer]], next_best[rows[closer]] = to[closer], d[closer]
        radius[rows] = (from_start[rows] + np.sqrt(next_best[rows])) * SLACK + 1e-6
    return near, best, second, next_best


def assignment(centres: np.ndarray, before: np.ndarray | None, exact: bool = False) -> Round:
    """The round that assigns each vector to its nearest of ``centres``, ties to the lower one.

    before: the centres of the round whose state the blocks have. exact: also bring the distances of settled vectors up
    to date. Sums are, by centre: the components, the distance and the number of its vectors.
    """
    moved = np.sqrt(np.square(centres - before).sum(axis=1)) * SLACK if before is not None else None

    def step(vectors: np.ndarray, state: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        if state is None or len(centres) < 2:
            near, best, second, next_best = two_nearest(squared_distances(vectors, centres))
            upper, lower = np.sqrt(best) * SLACK, np.sqrt(next_best) / SLACK
        else:
            near, second, best = (state[:, k].copy() for k in (NEAR, SECOND, DISTANCE))
            upper, lower = (state[:, k].copy().view(np.float64) for k in (UPPER, LOWER))
            upper += moved[near]
            farthest = np.argsort(moved)[-2:]  # a vector's own centre doesn't count
            lower -= np.where(near == farthest[1], moved[farthest[0]], moved[farthest[1]])
            open_ = np.flatnonzero(upper * SLACK >= lower)
            best[open_] = np.square(vectors[open_] - centres[near[open_]]).sum(axis=1)
            upper[open_] = np.sqrt(best[open_]) * SLACK
            open_ = open_[upper[open_] * SLACK >= lower[open_]]
            if len(open_):
                near[open_], best[open_], second[open_], next_best = ball_search(vectors[open_], centres, near[open_], second[open_])
                upper[open_], lower[open_] = np.sqrt(best[open_]) * SLACK, np.sqrt(next_best) / SLACK
            if exact:
                best = np.square(vectors - centres[near]).sum(axis=1)
        sums = sums_by(near, len(centres), np.column_stack([vectors, best]))
        return np.column_stack([near, second, best, upper.view(np.int64), lower.view(np.int64)]), sums

    return step


def cluster(vectors: DataFrame, k: int, rounds: int, scale: int = 256, size: int = 64, seed: str = "2") -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of each vector.

    Components are scaled and rounded down. The ``k`` vectors with the smallest SHA-256 of ``seed:vec_id`` are the first
    centroids, in that order (all vectors, if fewer). Each round assigns every vector to its nearest centroid and moves
    each centroid to the mean of its vectors, rounded down; one without vectors stays. Then vectors are assigned once more.
    Rows without an id or without exactly ``size`` non-null, finite components take no part; repeated rows count as often as
    they occur. The inertias are sums of ``distance`` over the cluster and over all vectors. An empty table gives no rows.
    """
    kept = vectors.select("vec_id", whole_vector(F.col("embedding"), scale).alias("whole")) \
        .where(F.col("vec_id").isNotNull() & (F.size("whole") == size))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order, "whole").limit(k).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema)
    centres, before = np.array([r.whole for r in first], dtype=np.int64), None
    blocks, shape = in_blocks(kept, size), (len(first), size + 2)
    for _ in range(rounds):
        blocks = next_round(blocks, size, assignment(centres, before))
        before, centres = centres, means(np.delete(total(blocks, shape), size, axis=1), centres)
    blocks = next_round(blocks, size, assignment(centres, before, exact=True))
    inertia = total(blocks, shape)[:, size]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    facts = vectors.sparkSession.createDataFrame([(i, int(inertia[i]), int(inertia.sum()), digest[i]) for i in range(len(centres))],
                                                 "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    placed = unpacked(blocks, {"cluster": lambda s: pa.array(s[:, NEAR].astype(np.int32)), "distance": lambda s: pa.array(s[:, DISTANCE])},
                      "cluster int, distance long")
    return placed.join(F.broadcast(facts), "cluster").select(*(c.split()[0] for c in schema.split(", ")))  # k rows


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters, after five rounds."""
    return cluster(table(spark, folder, "embeddings"), k=40, rounds=5)
