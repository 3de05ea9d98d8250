"""Exact top-k search by inner product, a block of vectors at a time.

Vectors lie in ranges of ids, cut into blocks that know the greatest and smallest value of each
component. For a query these give a bound on every score in a block. Blocks are opened in the order
of their bounds, until the next bound is below the query's k-th score so far.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.frames import map_batches, range_number, table

BLOCK = 256
#: The most vectors of a range and queries of a group; their product is one piece of work.
RANGE, GROUP = 16_384, 2_048
NONE = np.iinfo(np.int64).min


def whole_numbers(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down; null for a vector that is null or holds a null, NaN or infinity."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(F.forall(vector, number), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where no sum can leave its whole numbers."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2 ** 52:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def best_of_range(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k best vectors of a range for each query: its place, positions and scores. ``ids`` are sorted."""
    begins = np.arange(0, len(ids), BLOCK)
    top, low = np.maximum.reduceat(vectors, begins), np.minimum.reduceat(vectors, begins)
    bounds = products(np.maximum(queries, 0), top) + products(np.minimum(queries, 0), low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), len(ids)), NONE)
    best = np.full((len(queries), k), NONE)
    active = np.arange(len(queries))
    for step in range(len(begins)):
        following = order[active, step]
        open_ = bounds[active, following] >= best[active].min(axis=1)
        active, following = active[open_], following[open_]
        for block in np.unique(following):
            own, at = active[following == block], slice(begins[block], begins[block] + BLOCK)
            found = products(queries[own], vectors[at])
            found[ids[at][None, :] == query_ids[own][:, None]] = NONE
            scores[own, at] = found
            best[own] = -np.partition(-np.concatenate([best[own], found], axis=1), k - 1, axis=1)[:, :k]
    for q in range(len(queries)):
        at = np.flatnonzero((scores[q] >= best[q].min()) & (scores[q] > NONE))
        at = at[np.argsort(-scores[q, at], kind="stable")][:k]
        yield q, at, scores[q, at]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best matches of each query among all rows of ``vectors`` (``vec_id``, ``embedding``).

    Components are scaled and rounded down; scores are their whole inner products. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Rows
    with the query's own id are no candidates, other repeated rows all are. Ids or vectors that are
    null, and vectors that hold a null or non-finite component, take no part. Shorter vectors count
    as filled up with zeros. Equal query rows are one query.
    """
    rows = vectors.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("v"), is_query.alias("asks")) \
        .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull())
    n, asking, size = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(size or 0) - F.size("v"))))
    ranges, groups = (min(max(8, -(-n // RANGE)), n // BLOCK + 1), min(max(4, -(-asking // GROUP)), asking // 64 + 1))
    packed = lambda d, key: d.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("vec_id", "v"))).alias("rows"))
    held = packed(rows.withColumn("range", range_number(rows, F.col("vec_id"), ranges)), "range")
    asked = packed(rows.where("asks").select("vec_id", "v").distinct()
                   .withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")), "group")
    held = held.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = asked.withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))))
    work = held.withColumnRenamed("rows", "held").join(asked.withColumnRenamed("rows", "asked"), ["group", "range"])

    def matrix(column: pa.ListArray, row: int) -> tuple[np.ndarray, np.ndarray]:
        rows = column[row].values
        ids = rows.field("vec_id").to_numpy()
        return ids, rows.field("v").flatten().to_numpy().reshape(len(ids), size)

    def run(batch: pa.RecordBatch) -> dict:
        out: list[list] = [[], [], [], []]
        for row in range(batch.num_rows):
            (ids, v), (query_ids, queries) = matrix(batch.column("held"), row), matrix(batch.column("asked"), row)
            for q, at, scores in best_of_range(ids, v, query_ids, queries, k):
                for column, values in zip(out, ([query_ids[q]] * len(at), [zlib.crc32(queries[q].tobytes())] * len(at), ids[at], scores)):
                    column.append(values)
        return {name: np.concatenate(c) if c else [] for name, c in zip(("query_id", "version", "vec_id", "score"), out)}

    found = map_batches(work.select("held", "asked"), run, "query_id long, version long, vec_id long, score long")
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    return top_matches(table(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 20 == 0)
