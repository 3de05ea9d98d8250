"""Short codes for vectors: each part of a vector is replaced by the number of a similar entry of a codebook.

The codebooks are learned in exact Lloyd rounds over all vectors. A part whose entry didn't move keeps its stored
distance and is compared with the moved entries alone; every other part is compared with all.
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


def nearest_entries(vectors: np.ndarray, entries: np.ndarray, rows: int = 8192) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each vector, the lowest among equals, and its squared distance."""
    near, best = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    for a in range(0, len(vectors), rows):
        d = squared_distances(vectors[a:a + rows], entries)
        near[a:a + rows] = d.argmin(axis=1)
        best[a:a + rows] = d.min(axis=1)
    return near, best


def assignment(books: np.ndarray, before: np.ndarray | None) -> Round:
    """The round that gives each part its nearest entry of its position's book; ``books`` is (parts, entries, components).

    before: the books of the round whose state the blocks have. The state is the entries of all parts, then their distances.
    """
    parts, entries, size = books.shape
    moved = (books != before).any(axis=2) if before is not None else None

    def step(vectors: np.ndarray, state: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        out, sums = np.zeros((len(vectors), 2 * parts), np.int64), np.zeros((parts, entries, size + 1), np.int64)
        for p, book in enumerate(books):
            part = vectors[:, p * size:(p + 1) * size]
            if state is None:
                near, best = nearest_entries(part, book)
            else:
                near, best, active = state[:, p].copy(), state[:, parts + p].copy(), np.flatnonzero(moved[p])
                lost = moved[p][near]
                near[lost], best[lost] = nearest_entries(part[lost], book)
                kept = np.flatnonzero(~lost)
                if len(active) and len(kept):
                    at, d = nearest_entries(part[kept], book[active])
                    wins = (d < best[kept]) | ((d == best[kept]) & (active[at] < near[kept]))
                    near[kept[wins]], best[kept[wins]] = active[at[wins]], d[wins]
            out[:, p], out[:, parts + p] = near, best
            sums[p] = sums_by(near, entries, part)
        return out, sums

    return step


def compress(vectors: DataFrame, keep: tuple[str, ...] = (), parts: int = 4, entries: int = 256, rounds: int = 4,
             scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, the columns in ``keep``, ``code`` (two hex digits a part) and ``error``, and the codebooks (parts, entries, components).

    Components are scaled and rounded down; vectors are cut into ``parts`` equal parts. The parts of the vectors with the
    smallest ``vec_id`` are the first entries, up to 256. In each round every part takes its nearest entry and each entry becomes
    the mean of its parts, rounded down; unused ones stay. ``error`` is the sum of the squared distances after the last.
    Rows without an id, or whose ``embedding`` is null or holds a null or non-finite component, are left out. Shorter vectors
    count as filled up with zeros; repeated rows count as often as they occur. An empty table gives no rows and no entries.
    """
    kept = vectors.select("vec_id", *keep, whole_vector(F.col("embedding"), scale).alias("whole")) \
        .where(F.col("vec_id").isNotNull() & F.col("whole").isNotNull())
    size = -(-max(1, kept.agg(F.max(F.size("whole"))).first()[0] or 1) // parts)
    zero = F.lit(0).cast("long")
    kept = kept.withColumn("whole", F.concat("whole", F.array_repeat(zero, F.lit(size * parts) - F.size("whole"))))
    first = kept.select("vec_id", "whole").orderBy("vec_id", "whole").limit(entries).collect()
    books, before = np.array([r.whole for r in first], dtype=np.int64).reshape(len(first), parts, size).transpose(1, 0, 2), None
    blocks, shape = in_blocks(kept, size * parts), (parts, len(first), size + 1)
    for _ in range(rounds if first else 0):
        blocks = next_round(blocks, size * parts, assignment(books, before))
        before, books = books, means(total(blocks, shape), books)
    blocks = next_round(blocks, size * parts, assignment(books, before))
    digits = np.array([f"{i:02x}" for i in range(entries)])
    code = lambda s: pa.array(["".join(row) for row in digits[s[:, :parts]].tolist()], pa.string())
    return unpacked(blocks, {"code": code, "error": lambda s: pa.array(s[:, parts:].sum(axis=1))}, "code string, error long"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in codes of four parts, with the error summed over each label and a digest of the codebooks."""
    codes, books = compress(table(spark, folder, "embeddings"), keep=("label",))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
