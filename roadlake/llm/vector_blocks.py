"""Vectors as whole numbers in blocks of many, for rounds that keep what they learned of each vector.

A block is one row: ``rows``, an array of the vectors' own columns; ``vectors``, their components in the
smallest fitting number type; ``state``, what the last round keeps; ``sums``, what it adds up. Blocks are
stored after each round, so a lost executor costs one round at most, and the sums are read without the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.frames import BATCH_BYTES, map_partitions
from roadlake.llm.vector_search import whole_numbers
from roadlake.session import stored

#: Components beyond this size, after scaling, count as this size: squared distances then fit 64 bits up to 128 components.
LARGEST = 1 << 27

#: One round on one block: (vectors, state or None) to (new state, sums).
Round = Callable[[np.ndarray, np.ndarray | None], tuple[np.ndarray, np.ndarray]]


def whole_vector(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down; null for a vector that is null or holds a null, NaN or infinity."""
    bound = lambda x: F.greatest(F.least(x, F.lit(LARGEST).cast("long")), F.lit(-LARGEST).cast("long"))
    return F.transform(whole_numbers(vector, scale), bound)


def narrow(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes of the smallest type that holds them all."""
    most = int(np.abs(numbers).max(initial=0))
    return numbers.astype("<i2" if most < 1 << 15 else "<i4").tobytes()


def widened(data: bytes, rows: int, size: int) -> np.ndarray:
    width = len(data) // max(1, rows * size)
    return np.frombuffer(data, dtype=f"<i{width}").reshape(rows, size).astype(np.int64) if rows * size else np.zeros((rows, size), np.int64)


def in_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of ``vectors``, whose column ``whole`` has ``size`` components; the other columns are carried along."""
    vectors.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    carried = [f for f in vectors.schema.fields if f.name != "whole"]
    schema = T.StructType([T.StructField("rows", T.ArrayType(T.StructType(carried))), T.StructField("vectors", T.BinaryType()),
                           T.StructField("state", T.BinaryType()), T.StructField("sums", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = b.num_rows
            if n:
                rows = pa.StructArray.from_arrays([b.column(f.name) for f in carried], names=[f.name for f in carried])
                numbers = b.column("whole").flatten().to_numpy(zero_copy_only=False)
                none = pa.array([None], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, n], rows), pa.array([narrow(numbers)]), none, none],
                                                 names=["rows", "vectors", "state", "sums"])

    return vectors.select(*(f.name for f in carried), "whole").mapInArrow(pack, schema)


def next_round(blocks: DataFrame, size: int, step: Round) -> DataFrame:
    """``blocks`` after one round, stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                one = b.slice(i, 1)
                n = len(one.column("rows")[0])
                state = one.column("state")[0].as_py()
                state, sums = step(widened(one.column("vectors")[0].as_py(), n, size),
                                   None if state is None else np.frombuffer(state, dtype=np.int64).reshape(n, -1))
                yield pa.RecordBatch.from_arrays([one.column("rows"), one.column("vectors"), pa.array([np.ascontiguousarray(state).tobytes()]),
                                                  pa.array([sums.astype(np.int64).tobytes()])], names=["rows", "vectors", "state", "sums"])

    return stored(blocks.mapInArrow(run, blocks.schema))


def total(blocks: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sums of all blocks, an array of ``shape``: added up in each task, then by place, so that one number a place arrives here."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums = np.zeros(int(np.prod(shape)), dtype=np.int64)
        for b in batches:
            for s in b.column("sums").to_pylist():
                sums += np.frombuffer(s, dtype=np.int64)
        at = np.flatnonzero(sums)
        yield {"place": at, "amount": sums[at]}

    found = map_partitions(blocks.select("sums"), add, "place long, amount long").groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    out = np.zeros(int(np.prod(shape)), dtype=np.int64)
    out[found["place"].to_numpy()] = found["amount"].to_numpy()
    return out.reshape(shape)


def unpacked(blocks: DataFrame, columns: dict[str, Callable[[np.ndarray], pa.Array]], schema: str) -> DataFrame:
    """The vectors' own columns and, of type ``schema``, what each of ``columns`` makes of the state; a row per vector."""
    own = blocks.schema["rows"].dataType.elementType
    made = T.StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                rows = b.column("rows")[i].values
                state = np.frombuffer(b.column("state")[i].as_py(), dtype=np.int64).reshape(len(rows), -1)
                yield pa.RecordBatch.from_arrays([*rows.flatten(), *(make(state) for make in columns.values())],
                                                 names=[*own.names, *columns])

    return blocks.select("rows", "state").mapInArrow(run, T.StructType([*own.fields, *made.fields]))


def sums_by(groups: np.ndarray, n: int, values: np.ndarray) -> np.ndarray:
    """The sums of the rows of ``values`` in each of ``n`` groups, with their number as the last column."""
    out = np.zeros((n, values.shape[1] + 1), dtype=np.int64)
    order = np.argsort(groups, kind="stable")
    found, begins, counts = np.unique(groups[order], return_index=True, return_counts=True)
    if len(found):
        out[found, :-1] = np.add.reduceat(values[order], begins, axis=0)
        out[found, -1] = counts
    return out


def means(sums: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Sums divided by their last column, the count, and rounded down; places without a count stay as ``before``."""
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), before)


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of all ``vectors`` from all ``centres``, in floating point where it stays whole."""
    most = float(max(np.abs(vectors).max(initial=0), np.abs(centres).max(initial=0)))
    kind = np.float64 if 4 * most * most * max(1, vectors.shape[1]) < 2 ** 52 else np.int64
    v, c = vectors.astype(kind), centres.astype(kind)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
