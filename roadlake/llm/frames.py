"""Small helpers shared by the operators on texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of rows handed to a Python worker at once, so that long texts can't fill its memory.
BATCH_BYTES = 16 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """``function`` over the batches of ``df``, each bounded in bytes; it returns columns by name."""
    return map_partitions(df, lambda batches: filter(None, map(function, batches)), schema)


def map_partitions(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
                   schema: str) -> DataFrame:
    """``function`` over the batches of each partition of ``df``; it yields columns by name."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    fields = [(name, ARROW_TYPES[kind]) for name, kind in (f.split() for f in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            arrays = [c if isinstance(c := columns[n], (pa.Array, pa.ChunkedArray)) else pa.array(c, t) for n, t in fields]
            yield pa.RecordBatch.from_arrays(arrays, names=[n for n, _ in fields])

    return df.mapInArrow(run, schema)


def filter_batches(df: DataFrame, keep: Callable[[pa.RecordBatch], list[bool]]) -> DataFrame:
    """The rows of ``df`` for which ``keep`` says so, with all their columns."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(lambda batches: (b.filter(pa.array(keep(b), pa.bool_())) for b in batches), df.schema)


ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
               "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()),
               "array<double>": pa.list_(pa.float64())}


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, with nulls as empty texts."""
    return [t or "" for t in batch.column(column).to_pylist()]


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds`` (null ids: fold 0)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def sample_by_label(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows, or all if fewer, of each value of ``label``, of which a table has some hundred at most.

    Rows are chosen by a hash of ``doc_id``, so the choice depends neither on order nor on partitions.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(label).collect()
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*(F.lit(v) for c in counts for v in (c[label], min(1.0, most / c["count"]))))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.coalesce(shares[F.col(label)], F.lit(0.0)) * 1_000_003)


def range_number(rows: DataFrame, order: Column, ranges: int) -> Column:
    """The number, from 0, of the range in which a row's ``order`` lies, of at most ``ranges`` with about as many rows each."""
    shares = F.array(*(F.lit(i / ranges) for i in range(1, ranges))) if ranges > 1 else F.array(F.lit(1.0))
    cuts = rows.agg(F.percentile_approx(order, shares, max(1000, 10 * ranges))).first()[0] or []
    return F.size(F.filter(F.array(*(F.lit(c).cast("long") for c in sorted(set(cuts[:ranges - 1])))), lambda c: c <= order))
