"""Stored filters of a table's keys, so that new rows are told from old ones without shuffling the old keys.

The filter of a table is a blocked Bloom filter: within its year, a key's hash picks a 64-bit word and
four bits of it. A key whose bits are not all set is new for certain. Only the few others are looked up
in the table, so results are exact. Words without a bit are not stored; each load appends its own words,
and words of the same place are combined when they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.operators.keys import insert_new_keys
from roadlake.session import stored
from roadlake.sources.tables import append_table, table_exists

#: Words a year, a power of two. They serve some 25 million keys; with more, more keys are looked up in the table.
WORDS = 1 << 22


def filter_path(table_path: str) -> str:
    """Where the filter of a table lies: beside the table."""
    return f"{table_path.rstrip('/')}-keys"


def word_and_bits(keys: Sequence[str]) -> tuple[Column, Column]:
    """The place of a key's word in the filter, and the key's bits in it. NULL parts of a key count as equal."""
    h = F.xxhash64(*keys)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
    return F.shiftrightunsigned(h, 24).bitwiseAND(WORDS - 1), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def filter_words(rows: DataFrame, keys: Sequence[str], year: str) -> DataFrame:
    """The filter of the keys of ``rows``: ``year``, ``word`` and its ``bits``."""
    word, bits = word_and_bits(keys)
    return rows.select(F.col(year), word.alias("word"), bits.alias("bits")).groupBy(year, "word").agg(F.bit_or("bits").alias("bits"))


def known_keys(asked: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of ``table`` that ``asked``, a stored table of keys, holds too; a small ``asked`` goes to the table, not the reverse."""
    old, a = table.select(*keys).alias("old"), asked.alias("asked")
    same = [F.col(f"old.{k}").eqNullSafe(F.col(f"asked.{k}")) for k in keys]
    return old.join(a, same, "left_semi")


def rows_with_new_keys(batch: DataFrame, table_path: str, keys: Sequence[str], year: str = "source_year") -> DataFrame:
    """The rows of ``batch`` whose key the table at ``table_path`` lacks, repeats included; NULL equals NULL.

    Equals ``insert_new_keys``, which compares with all keys of the table. A table without a filter
    gets one here. ``year`` is one of the ``keys``; only the years of the batch are read.
    """
    spark = batch.sparkSession
    table = spark.read.parquet(table_path)
    different = [k for k in keys if batch.schema[k].dataType != table.schema[k].dataType]
    if different:
        raise ValueError(f"the types of {different} differ between batch and table")
    if not table_exists(spark, filter_path(table_path)):
        append_table(filter_words(table, keys, year), filter_path(table_path), [year])
    years = [r[0] for r in batch.select(year).distinct().collect()]  # a few numbers
    of_batch = F.col(year).isin(years) | F.col(year).isNull()
    words = spark.read.parquet(filter_path(table_path)).where(of_batch).groupBy(year, "word").agg(F.bit_or("bits").alias("bits"))
    word, bits = word_and_bits(keys)
    asked = batch.select(*keys).distinct().select("*", word.alias("word"), bits.alias("own")).alias("asked")
    seen = [F.col(f"asked.{year}").eqNullSafe(F.col(f"words.{year}")), F.col("asked.word") == F.col("words.word"),
            F.col("own").bitwiseAND(F.col("bits")) == F.col("own")]
    maybe = stored(asked.join(words.alias("words"), seen, "left_semi").select(*keys))
    if maybe.isEmpty():
        return batch
    return insert_new_keys(batch, stored(known_keys(maybe, table.where(of_batch), keys)), keys)


def append_keyed_rows(rows: DataFrame, table_path: str, keys: Sequence[str], year: str = "source_year") -> None:
    """Append ``rows`` to the table and their keys to its filter.

    The filter is written first: if the job stops in between, it holds keys too many, never too few.
    ``rows`` is read twice: pass a stored table.
    """
    if table_exists(rows.sparkSession, filter_path(table_path)):
        append_table(filter_words(rows, keys, year), filter_path(table_path), [year])
    append_table(rows, table_path, [year])
