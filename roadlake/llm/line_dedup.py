"""Removal of lines that many documents share, with DataFrame functions only.

Lines travel as hashes. They are dealt out by ranges of hash and document and sorted there by position,
so the lines of one hash may lie in several partitions. Each partition streams the first occurrence of a
line in each document; counts per line are combined from there. The few lines that a large part of
all documents hold are then broadcast and the others joined by hash, so no line burdens a single task.
What comes back to the documents is a bitmap of the lines to keep.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.frames import table
from roadlake.session import checkpointed, stored

#: A line held by more documents than this part of all lines is looked up where its copies lie. Fewer than that many can be.
MOST_COMMON = 1000
STRIPPED = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What makes two lines the same: the text without outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(STRIPPED)), string.ascii_uppercase, string.ascii_lowercase)


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The lines to keep of each document that loses some.

    Returns ``doc_id``, ``version`` (a hash of the text, as rows may repeat an id) and ``keep``: the
    lines' bits in 64-bit words, set for lines to keep. Missing words at the end keep all lines.
    """
    lines = (docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"),
                         F.posexplode(F.transform(lines_of(F.col("text")), line_key)).alias("line", "key"))
             .where(F.length("key") >= min_chars)
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "version", "line"))
    lines, key = checkpointed(lines), ["h1", "h2"]  # hashes only; they are read several times
    nth = F.row_number().over(Window.partitionBy(*key, "doc_id").orderBy("line"))
    firsts = lines.repartitionByRange(*key, "doc_id").select(*key, "doc_id", nth.alias("nth")).where(F.col("nth") == 1)
    common = stored(firsts.groupBy(*key).agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
                    .where(F.col("docs") >= min_docs))
    many = F.col("docs") > lines.count() / MOST_COMMON
    most_common = F.broadcast(common.where(many))
    found = lines.join(most_common, key).unionByName(
        lines.join(most_common.select(*key), key, "left_anti").join(common.where(~many), key))
    dropped = found.where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    words = (dropped.groupBy("doc_id", "version", F.shiftright("line", 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line").bitwiseAND(63))).alias("bits"))
             .groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words")))
    gap = lambda w, i: w.word - F.when(i == 0, -1).otherwise(F.get("words", i - 1).word) - 1
    whole = lambda w, i: F.concat(F.array_repeat(F.lit(-1).cast("long"), gap(w, i)), F.array(F.bitwise_not(w.bits)))
    return words.select("doc_id", "version", F.flatten(F.transform("words", whole)).alias("keep"))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` without lines of ``min_chars`` or more that ``min_docs`` or more documents hold.

    Of each such line the document with the greatest ``doc_id`` keeps all its copies. Adds
    ``n_lines`` (before) and ``n_dropped``. A null or empty text is one empty line and stays as it
    is. Rows that repeat an id count as one document; a null id counts as one document that comes
    before all others. An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    keep = keep_bitmaps(docs, min_chars, min_docs)
    both = rows.join(keep, F.col("id").eqNullSafe(keep.doc_id) & (F.col("hash") == keep.version), "left")
    lines = lines_of(F.col("row.text"))
    word = lambda i: F.coalesce(F.get("keep", F.shiftright(i, 6)), F.lit(-1).cast("long"))
    stays = lambda _, i: F.call_function("shiftright", word(i), i.bitwiseAND(63)).bitwiseAND(1) == 1
    both = both.select("row", F.size(lines).cast("long").alias("n_lines"),
                       F.when(F.col("keep").isNotNull(), F.filter(lines, stays)).alias("left"))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    text = F.when(F.col("left").isNull(), F.col("row.text")).otherwise(F.array_join("left", "\n"))
    return both.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names), "n_lines",
                       F.coalesce(F.col("n_lines") - F.size("left"), F.lit(0).cast("long")).alias("n_dropped"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many it loses, and a digest of the text that is left."""
    kept = drop_common_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
