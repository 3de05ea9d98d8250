"""Fingerprints of documents from closed syncmers, with DataFrame functions only.

A run of five words is an anchor when the smallest of its four word pairs, by hash, is its first or
its last. That depends on the run alone, so an edit elsewhere in a text changes no anchor. The
fingerprint holds all anchors of the text with the places where they stand, so that passages which two texts
share are found wherever they are, however long the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.frames import range_number, table

#: Words end at white space, and after each character of scripts that write no spaces.
WORD_END = r"[\s\p{Z}]+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"
#: Words of a run.
RUN = 5


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once although ``use`` refers to it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def placed(anchor: Column, place: Column) -> Column:
    """An anchor's 32-bit hash above the number of its first word, in one long."""
    return F.shiftleft(anchor.cast("long"), 32).bitwiseOR(place.cast("long"))


def anchors(text: Column) -> Column:
    """The closed syncmers of a text with their places, in order.

    A text without any, as all under five words are, has each of its words as an anchor, and one of
    white space alone itself; an empty text has none.
    """
    words = F.filter(F.split(text, WORD_END), lambda w: w != "")
    pairs = lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))

    def syncmers(p: Column) -> Column:
        def run(x: Column, i: Column) -> Column:
            last = F.get(p, i + 3)
            inner = F.least(F.get(p, i + 1), F.get(p, i + 2))
            return F.when((x <= F.least(inner, last)) | (last <= F.least(inner, x)), placed(F.hash(x, F.get(p, i + 2), last), i))

        return F.array_compact(F.transform(F.slice(p, 1, F.greatest(F.size(p) - RUN + 1, F.lit(0))), run))

    single = F.transform(words, lambda w, i: placed(F.hash(w), i))
    itself = F.when(text == "", F.array().cast("array<long>")).otherwise(F.array(placed(F.hash(text), F.lit(0))))
    or_else = lambda found, other: bound(found, lambda a: F.when(F.size(a) > 0, a).otherwise(other))
    return or_else(bound(bound(words, pairs), syncmers), or_else(single, itself))


def likeness(a: Column, b: Column) -> Column:
    """The share of common anchors among the distinct ones of both texts, from 0 to 1; two empty texts are alike."""
    hashes = lambda x: F.transform(x, lambda y: F.shiftright(y, 32).cast("int"))
    share = lambda x, y: F.size(F.array_intersect(x, y)) / F.size(F.array_union(x, y))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(bound(hashes(a), lambda x: bound(hashes(b), lambda y: share(x, y))))


def passages(a: Column, b: Column) -> Column:
    """The passages that two texts share: the words at which the first common anchor stands in ``a`` (``place``)
    and in ``b`` (``other``), and at which the last one stands in ``a`` (``last``).

    An anchor that a text repeats counts where it stands first.
    """
    mine = F.transform(a, lambda x: x.bitwiseXOR(F.lit(0x7FFFFFFF)))  # sorted, the first place comes last
    others = F.transform(b, lambda x: x.bitwiseOR(F.lit(1 << 31)))
    low = lambda x: x.bitwiseAND(F.lit(0x7FFFFFFF))

    def common(both: Column) -> Column:
        def pair(x: Column, i: Column) -> Column:
            y = F.get(both, i + 1)
            return F.when(F.shiftright(x.bitwiseXOR(y), 31) == 1, placed(low(x.bitwiseXOR(F.lit(0x7FFFFFFF))), low(y)))

        return F.sort_array(F.array_compact(F.transform(both, pair)))

    def joined(m: Column) -> Column:
        step = (1 << 32) + 1  # one word on in both texts
        goes_on = lambda x, y: F.coalesce(((y - x) % step == 0) & (y - x <= RUN * step), F.lit(False))
        firsts = F.filter(m, lambda x, i: (i == 0) | ~goes_on(F.get(m, i - 1), x))
        lasts = F.filter(m, lambda x, i: ~goes_on(x, F.get(m, i + 1)))
        row = lambda x, y: F.struct(F.shiftright(x, 32).cast("int").alias("place"), low(x).cast("int").alias("other"),
                                    F.shiftright(y, 32).cast("int").alias("last"))
        return F.zip_with(firsts, lasts, row)

    return bound(bound(F.sort_array(F.concat(mine, others)), common), joined)


def as_text(a: Column) -> Column:
    """Sixteen digits for each anchor: eight of its hash, eight of its place."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and others) with ``next``: ``columns`` of the row that follows by descending id.

    The first row follows the last. Rows are dealt into ranges of ids of about equal size, and the
    first row of each range is also given to the range before it. Null ids come last; rows with the
    same id follow each other by text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("order"))
    rows = rows.withColumn("range", range_number(rows, F.col("order"), 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    tops = rows.groupBy("range").agg(F.max("order").alias("top")).orderBy("range").collect()  # a row per range
    above = [(t.top, tops[(i + 1) % len(tops)].range) for i, t in enumerate(tops)]
    tops = F.broadcast(spark.createDataFrame(above, "top long, above int"))
    dealt = rows.join(tops, F.col("order") == F.col("top"), "left")
    own = F.struct("range", F.lit(False).alias("extra"))
    further = F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("range"), F.lit(True).alias("extra")))
    dealt = dealt.withColumn("range", F.explode(F.array_compact(F.array(own, further))))
    following = Window.partitionBy("range.range").orderBy("range.extra", F.desc("order"), "row.text")
    return (dealt.withColumn("next", F.lead(F.struct(*(f"row.{c}" for c in columns))).over(following)).where(~F.col("range.extra"))
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "next"), "next"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy, the passages that both share, and the likeness to the next document.

    In the copy, the beginning of the next document (by descending id) replaces the last third.
    """
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.left("text", n - third), F.left("next.text", third))
    pairs = with_next(docs, ["text"]).select("doc_id", "text", F.col("next.text").alias("following"), n.cast("long").alias("n_chars"), edited.alias("edited"))
    pairs = pairs.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         anchors(F.col("text")).alias("own"), anchors(F.col("edited")).alias("changed"), anchors(F.col("following")).alias("other"))
    own, changed = F.col("own"), F.col("changed")
    return pairs.select("doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"), as_text(changed).alias("edited_fingerprint"),
                        likeness(own, changed).alias("near_edited"), likeness(own, F.col("other")).alias("near_next"),
                        passages(own, changed).alias("kept_passages"))
