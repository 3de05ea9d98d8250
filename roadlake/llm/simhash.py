"""Near copies of documents by 64-bit fingerprints that differ in a bit or two.

A fingerprint bit is set if it is set in most hashes of the text's word groups. To find fingerprints near each other,
the 64 bits are cut into three segments. With two differing bits at most, one segment is equal and the one after it differs
in no more than one bit. That one is read as a word of the binary Golay code: all words within one bit of it are decoded,
which gives one to six codewords, and near segments share at least one. So equal segment and codeword are the keys. Fingerprints
without a key in common with another have no near one. The others are verified: two of them differ in at most two bits if
and only if some 64-bit number is within one bit of both. No more than 65 distinct fingerprints surround such a number, so
no group grows with the data, and the links of a family of near copies grow with its size, not with its square.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.frames import map_batches, table, texts_of
from roadlake.operators.graph import connected_components
from roadlake.operators.keys import join_unique
from roadlake.session import checkpointed, stored

#: Where the segments begin, from the lowest bit, and their lengths.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The generator polynomial of the (23, 12) Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: Bytes of a text that are split into words at once.
PIECE = 1 << 20
BLANK = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: str, words: int, seed: int) -> Iterator[np.ndarray]:
    """XXH64 of each group of ``words`` successive words, repeats included; fewer words are one group, none give nothing."""
    raw = text.encode("utf-8", "replace").lower()  # of bytes, only A-Z
    waiting: list[bytes] = []
    begin, found = 0, False
    while begin < len(raw):
        cut = BLANK.search(raw, begin + PIECE)
        end = cut.start() if cut else len(raw)
        tokens = waiting + raw[begin:end].split()
        groups = len(tokens) - words + 1
        if groups > 0:
            joined = map(b" ".join, zip(*(tokens[k:] for k in range(words))))
            yield np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(seed)), np.uint64, groups)
            found, tokens = True, tokens[groups:]
        waiting, begin = tokens, end
    if waiting and not found:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(waiting), seed)], np.uint64)


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """The bits set in over half of the text's hashes, as a signed 64-bit number; 0 without words."""
    counts, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, words, seed):
        n += len(hashes)
        for a in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[a:a + (1 << 16)].astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
            counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits of a 23-bit word, and the bits to flip for each remainder, three at most."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    flips = np.zeros(1 << 11, np.int64)
    for weight in range(4):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            flips[remainder(word)] = word
    return np.array([remainder(high << 11) for high in range(1 << 12)]), flips


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of signed 64-bit ``prints`` and the place of each key's print."""
    remainders, flips = decoder()
    bits, keys, places = prints.view(np.uint64), [], []
    part = [((bits >> np.uint64(at)) & np.uint64((1 << length) - 1)).astype(np.int64) for at, length in SEGMENTS]
    for i, equal in enumerate(part):
        near, length = part[(i + 1) % 3], SEGMENTS[(i + 1) % 3][1]
        words = near[:, None] ^ np.array([0, *(1 << b for b in range(length))])
        codewords = (words ^ flips[remainders[words >> 11] ^ (words & 0x7FF)]) >> 11
        codewords.sort(axis=1)
        fresh = np.column_stack([np.ones(len(near), bool), codewords[:, 1:] != codewords[:, :-1]])
        place, column = np.nonzero(fresh)
        keys.append(i << 34 | equal[place] << 12 | codewords[place, column])
        places.append(place)
    return np.concatenate(keys), np.concatenate(places)


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct numbers of ``prints`` (``fingerprint``) with two or fewer differing bits."""
    def keys(batch: pa.RecordBatch) -> dict:
        own = batch.column("fingerprint").to_numpy()
        found, places = segment_keys(own)
        return {"key": found, "fingerprint": own[places]}

    keyed = stored(map_batches(prints.select("fingerprint"), keys, "key long, fingerprint long"))
    shared = keyed.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high").select("key")
    candidates = join_unique(keyed, shared, "key").select("fingerprint").distinct()
    one = F.lit(1).cast("long")
    around = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", one, b)))
    points = candidates.select("fingerprint", F.explode(F.concat(F.array("fingerprint"), around)).alias("point"))
    met = points.groupBy("point").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)  # 65 at most
    return met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b").distinct()


def hexadecimal(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def near_copies(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their fingerprints differ in at most two bits; ``component_id`` is the smallest ``doc_id``
    reachable. Words are separated by ASCII white space and A-Z are lower-cased. Null and blank texts have the fingerprint
    zero and are linked like any other. Texts of any length are read whole. Repeated rows are in one group; rows without an id
    get a group but never name one, unless it has no ids at all (then null). An empty table gives no rows.
    """
    def measure(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "fingerprint": [fingerprint(t, words, seed) for t in texts_of(batch)]}

    found = stored(map_batches(docs.select("doc_id", "text"), measure, "doc_id long, fingerprint long"))
    first = checkpointed(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(near_fingerprints(first)).withColumnRenamed("node", "fingerprint")
    placed = first.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    names = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    named = checkpointed(placed.join(names, "group").select("fingerprint", "component_id"))
    return join_unique(found, named, "fingerprint").select("doc_id", hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id")


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their fingerprints and groups of near copies."""
    return near_copies(table(spark, folder, "documents"))
