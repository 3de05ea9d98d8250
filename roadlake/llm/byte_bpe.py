"""Byte-level byte-pair encoding by a file of ranks, and decoding.

Two tiers: a minimal perfect hash finds pre-tokens that are entries of the vocabulary as a whole,
for a batch at once; the others are merged with a heap over a linked list of their bytes.
"""

from __future__ import annotations

import base64
import os
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.frames import map_batches, table, texts_of
from roadlake.llm.hashing import exact_hashes, scramble
from roadlake.llm.pretokens import encode_texts, gather


def read_ranks(file: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base-64 token and its rank per line."""
    with open(file, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a pre-token: the pair of lowest rank is merged first, the leftmost among equals."""
    n = len(word)
    after = list(range(1, n + 1))  # where the part at i ends, and the next begins
    before = list(range(-1, n - 1))
    get = ranks.get
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := get(word[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, end = heappop(heap)
        middle = after[i]
        if middle <= i or middle >= n or after[middle] != end:
            continue  # one of the two parts has been merged since
        after[i], after[middle] = end, -1
        if end < n:
            before[end] = i
            if (r := get(word[i:after[end]])) is not None:
                heappush(heap, (r, i, after[end]))
        if (j := before[i]) >= 0 and (r := get(word[j:end])) is not None:
            heappush(heap, (r, j, end))
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i:after[i]]])
        i = after[i]
    return out


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct 64-bit keys: a seed for each bucket, and the keys by slot."""
    n = len(keys)
    buckets = (keys % np.uint64(n // 4 + 1)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets, minlength=n // 4 + 1)
    begins = np.cumsum(sizes) - sizes
    seeds, slots, free = np.zeros(len(sizes), dtype=np.uint64), np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
    for b in np.argsort(-sizes, kind="stable"):
        own = keys[order[begins[b]:begins[b] + sizes[b]]]
        if not len(own):
            break
        seed = 0
        while True:  # 256 seeds at a time
            tried = np.arange(seed, seed + 256, dtype=np.uint64)
            at = slot_of(own[None, :], tried[:, None], n)
            fits = free[at].all(axis=1)
            if len(own) > 1:
                fits &= (np.diff(np.sort(at, axis=1), axis=1) > 0).all(axis=1)
            if fits.any():
                k = int(np.argmax(fits))
                seeds[b], free[at[k]], slots[at[k]] = tried[k], False, own
                break
            seed += 256
    return seeds, slots


def slot_of(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    return (scramble(keys + (seeds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)


def vocabulary(ranks: dict[bytes, int]) -> dict:
    """What workers need of the ranks: the perfect hash of the entries that are texts, and all entries' bytes."""
    words, ids = [], []
    for token, rank in ranks.items():
        try:
            words.append(token.decode())
            ids.append(rank)
        except UnicodeDecodeError:
            pass
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    mixed = (points + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    sizes = np.array([len(w) for w in words])
    keys = exact_hashes(mixed ^ (mixed >> np.uint64(31)), np.cumsum(sizes) - sizes)
    seeds, slots = perfect_hash(keys)
    order = np.argsort(keys)
    return {"ranks": ranks, "seeds": seeds, "slots": slots,
            "ids": np.array(ids, dtype=np.int64)[order][np.searchsorted(keys[order], slots)]}


def whole_pretokens(v: dict, keys: np.ndarray) -> np.ndarray:
    """The ids of the pre-tokens with these hashes, -1 where the vocabulary lacks them."""
    at = slot_of(keys, v["seeds"][(keys % np.uint64(len(v["seeds"]))).astype(np.int64)], len(v["slots"]))
    return np.where(v["slots"][at] == keys, v["ids"][at], -1)


def ids_of(texts: list[str], v: dict) -> list[np.ndarray]:
    """The ids of each text by the vocabulary ``v``."""
    merged = lambda words: [np.array(merge_bytes(w.encode("utf-8", "replace"), v["ranks"]), dtype="<u4").tobytes() for w in words]
    return encode_texts(texts, merged, v, spaced=True, whole=lambda keys: whole_pretokens(v, keys))


def entries(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all entries by id, one after another, where each begins, and their lengths."""
    tokens = [t for t, _ in sorted(ranks.items(), key=lambda x: x[1])]
    sizes = np.array([len(t) for t in tokens])
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes


def bytes_of(ids: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> bytes:
    flat, begins, lengths = found
    return gather(flat, begins[ids], lengths[ids]).tobytes()


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """The ids of every text: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit numbers).

    A null or empty text has no ids; repeated rows are encoded each for themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary(read_ranks(ranks_file)))

    def run(batch: pa.RecordBatch) -> dict:
        ids = ids_of(texts_of(batch), shared.value)
        return {"doc_id": batch.column("doc_id"), "n_tokens": [len(i) for i in ids], "ids": [i.tobytes() for i in ids]}

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``n_tokens``, ``ids``) with the bytes that the ids stand for as ``decoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(entries(read_ranks(ranks_file)))

    def run(batch: pa.RecordBatch) -> dict:
        rows = [np.frombuffer(i or b"", dtype="<u4") for i in batch.column("ids").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "n_tokens": batch.column("n_tokens"), "ids": batch.column("ids"),
                "decoded": [bytes_of(i, shared.value) for i in rows]}

    return map_batches(encoded.select("doc_id", "n_tokens", "ids"), run,
                       "doc_id long, n_tokens long, ids binary, decoded binary")


def encode_and_decode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """As ``decode(encode(docs))``, in one Python worker a task instead of two."""
    ranks = read_ranks(ranks_file)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary(ranks) | {"entries": entries(ranks)})

    def run(batch: pa.RecordBatch) -> dict:
        ids = ids_of(texts_of(batch), shared.value)
        return {"doc_id": batch.column("doc_id"), "n_tokens": [len(i) for i in ids], "ids": [i.tobytes() for i in ids],
                "decoded": [bytes_of(i, shared.value["entries"]) for i in ids]}

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, n_tokens long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests of ids and bytes."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    both = encode_and_decode(table(spark, folder, "documents"), file)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
