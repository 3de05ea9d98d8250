"""Packing of tokenized documents into sequences of fixed capacity, by harmonic classes.

Lengths fall into classes by reciprocals of the capacity: class k has the lengths of which k, but not
k + 1, fit one sequence. Each of its sequences takes k documents, whole. The room that is left there is
filled with pieces of other documents, preferably long ones, so few documents are cut. Partitions work
alone and nothing is shuffled. What a partition has left at its end is cut into sequences whose
lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.frames import map_partitions, table, texts_of
from roadlake.llm.pretokens import encode_texts

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def lowered(text: str) -> str:
    """The composed text in lower case, each character by itself."""
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text)
    return "".join(c.lower() for c in text) if "Σ" in text else text.lower()


def byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: printable ones stay, the others follow U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def word_tokenizer(state: dict):
    """Ids of lower-cased words by the tokenizer whose JSON is in ``state``; it is built once per worker."""
    if "model" not in state:
        from tokenizers import Tokenizer

        state |= {"model": Tokenizer.from_str(state["json"]).model, "letters": byte_letters()}
    tokenize, letters = state["model"].tokenize, state["letters"]

    def encode(words: list[str]) -> list[bytes]:
        plain = lambda w: w.isascii() and w.isprintable()  # words hold no blanks
        spelled = (w if plain(w) else w.encode("utf-8", "replace").decode("latin-1").translate(letters) for w in words)
        return [b"".join([t.id.to_bytes(4, "little") for t in tokenize(w)]) for w in spelled]

    return encode


class Packer:
    """The open sequences of a partition. A piece is (doc_id, start, ids, tokens of its document)."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.sequence = capacity, first
        self.classes: dict[int, list[tuple]] = {}
        self.gapped: list[list[tuple]] = []  # sequences with all their documents but some room
        self.room = 0
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def left_in(self, pieces: list[tuple]) -> int:
        return self.capacity - sum(len(p[2]) for p in pieces)

    def fill(self, piece: tuple) -> None:
        """Cut ``piece``, which is no longer than all room, into the gapped sequences, the widest gaps first."""
        doc_id, start, ids, tokens = piece
        self.gapped.sort(key=self.left_in)
        self.room -= len(ids)
        while len(ids):
            target = self.gapped[-1]
            n = min(self.left_in(target), len(ids))
            target.append((doc_id, start, ids[:n], tokens))
            start, ids = start + n, ids[n:]
            if not self.left_in(target):
                self.close(self.gapped.pop())

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start, tokens, capacity = 0, len(ids), self.capacity
        while tokens - start >= capacity:
            self.close([(doc_id, start, ids[start:start + capacity], tokens)])
            start += capacity
        rest = tokens - start
        if not rest:
            return
        piece = (doc_id, start, ids[start:].copy() if start else ids, tokens)  # a view would hold the whole text's ids
        if rest <= self.room and (start or 2 * rest > capacity or self.room >= capacity):
            return self.fill(piece)
        count = capacity // rest
        pieces = self.classes.setdefault(count, [])
        pieces.append(piece)
        if len(pieces) == count:
            del self.classes[count]
            if room := self.left_in(pieces):
                self.gapped.append(pieces)
                self.room += room
            else:
                self.close(pieces)

    def finish(self) -> None:
        """Close all that is open: full sequences while there are enough tokens, then powers of two."""
        open_ = [p for pieces in self.classes.values() for p in pieces]
        while open_ and len(open_[-1][2]) <= self.room:
            self.fill(open_.pop())
        open_ += [p for pieces in self.gapped for p in pieces]
        left = sum(len(p[2]) for p in open_)
        while left:
            length = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= length
            pieces = []
            while length:
                doc_id, start, ids, tokens = open_.pop()
                if len(ids) > length:
                    open_.append((doc_id, start + length, ids[length:], tokens))
                    ids = ids[:length]
                pieces.append((doc_id, start, ids, tokens))
                length -= len(ids)
            self.close(pieces)

    def taken(self) -> dict | None:
        """The rows of the sequences closed since the last call, as columns."""
        rows, self.rows = self.rows, []
        return dict(zip([f.split()[0] for f in PIECES.split(", ")], zip(*rows))) if rows else None


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Pack the documents (``doc_id``, ``text``) into sequences; returns one row per piece with its ids.

    The tokenizer must lower-case and split texts into words, digits and symbols, as its file
    states. ``capacity`` is a power of two. A null or empty text is a document of the end id alone; a
    text longer than a sequence fills whole ones, and its rest is packed like a document;
    repeated rows are packed each for themselves; an empty table gives no piece. ``ids`` holds
    little-endian 32-bit numbers.
    """
    if capacity & (capacity - 1):
        raise ValueError(f"the capacity must be a power of two, not {capacity}")
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"json": f.read()})
    end = np.array([end_id], dtype="<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        state, packer = shared.value, Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            encoded = encode_texts([lowered(t) for t in texts_of(batch)], word_tokenizer(state), state, spaced=False)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                packer.add(doc_id, np.concatenate([ids, end]))
            if columns := packer.taken():
                yield columns
        packer.finish()
        if columns := packer.taken():
            yield columns

    return map_partitions(docs.select("doc_id", "text"), run, PIECES)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2,048 tokens: one row per piece, its ids as a checksum."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(table(spark, folder, "documents"), file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
