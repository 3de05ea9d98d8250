"""A language model of groups of successive words with interpolated modified Kneser-Ney smoothing.

Each task counts the longest groups of its own texts. The counts meet in shards by the group's last word but one, so that
a shard sees all shorter groups with the same last two words, and all that follows a group, without a further exchange.
Only what it tells of single words, and what followed groups seen more than once, is merged once more, in shards by hash.
A shard becomes files of sorted hashes and of their counts, in the session's shared folder. Workers map these files into
memory to score texts, and read only the pages they touch.
"""

from __future__ import annotations

import os
import pickle
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.frames import fold, map_batches, map_partitions, table, texts_of
from roadlake.llm.hashing import scramble, slices, word_hashes
from roadlake.session import fresh_dir, local_path

#: Stand-ins for the hashes of the beginning and the end of a text.
BEGIN, END = np.uint64(0x1B873593CC9E0000), np.uint64(0x85EBCA6BC2B20000)
#: Words that a task counts before it hands counts on.
TASK_WORDS = 6_000_000
#: Of all groups of one length: how many were seen once, twice, three times, four times and at all, and the sums of ``seen`` and ``tokens``.
TOTALS = ("once", "twice", "thrice", "four", "distinct", "seen", "tokens")
#: Rows on their way to a shard: groups with their counts, what follows groups, and totals of longer groups.
PARTS = "shard int, groups binary, followers binary, totals binary"
#: The longest groups on their way to a shard, with the name of the file of words that they refer to.
LONGEST = "shard int, words string, groups binary"


def tokens_of(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's hash with those of the ``order`` - 1 tokens before it, the nearest first, and where each text begins, with the end."""
    words, firsts = word_hashes(texts)
    begins = firsts + np.arange(len(firsts))
    tokens = np.full(len(words) + len(texts), END, dtype=np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(firsts))] = words
    place = np.arange(len(tokens)) - np.repeat(begins[:-1], np.diff(begins))
    return np.stack([np.where(place >= k, np.roll(tokens, k), BEGIN) for k in range(order)]), begins


def group_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each column of ``words``."""
    total = np.zeros(words.shape[1], dtype=np.uint64)
    for row in words:
        total = total * np.uint64(0x9E3779B97F4A7C15) + row
    return scramble(total)


def runs(keys: np.ndarray) -> np.ndarray:
    """Where each distinct key begins in sorted keys."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, where one of each stands, and which of them each key is.

    ``np.unique`` gives the first place of each and needs a stable sort for that, which takes more than twice as long.
    """
    order = np.argsort(keys)
    first = runs(keys[order])
    which = np.empty(len(keys), dtype=np.int64)
    which[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
    return keys[order[first]], order[first], which


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sums of their columns of values, and where one of each key stands."""
    order = np.argsort(keys)
    first = runs(keys[order])
    sums = np.add.reduceat(values[:, order], first, axis=1) if len(keys) else values
    return keys[order][first], sums, order[first]


def planes(values: np.ndarray) -> bytes:
    """The values' bytes, all first bytes before all second ones, so that sorted values compress well."""
    return values.view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def shard_edges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of 2**bits equal ranges of hashes begins in sorted keys, with the end."""
    return np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))


def smallest(numbers: np.ndarray) -> np.ndarray:
    """The same numbers, none negative, in the smallest type that holds them all."""
    return numbers.astype(np.min_scalar_type(numbers.max())) if numbers.size else numbers


def packed(*arrays: np.ndarray) -> bytes:
    small = [smallest(a) for a in arrays]
    return zlib.compress(pickle.dumps([(a.dtype.str, a.shape, planes(a.reshape(-1))) for a in small]), 1)


def unpacked(data: bytes) -> list[np.ndarray]:
    return [from_planes(x, np.dtype(kind)).reshape(shape) for kind, shape, x in pickle.loads(zlib.decompress(data))]


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array; a repeated task replaces the file by an equal one."""
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, f"{folder}/{name}.npy")


def dealt(bits: int, groups: tuple[np.ndarray, ...], followers: tuple[np.ndarray, ...], totals: bytes = b"") -> dict:
    """Rows of ``PARTS``: groups as sorted keys, words and counts, followers as sorted keys and counts."""
    keys, words, counts = groups
    rows = []
    ends, others = shard_edges(keys, bits), shard_edges(followers[0], bits)
    for shard in range(1 << bits):
        own, after = slice(*ends[shard:shard + 2]), slice(*others[shard:shard + 2])
        if own.start < own.stop or after.start < after.stop:
            distinct, which = np.unique(words[:, own], return_inverse=True)
            which = smallest(which.reshape(len(words), -1))
            order = np.argsort(which[-1], kind="stable")  # equal words side by side compress well
            rows.append((shard, packed(distinct, which[:, order], counts[:, own][:, order]),
                         packed(followers[0][after], followers[1][:, after]), b"" if rows else totals))
    return dict(zip(("shard", "groups", "followers", "totals"), zip(*rows)))


def frequent_words(texts: DataFrame, shard_bytes: int, share: float = 0.005) -> np.ndarray:
    """The words that so many tokens follow that one shard should not take them all, in order.

    They are estimated from a ``share`` of the texts, as they only decide where groups are counted, not how.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts = texts_of(batch)
            for a, b in slices(texts):
                before, counts = np.unique(tokens_of(texts[a:b], 2)[0][1], return_counts=True)
                yield {"word": before.view(np.int64), "tokens": counts}

    counts = map_partitions(texts.select("text").sample(share, 1), run, "word long, tokens long").groupBy("word").agg(F.sum("tokens").alias("tokens"))
    return np.sort(np.array([r.word for r in counts.where(F.col("tokens") > share * shard_bytes / 16).collect()], dtype=np.int64).view(np.uint64))


def shards_of(words: np.ndarray, frequent: np.ndarray, bits: int) -> np.ndarray:
    """The shard of each group: by its last word but one and, if that is frequent, by its last word too."""
    before = words[min(1, len(words) - 1)]
    known = np.append(frequent, np.uint64(0))
    split = known[np.searchsorted(frequent, before)] == before
    return (scramble(np.where(split, before * np.uint64(0x9E3779B97F4A7C15) + words[0], before)) >> np.uint64(64 - bits)).astype(np.int64)


def count_groups(texts: DataFrame, folder: str, order: int, bits: int, frequent: np.ndarray) -> DataFrame:
    """The groups of ``order`` words in ``texts`` as rows of ``LONGEST``; a shard's rows come from many tasks and may repeat groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        waiting: list[np.ndarray] = []

        def counted() -> dict:
            words = np.concatenate(waiting, axis=1)
            waiting.clear()
            distinct, numbers, counts = np.unique(words[0], return_inverse=True, return_counts=True)
            ranks = np.argsort(-counts)  # small numbers for frequent words compress well
            renamed = np.empty(len(ranks), dtype=np.uint32)
            renamed[ranks] = np.arange(1, len(ranks) + 1)
            numbers = renamed[numbers]
            name = f"words-{uuid.uuid4().hex}"
            save(folder, name, np.append(BEGIN, distinct[ranks]))
            keys = group_hashes(words)
            place = np.argsort(keys)
            first = runs(keys[place])
            counts = np.diff(np.append(first, len(keys)))
            place = place[first]
            shards = shards_of(words[:, place], frequent, bits)
            numbers = np.stack([np.where(words[k, place] == BEGIN, 0, numbers[place - k]) for k in range(order)])
            del words, keys
            place = np.argsort(numbers[min(1, order - 1)].astype(np.uint64) << np.uint64(32) | numbers[0])
            place = place[np.argsort(smallest(shards[place]), kind="stable")]
            ends = np.searchsorted(shards[place], np.arange((1 << bits) + 1))
            rows = [(k, name, packed(*numbers[:, own], counts[own])) for k, own in enumerate(place[a:b] for a, b in zip(ends, ends[1:])) if len(own)]
            return dict(zip(("shard", "words", "groups"), zip(*rows)))

        for batch in batches:
            texts = texts_of(batch)
            for a, b in slices(texts):
                waiting.append(tokens_of(texts[a:b], order)[0])
                if sum(w.shape[1] for w in waiting) >= TASK_WORDS:
                    yield counted()
        if waiting:
            yield counted()

    return map_partitions(texts.select("text"), run, LONGEST)


def save_groups(folder: str, size: int, shard: int, keys: np.ndarray, table: np.ndarray) -> None:
    """Write sorted keys and the columns of ``table``, equal ones once. Groups of several words are told apart by 48 bits and their shard."""
    _, first, which = distinct(group_hashes(table.view(np.uint64)))
    save(folder, f"keys-{size}-{shard}", (keys >> np.uint64(32)).astype(np.uint32))
    save(folder, f"rest-{size}-{shard}", keys.astype(np.uint32) if size == 1 else (keys >> np.uint64(16)).astype(np.uint16))
    save(folder, f"rows-{size}-{shard}", smallest(which))
    save(folder, f"values-{size}-{shard}", table[:, first])


def totals_of(seen: np.ndarray, tokens: np.ndarray) -> list[int]:
    """The ``TOTALS`` of groups of one length."""
    return [*((seen == k).sum() for k in (1, 2, 3, 4)), (seen > 0).sum(), seen.sum(), tokens.sum()]


def store_longer_groups(parts: DataFrame, folder: str, order: int, bits: int, frequent: np.ndarray) -> DataFrame:
    """Write each shard's groups of ``order`` to two words to ``folder``; returns what they tell of single words, as rows of ``PARTS``."""
    def run(shard: pa.Table) -> pa.Table:
        blocks = []
        for name, block in zip(shard["words"].to_pylist(), shard["groups"].to_pylist()):
            *numbers, counts = unpacked(block)
            distinct = np.load(f"{folder}/{name}.npy", mmap_mode="r")
            blocks.append((np.stack([distinct[n] for n in numbers]), counts.astype(np.int64)))
        words, tokens = (np.concatenate(x, axis=-1) for x in zip(*blocks))
        blocks.clear()
        keys, (tokens,), at = summed(group_hashes(words), tokens[None])
        words, before = words[:, at], np.ones_like(tokens)
        totals = np.zeros((order, len(TOTALS)), dtype=np.int64)
        followed, following = [np.empty(0, dtype=np.uint64)], [np.empty((4, 0), dtype=np.int64)]
        for size in range(order, 1, -1):
            seen = tokens if size == order else np.where(words[-1] == BEGIN, tokens, before)
            whole = words[-2] != BEGIN  # others reach over the beginning of a text
            seen = seen[whole]
            save_groups(folder, size, shard["shard"][0].as_py(), keys[whole], seen[None])
            totals[size - 1] = totals_of(seen, tokens[whole])
            after, sums, at = summed(group_hashes(words[1:, whole]), np.stack([seen, seen == 1, seen == 2, seen > 2]).astype(np.int64))
            own = words[1, whole][at]
            # What follows a frequent word lies in several shards. Of others, all is known here, and one follower needs no note.
            noted = (sums[0] > 1) | np.isin(own, frequent) | (size == 2)
            followed.append(after[noted])
            following.append(sums[:, noted])
            keys, (tokens, before), at = summed(group_hashes(words[:-1]), np.stack([tokens, np.ones_like(tokens)]))
            words = words[:-1, at]
        after, sums, _ = summed(np.concatenate(followed), np.concatenate(following, axis=1))
        rows = dealt(bits, (keys, words, np.stack([tokens, before])), (after, sums), totals.tobytes())
        return pa.table({"shard": pa.array(rows["shard"], pa.int32())} | {c: pa.array(rows[c], pa.binary()) for c in ("groups", "followers", "totals")})

    return parts.groupBy("shard").applyInArrow(run, PARTS)


def columns_of(size: int, order: int) -> list[str]:
    """What is stored of groups of ``size`` words.

    ``seen``: how often the longest groups and those that begin a text occur, for others how many words came before them.
    With single words, also ``tokens``: how often they occur; and of the groups one word longer that they begin: the sum
    of ``seen`` (``follow``), and how many were seen once, twice and more often. The latter are stored there for longer
    groups too, unless just one word followed once.
    """
    return ["seen", *["tokens"] * (size == 1), *["follow", "once", "twice", "more"] * (size == 1 < order)]


def store_groups(parts: DataFrame, folder: str, size: int, order: int, bits: int) -> DataFrame:
    """Write each shard's groups of ``size`` words, and what follows groups, from rows of ``PARTS`` to ``folder``; returns ``totals``."""
    def run(shard: pa.Table) -> pa.Table:
        groups = [unpacked(x) for x in shard["groups"].to_pylist()]
        words = np.concatenate([distinct[which] for distinct, which, _ in groups], axis=1).astype(np.uint64)
        counts = np.concatenate([c for *_, c in groups], axis=1).astype(np.int64)
        after, following = (np.concatenate(x, axis=-1) for x in zip(*(unpacked(x) for x in shard["followers"].to_pylist())))
        values = np.zeros((6, words.shape[1] + len(after)), dtype=np.int64)
        values[:2, :words.shape[1]], values[2:, words.shape[1]:] = counts, following
        keys, values, _ = summed(np.concatenate([group_hashes(words), after.astype(np.uint64)]), values)
        kept = (values[0] > 0) | (values[2] > 1) | (keys == group_hashes(np.array([[BEGIN]]))[0])
        keys, values = keys[kept], values[:, kept]
        tokens, before = values[:2]
        seen = tokens if size == order else before
        table = dict(zip(("tokens", "seen", "follow", "once", "twice", "more"), (tokens, seen, *values[2:])))
        save_groups(folder, size, shard["shard"][0].as_py(), keys, np.stack([table[c] for c in columns_of(size, order)]))
        totals = sum((np.frombuffer(x, dtype=np.int64).reshape(order, -1) for x in shard["totals"].to_pylist() if x),
                     np.zeros((order, len(TOTALS)), dtype=np.int64))
        totals[size - 1] += totals_of(seen, tokens)
        return pa.table({"totals": [totals.reshape(-1).tolist()]})

    return parts.groupBy("shard").applyInArrow(run, "totals array<long>")


def discounts(counts: list[float]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, given how many were seen once to four times."""
    n1, n2, n3, n4 = counts
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


def fit(texts: DataFrame, order: int = 3, shard_bytes: int = 8 << 20) -> dict:
    """Count all of ``texts`` (``text``; null: empty) and store the model; returns its place and totals.

    A word's probability depends on the ``order`` - 1 words before it. The session's ``spark.checkpoint.dir``
    must be a folder that all machines mount, since files are mapped into memory from there.
    ``shard_bytes`` of text make one shard, which one task can merge.
    """
    spark = texts.sparkSession
    place = fresh_dir(spark, "word-model")
    folder = local_path(place)
    if folder is None:
        raise ValueError(f"the model needs a folder that all machines mount, not {place}")
    os.makedirs(folder)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, int(np.ceil(np.log2(size / shard_bytes + 1))))
    frequent = frequent_words(texts, shard_bytes)
    longest = count_groups(texts, folder, order, bits, frequent)
    parts = store_groups(store_longer_groups(longest, folder, order, bits, frequent), folder, 1, order, bits)
    sums = parts.agg(*(F.sum(F.get("totals", F.lit(i))) for i in range(order * len(TOTALS)))).first()
    totals = [dict(zip(TOTALS, (s or 0 for s in sums[i:i + len(TOTALS)]))) for i in range(0, len(sums), len(TOTALS))]
    return {"folder": folder, "bits": bits, "order": order, "frequent": frequent, "totals": totals,
            "discounts": [discounts([t[k] for k in ("once", "twice", "thrice", "four")]) for t in totals]}


def look_up(model: dict, state: dict, words: np.ndarray, followers: bool = False) -> dict[str, np.ndarray]:
    """What is stored of the groups in the columns of ``words``, by ``columns_of``; zeros for groups that are not there.

    followers: look for what follows the groups, which is stored with single words.
    """
    size = 1 if followers else len(words)
    keys, first, which = distinct(group_hashes(words))
    shards = (keys >> np.uint64(64 - model["bits"])).astype(np.int64) if size == 1 else shards_of(words[:, first], model["frequent"], model["bits"])
    order = np.argsort(smallest(shards), kind="stable")
    names = columns_of(size, model["order"])
    out = np.zeros((len(names), len(keys)), dtype=np.int64)
    edges = np.searchsorted(shards[order], np.arange((1 << model["bits"]) + 1))
    for shard in np.flatnonzero(np.diff(edges)):
        if (size, shard) not in state:
            paths = [f"{model['folder']}/{n}-{size}-{shard}.npy" for n in ("keys", "rest", "rows", "values")]
            there = os.path.exists(paths[3]) and np.load(paths[3])
            state[size, shard] = there is not False and there.size and (*(np.asarray(np.load(p, mmap_mode="r")) for p in paths[:3]), there)
        if state[size, shard]:
            stored, rest, rows, values = state[size, shard]
            own = order[edges[shard]:edges[shard + 1]]
            top = (keys[own] >> np.uint64(32)).astype(np.uint32)
            low = (keys[own].astype(np.uint32) >> np.uint32(32 - 8 * rest.itemsize)).astype(rest.dtype)
            at = np.minimum(np.searchsorted(stored, top), len(stored) - 1)
            while (later := (stored[at] == top) & (rest[at] < low) & (at < len(stored) - 1)).any():
                at += later
            out[:, own] = np.where((stored[at] == top) & (rest[at] == low), values.take(rows[at], axis=1), 0)
    return dict(zip(names, out.take(which, axis=1)))


def followers_of(model: dict, state: dict, words: np.ndarray, found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """``follow``, ``once``, ``twice`` and ``more`` of the groups in the columns of ``words``, given what ``look_up`` found of them."""
    if len(words) == 1:
        return found
    after = look_up(model, state, words, followers=True)
    bare = after["follow"] == 0  # a group without a note was followed once, if it is known at all
    after["follow"][bare] = after["once"][bare] = found["seen"][bare] > 0
    return after


def token_scores(model: dict, state: dict, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each token after those before it (columns of ``words``, the token first), and its count in training.

    What stands before a token is a group too. Within a text it ends in the column before, so that it is looked up anyway.
    """
    n = words.shape[1]
    apart = np.flatnonzero(np.append(True, (words[1:, 1:] != words[:-1, :-1]).any(axis=0)))  # others are added as columns
    previous = np.arange(-1, n - 1)
    previous[apart] = np.arange(n, n + len(apart))
    words = np.append(words, np.append(words[1:, apart], np.full((1, len(apart)), BEGIN), axis=0), axis=1)
    single, taken = model["totals"][0], model["discounts"][0]
    found = look_up(model, state, words[:1])
    seen, tokens = found["seen"][:n], found["tokens"][:n].copy()
    # A word by itself: by how many words came before it, with the rest spread over all words and one unknown.
    rest = taken[1] * single["once"] + taken[2] * single["twice"] + taken[3] * (single["distinct"] - single["once"] - single["twice"])
    chance = (seen - taken[np.minimum(seen, 3)] + (rest if single["seen"] else 1) / (single["distinct"] + 1)) / max(single["seen"], 1)
    for size in range(2, model["order"] + 1):
        taken, before = model["discounts"][size - 1], followers_of(model, state, words[:size - 1], found)
        before = {k: before[k].take(previous) for k in ("follow", "once", "twice", "more")}
        found = look_up(model, state, words[:size])
        seen = found["seen"][:n]
        rest = taken[1] * before["once"] + taken[2] * before["twice"] + taken[3] * before["more"]
        longer = (seen - taken[np.minimum(seen, 3)] + rest * chance) / np.maximum(before["follow"], 1)
        chance = np.where((before["follow"] > 0) & (words[size - 2, :n] != BEGIN), longer, chance)
    return chance, tokens


def score(docs: DataFrame, model: dict) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability by single words with add-one smoothing), ``score`` (by the model)
    and ``perplexity``.

    A null or empty text is its end alone. Repeated rows get equal scores. An empty model gives every token the same chance.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model | {"state": {}})

    def run(batch: pa.RecordBatch) -> dict:
        m, texts = shared.value, texts_of(batch)
        n, words = m["totals"][0]["tokens"], m["totals"][0]["distinct"]
        out: list[list] = [[], [], [], []]
        for a, b in slices(texts, 4 << 20):
            tokens, begins = tokens_of(texts[a:b], m["order"])
            chance, counts = token_scores(m, m["state"], tokens)
            add = lambda x: np.add.reduceat(x, begins[:-1]).tolist()
            for column, values in zip(out, (np.diff(begins).tolist(), add((counts > 0).astype(np.int64)),
                                            add(np.log10((counts + 1) / (n + words + 1))), add(np.log10(chance)))):
                column.extend(values)
        return {"doc_id": batch.column("doc_id")} | dict(zip(("n_tokens", "n_known", "base_score", "score"), out)) \
            | {"perplexity": [10 ** min(300, -s / k) for s, k in zip(out[3], out[0])]}

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model of six of seven folds of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    model = fit(docs.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model["totals"][0]["tokens"]).cast("long").alias("train_tokens"),
                                     "base_score", "score", "perplexity")
