"""Fingerprint groups, vector clusters and vector codes against brute force; all rows are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from roadlake.llm.simhash import fingerprint, near_copies, near_fingerprints
from roadlake.llm.vector_clusters import cluster
from roadlake.llm.vector_codes import compress
from roadlake.operators.graph import connected_components


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    groups = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in groups]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """The smallest place reachable from each place over fingerprints at most two bits apart."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_documents_are_grouped_as_by_comparing_all_pairs(spark):
    rng = random.Random(3)
    words = "river Stone apple CLOUD night über 漢字 market the of and Éclair".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(80)]
    texts += [t + " tail" for t in texts[:20]] + [texts[0].upper(), "", " \t\n", "one", "two words", "a b c d", "long " * 300_000 + "end"]
    texts += [" ".join([str(i)] + ["same line of words again"] * 90) for i in range(40)]  # a family of near copies
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    got = near_copies(spark.createDataFrame([*rows, rows[5], (None, "one", 1, "x"), (None, "no id at all", 1, "x")],
                                            "doc_id long, text string, fingerprint int, key string")).collect()
    prints = [slow_fingerprint(t) for t in texts[:-41]] + [fingerprint(texts[-41]) % 2 ** 64] + [slow_fingerprint(t) for t in texts[-40:]]
    want = {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, slow_groups(prints)))}
    assert {tuple(r) for r in got if r.doc_id is not None} == want
    assert len(got) == len(rows) + 3
    assert {r.component_id for r in got if r.doc_id is None} == {texts.index("one"), None}
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_pair_of_bits_escapes(spark):
    rng = random.Random(4)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    base = [rng.getrandbits(64) for _ in range(300)]
    pairs = [(a, b) for a in range(64) for b in range(a, 64)]
    near = [(base[i % 300], base[i % 300] ^ (1 << a | 1 << b)) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame([(signed(x),) for x in {p for pair in near for p in pair}], "fingerprint long")
    group = {r.node: r.component for r in connected_components(near_fingerprints(df)).collect()}
    assert all(group[signed(a)] == group[signed(b)] for a, b in near)


@pytest.fixture(scope="module")
def vectors(spark):
    numbers = np.random.default_rng(7).normal(0, 0.3, (900, 8))
    numbers[100:400] = numbers[100]  # repeated vectors: ties and empty clusters
    numbers[500] = 900.0
    rows = [(i, v.tolist(), i % 3 or None, "r") for i, v in enumerate(numbers)]
    odd = [(900, None, 1, "r"), (901, [1.0, None] * 4, 1, "r"), (902, [float("nan")] * 8, 1, "r"), (903, [float("inf")] * 8, 1, "r"), (None, [1.0] * 8, 1, "r")]
    return numbers, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, rows string").repartition(5)


def squares(v, c):
    return np.square(v[:, None, :] - c[None, :, :]).sum(axis=2)


def moved(v, near, c):
    return np.array([v[near == k].sum(axis=0) // (near == k).sum() if (near == k).any() else c[k] for k in range(len(c))])


@pytest.mark.parametrize("k, rounds", [(12, 6), (1, 2), (3, 0)])
def test_clusters_equal_comparing_with_every_centroid(vectors, k, rounds):
    v = np.floor(vectors[0] * 256).astype(int)
    centres = v[sorted(range(900), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]]
    for _ in range(rounds):
        centres = moved(v, squares(v, centres).argmin(axis=1), centres)
    d = squares(v, centres)
    near, best = d.argmin(axis=1), d.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    want = {(i, near[i], best[i], best[near == near[i]].sum(), best.sum(), digest[near[i]]) for i in range(900)}
    assert {tuple(r) for r in cluster(vectors[1], k, rounds, size=8).collect()} == want


def test_codes_equal_comparing_with_every_entry(vectors):
    v = np.floor(vectors[0] * 1024).astype(int)
    books = [v[:20, 4 * p:4 * p + 4] for p in range(2)]
    for _ in range(5):
        books = [moved(v[:, 4 * p:4 * p + 4], squares(v[:, 4 * p:4 * p + 4], b).argmin(axis=1), b) for p, b in enumerate(books)]
    d = [squares(v[:, 4 * p:4 * p + 4], b) for p, b in enumerate(books)]
    want = {(i, i % 3 or None, "".join(f"{x[i].argmin():02x}" for x in d), sum(x[i].min() for x in d)) for i in range(900)}
    codes, found = compress(vectors[1], keep=("label",), parts=2, entries=20, rounds=5)
    assert {tuple(r) for r in codes.collect()} == want
    assert (found == np.array(books)).all()


def test_vectors_of_other_lengths_and_empty_tables(spark, vectors):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, []), (3, [])], "vec_id long, embedding array<double>")
    codes = compress(rows, parts=4, entries=2, rounds=0)[0]
    assert sorted(tuple(r) for r in codes.collect()) == [(1, "00000000", 0), (2, "00010000", 0), *[(3, "00010000", 1024 ** 2)] * 2]
    assert compress(rows, rounds=1)[0].count() == 4
    assert cluster(rows, 2, 1, size=2).count() == 1
    for empty in (vectors[1].limit(0), vectors[1].where("vec_id = 900")):
        assert cluster(empty, 3, 2, size=8).count() == 0
        assert compress(empty)[0].count() == 0
