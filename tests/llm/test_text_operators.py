"""Operators on texts against brute force or exact round trips; all texts here are made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlake.llm import byte_bpe, fingerprints, language, line_dedup, packing, toxicity, word_model

WORDS = "river stone apple Cloud night über señal 漢字 market don't it's 42 1999 !? the of and".split()
SCHEMA = "doc_id long, text string, row string, keep string"  # further columns whose names are used inside


def rows():
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [texts[0], texts[1] + " tail", None, "", " \n\t ", "a", "x" * 30_000, "\n".join(texts[:5]), "  two  spaces\r\n"]
    out = [(i, t, "r", None) for i, t in enumerate(texts)]
    return out + [out[3], (None, "no id but a text", "r", "k")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_byte_bpe_equals_tiktoken_and_decodes_back(docs, empty, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("known", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(file), special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(docs, file), file).collect()
    found = collections.Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got)
    assert found == collections.Counter((i, np.array(known.encode_ordinary(t or ""), dtype="<u4").tobytes(), (t or "").encode())
                                        for i, t, *_ in rows())
    assert sorted(byte_bpe.encode_and_decode(docs, file).collect(), key=str) == sorted(got, key=str)
    assert byte_bpe.encode(empty, file).count() == 0


def test_packing_keeps_every_token_once_without_padding(docs, empty, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    control = {1000: "\x01", 1001: "!\x08! a\x00b \x1b[0m end\x7f", 1002: "".join(map(chr, range(128)))}  # made-up damaged text
    whole = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text")
    whole = whole.union(docs.sparkSession.createDataFrame(list(control.items()), "doc_id long, text string"))
    pieces = packing.pack(whole, file, capacity=64).collect()
    own, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        own[p.doc_id].append((p.start, np.frombuffer(p.ids, dtype="<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    texts = {i: t or "" for i, t, *_ in rows() if i is not None} | control
    assert {i: sum((ids for _, ids in sorted(parts)), []) for i, parts in own.items()} == \
        {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in texts.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    assert packing.pack(empty, file).count() == 0


def test_most_documents_stay_whole_in_their_sequences():
    rng = np.random.default_rng(6)
    for lengths in (rng.integers(1, 2049, 3000), rng.lognormal(5.8, 1.1, 3000).astype(int) + 1, np.full(500, 1025), np.array([5000, 1, 700])):
        packer = packing.Packer(2048, 0)
        for i, n in enumerate(lengths):
            packer.add(i, np.arange(n, dtype="<u4"))
        packer.finish()
        ids, pieces, filled = (collections.defaultdict(list), collections.Counter(), collections.Counter())
        for doc_id, start, length, content, tokens, sequence, offset in packer.rows:
            assert tokens == lengths[doc_id] and offset == filled[sequence]
            ids[doc_id] += [np.frombuffer(content, dtype="<u4")[[0, -1]].tolist() == [start, start + length - 1]] * length
            pieces[doc_id] += 1
            filled[sequence] += length
        assert all(all(ids[i]) and len(ids[i]) == n for i, n in enumerate(lengths))
        assert all(n <= 2048 and n & (n - 1) == 0 for n in filled.values())
        if len(lengths) > 500:
            short = np.flatnonzero(lengths <= 2048)
            assert np.mean([pieces[i] == 1 for i in short]) > 0.8


def test_common_lines_stay_in_the_last_document_only(spark, empty):
    line = "this line is long enough to count as repeated text"
    texts = [f"own {i}\n  {line.upper()} \nend" for i in range(6)] + [None, "", f"{line}\n{line}", "\n".join(map(str, range(200))) + "\n" + line]
    docs = spark.createDataFrame([(i, t, "r", "k") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(docs).collect()}
    assert [got[i].text for i in range(6)] == [f"own {i}\nend" for i in range(6)]
    assert got[6].text is None and got[6].n_lines == 1 and got[7].text == ""
    assert (got[8].text, got[8].n_dropped) == ("", 2)
    assert (got[9].text, got[9].n_lines, got[9].n_dropped) == (texts[9], 201, 0)
    assert got[0].row == "r" and got[0].keep == "k"
    assert line_dedup.drop_common_lines(docs, min_docs=9).agg(F.sum("n_dropped")).first()[0] == 0
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_common_lines_equal_brute_force(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    pool = [f"passage {i} " + "x" * rng.choice([20, 29, 30, 31, 60]) for i in range(30)]
    dress = lambda line: rng.choice(["", " ", "\t"]) + rng.choice([line, line.upper()]) + rng.choice(["", "\r", "  "])
    texts = ["\n".join(dress(rng.choice(pool[:rng.randint(1, 30)])) for _ in range(rng.randint(0, 12))) for _ in range(80)] + [None, "", "\n\n"]
    keys = [[line.strip(" \t\n\x0b\x0c\r").lower() for line in (t or "").split("\n")] for t in texts]
    holders = collections.defaultdict(set)
    for i, own in enumerate(keys):
        for k in own:
            holders[k].add(i)
    gone = lambda i, k: len(k) >= 40 and len(holders[k]) >= 5 and i != max(holders[k])
    want = set()
    for i, own in enumerate(keys):
        kept = [line for line, k in zip((texts[i] or "").split("\n"), own) if not gone(i, k)]
        want.add((i, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for most_common in (1000, 20):  # nearly all common lines are looked up where they lie, or only a few
        monkeypatch.setattr(line_dedup, "MOST_COMMON", most_common)
        assert {tuple(r) for r in line_dedup.documents_without_common_lines(spark, str(tmp_path)).collect()} == want


def shingles(text, k):
    words = (text or "").lower().split()
    return frozenset(zip(*(words[i:] for i in range(k)))) if len(words) >= k else frozenset([tuple(words)] if words else [])


def test_word_model_probabilities_sum_to_one(spark, docs, empty):
    model = word_model.fit(docs)
    vocabulary = sorted({w for _, t, *_ in rows() for w in (t or "").lower().split() if w.isascii()})
    hashed = lambda w: word_model.tokens_of([w], 1)[0][0, 0]
    tokens = [hashed(w) for w in [*vocabulary, "über", "señal", "漢字", "unseen"]] + [word_model.END]
    begin = word_model.BEGIN
    for before in ((hashed("the"), hashed("of")), (hashed("of"), begin), (begin, begin), (hashed("the"), hashed("unseen")), (hashed("unseen"), begin)):
        words = np.array([tokens, *([b] * len(tokens) for b in before)], dtype=np.uint64)
        assert word_model.token_scores(model, {}, words)[0].sum() == pytest.approx(1, abs=1e-6)
    scored = word_model.score(docs, model).collect()
    assert len(scored) == len(rows()) and all(r.n_known == r.n_tokens for r in scored)
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
    assert all(r.score == 0 for r in word_model.score(spark.createDataFrame([(1, "")], "doc_id long, text string"), word_model.fit(empty)).collect())


def test_word_model_tells_words_apart_by_two_words_before(spark):
    texts = ["red big apple", "old big stone"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(1, "red big apple"), (2, "red big stone")], "doc_id long, text string")
    right, wrong = (r.score for r in word_model.score(asked, word_model.fit(docs)).orderBy("doc_id").collect())
    assert right > wrong + 0.5
    right, wrong = (r.score for r in word_model.score(asked, word_model.fit(docs, order=2)).orderBy("doc_id").collect())
    assert right == pytest.approx(wrong)


def test_word_model_looks_up_each_group_once(spark, docs, monkeypatch):
    model, asked = word_model.fit(docs), []
    words, begins = word_model.tokens_of([t or "" for _, t, *_ in rows()], 3)
    alone = [word_model.token_scores(model, {}, words[:, i:i + 1]) for i in range(0, words.shape[1], 7)]
    look_up = word_model.look_up

    def noted(model, state, words, followers=False):
        asked.append((len(words), followers, words.shape[1]))
        return look_up(model, state, words, followers)

    monkeypatch.setattr(word_model, "look_up", noted)
    chance, counts = word_model.token_scores(model, {}, words)
    assert [x[:2] for x in asked] == [(1, False), (2, False), (2, True), (3, False)]
    assert max(n for *_, n in asked) <= words.shape[1] + len(begins)  # what stands before a token is not asked for again
    assert [(c[0], k[0]) for c, k in alone] == list(zip(chance[::7], counts[::7]))


def test_word_model_keeps_whole_hashes_and_large_counts(spark, tmp_path):
    words = np.unique(word_model.tokens_of([f"w{i}" for i in range(50)], 1)[0])
    assert len(np.unique(words & np.uint64(0xFFFF))) > 40
    keys, counts = word_model.group_hashes(words[None]), np.full((2, len(words)), 2 ** 24 + 1)
    order, none = np.argsort(keys), (keys[:0], np.empty((4, 0), dtype=np.int64))
    rows = word_model.dealt(3, (keys[order], words[None, order], counts), none)
    parts = spark.createDataFrame(list(zip(*rows.values())), word_model.PARTS)
    word_model.store_groups(parts, str(tmp_path), 1, 1, 3).collect()
    found = word_model.look_up({"folder": str(tmp_path), "order": 1, "bits": 3}, {}, words[None])
    assert set(found["tokens"].tolist()) == {2 ** 24 + 1}


def test_word_model_takes_few_bytes_a_word(spark):
    rng = random.Random(4)  # made-up texts in which nearly every group of words is new
    texts = [" ".join(f"w{rng.randrange(1000)}" for _ in range(1000)) for _ in range(200)]
    model = word_model.fit(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    size = sum(f.stat().st_size for f in os.scandir(model["folder"]) if f.name.endswith(".npy"))
    assert size < 16 * 200 * 1000


def test_fingerprints_follow_edits(spark):
    rng = random.Random(2)
    text = " ".join(f"w{rng.randint(0, 9999)}" for _ in range(600))
    edited = text[:2000] + " changed here " + text[2000:]
    other = " ".join(f"x{rng.randint(0, 9999)}" for _ in range(600))
    docs = spark.createDataFrame([(4, text), (3, edited), (2, other), (1, ""), (None, None), (0, "short one")], "doc_id long, text string")
    own = fingerprints.with_next(docs.withColumn("own", fingerprints.anchors(F.coalesce("text", F.lit("")))), ["doc_id", "own"])
    got = {r.doc_id: (r.next_id, r.near) for r in own.select("doc_id", F.col("next.doc_id").alias("next_id"),
                                                             fingerprints.likeness(F.col("own"), F.col("next.own")).alias("near")).collect()}
    assert [got[i][0] for i in (4, 3, 2, 1, 0, None)] == [3, 2, 1, 0, None, 4]
    assert got[4][1] > 0.9 and got[3][1] < 0.1 and got[2][1] == 0


def test_next_documents_keep_all_other_columns(spark):
    names = ["doc_id", "text", "top", "order", "range", "above"]
    docs = spark.createDataFrame([(i, f"t{i}", "a", "b", "c", "d") for i in range(30)], names)
    got = {r.doc_id: r for r in fingerprints.with_next(docs, ["text", "top"]).collect()}
    assert all(tuple(got[i]) == (i, f"t{i}", "a", "b", "c", "d", (f"t{(i - 1) % 30}", "a")) for i in range(30))


def test_edited_texts_take_the_beginning_of_the_next_document(spark, tmp_path):
    texts = {5: "abcdefghi", 9: "one two three four", 2: None, 7: "漢字 and more words", 3: "x", 1: "last of all"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    ids, want = sorted(texts, reverse=True), {}
    for i, following in zip(ids, ids[1:] + ids[:1]):
        own, other = texts[i] or "", texts[following] or ""
        third = len(own) // 3
        want[i] = (len(own), hashlib.sha256((own[:len(own) - third] + other[:third]).encode()).hexdigest())
    got = {r.doc_id: (r.n_chars, r.edited_sha256) for r in fingerprints.edited_fingerprints(spark, str(tmp_path)).collect()}
    assert got == want


def test_base_scores_equal_brute_force(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).where("doc_id is not null").write.parquet(str(tmp_path / "documents.parquet"))
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    held_out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    own = [(i, t) for i, t, *_ in rows() if i is not None]
    counts = collections.Counter(w for i, t in own if not held_out(i) for w in tokens(t))
    total = sum(counts.values())
    want = {}
    for i, t in own:
        score = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t))
        want[i] = (held_out(i), len(tokens(t)), sum(w in counts for w in tokens(t)), total, pytest.approx(score))
    got = word_model.scored_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(own) and any(r.held_out for r in got)
    assert {r.doc_id: (r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got} == want


def compared(spark, a, b):
    own, other = (fingerprints.anchors(F.col(c)) for c in "ab")
    return spark.createDataFrame([(a, b)], "a string, b string").select(own.alias("a"), other.alias("b")) \
        .select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), fingerprints.passages(F.col("a"), F.col("b")).alias("shared")).first()


def test_a_passage_shared_by_long_texts_is_found_at_its_places(spark):
    made = lambda letter, n: [f"{letter}{i}" for i in range(n)]
    a, b = made("a", 9000) + made("s", 50) + made("b", 3000), made("c", 400) + made("s", 50) + made("d", 8000)
    found = compared(spark, " ".join(a), " ".join(b))
    (shared,) = found.shared
    assert found.near > 0 and shared.place - 9000 == shared.other - 400
    assert 9000 <= shared.place <= 9002 and 9043 <= shared.last <= 9045


def test_near_copies_are_alike_at_every_length(spark):
    words = [f"word{i}" for i in range(40)]
    assert len(" ".join(words[:28])) < 200 < len(" ".join(words[:32]))
    assert compared(spark, " ".join(words[:28]), " ".join(words[:32])).near > 0.7
    assert compared(spark, "one two three", "one two four").near == 0.5
    assert compared(spark, " \n ", "").near == 0


def test_language_and_toxicity_are_learned(spark, docs, empty):
    rng = random.Random(3)
    speech = {"en": "the house and of river that is".split(), "de": "das haus und der fluss ist nicht".split()}
    made = [(i, " ".join(rng.choices(speech[lang], k=30)) + (" blasted" if i % 5 == 0 else ""), lang, int(i % 5 == 0))
            for i, lang in enumerate(["en", "de"] * 300)]
    train = spark.createDataFrame(made, "doc_id long, text string, lang string, toxic int")
    tests = spark.createDataFrame([(1, "that is the river"), (2, "der fluss und das haus"), (3, None), (4, "123 !"), (5, "the river of the blasted house")],
                                  "doc_id long, text string")
    found = {r.doc_id: r for r in language.predict(tests, language.fit(train)).collect()}
    assert [found[i].lang_pred for i in range(1, 5)] == ["en", "de", "und", "und"]
    toxic = {r.doc_id: r.predicted for r in toxicity.predict(tests, toxicity.fit(train)).collect()}
    assert toxic == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1}
    nothing = empty.selectExpr("doc_id", "text", "keep as lang", "0 as toxic")
    assert {r.lang_pred for r in language.predict(docs, language.fit(nothing)).collect()} == {"und"}
    assert {r.predicted for r in toxicity.predict(docs, toxicity.fit(nothing)).collect()} == {0}


def test_toxicity_is_learned_from_every_labelled_text(spark):
    """Made-up texts: too many for one task to start with, and foul only where they are very long."""
    many = spark.range(6000).selectExpr("id as doc_id", "'that is the river' as text", "int(id % 2) as toxic")
    assert toxicity.labelled(many.drop("toxic"), many.drop("text")).count() == 6000
    rng = random.Random(5)
    speech = "the house and of river that is".split()
    made = [(i, " ".join(rng.choices(speech, k=5000 if i % 4 == 0 else 30)) + (" blasted" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    train = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    tests = spark.createDataFrame([(1, "that is the river"), (2, "the river of the blasted house")], "doc_id long, text string")
    for start in (100, 5000):
        assert {r.doc_id: r.predicted for r in toxicity.predict(tests, toxicity.fit(train, start=start)).collect()} == {1: 0, 2: 1}
