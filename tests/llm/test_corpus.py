"""Models judged on documents that they never saw, and all stages from documents to sequences; the documents are made up."""

import os
import random
import zlib

import pytest

import corpus_pipeline
from roadlake.llm import language, toxicity

SPEECH = {"en": "the house and of river that is with from they have this which under".split(),
          "de": "das haus und der fluss ist nicht mit auch eine wird unter welche sie".split()}
FOUL = "you blasted rotten scoundrel"


def documents():
    """600 documents in two languages, one of eight of them foul, and then a few special ones."""
    rng = random.Random(6)
    out = []
    for i in range(600):
        lang = ("en", "de")[i % 2]
        words = [*rng.choices(SPEECH[lang], k=40), *(f"{rng.choice(SPEECH[lang])}{rng.choice(SPEECH[lang])}" for _ in range(20))]
        if i % 8 == 3:
            words[10:10] = FOUL.split()
        out.append((i, " ".join(words), lang, int(i % 8 == 3)))
    return out


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    place, docs = str(tmp_path_factory.mktemp("corpus")), documents()
    shared = "This line about cookies and terms of use is in many documents."
    docs += [(700 + i, f"{docs[8 * i][1]} {docs[8 * i + 2][1]}\n{shared}", "en", 0) for i in range(6)]
    docs += [(800, docs[100][1], "en", 0), (801, docs[100][1] + " river", "en", 0), (802, None, None, 0), (803, "12 + 30 = 42", None, 0)]
    spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang, _ in docs],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(i, 1, toxic) for i, _, _, toxic in docs], "doc_id long, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    return place


def rest(i, folds):
    return zlib.crc32(str(i).encode()) % folds


def test_toxicity_of_unseen_documents(spark, folder):
    got = {r.doc_id: r for r in toxicity.document_toxicity(spark, folder).collect()}
    assert len(got) == 610 and all(r.held_out == (rest(i, 5) == 0) for i, r in got.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    unseen = [(r.predicted, int(i % 8 == 3)) for i, r in got.items() if r.held_out and i < 600]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen) and any(b for _, b in unseen)


def test_languages_of_unseen_documents(spark, folder):
    got = {r.doc_id: r for r in language.document_languages(spark, folder).collect()}
    assert len(got) == 610 and all(r.held_out == (rest(i, 4) == 2) for i, r in got.items())
    assert got[802].lang_pred == got[803].lang_pred == "und"
    unseen = [(r.lang_pred, ("en", "de")[i % 2]) for i, r in got.items() if r.held_out and i < 600]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)


def test_stages_drop_what_they_should_and_nothing_else(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "sequence_id", "offset", "length").collect()
    kept = {p.doc_id for p in pieces}
    clean = {i for i in range(600) if i % 8 != 3}
    assert len(kept & clean) >= 0.98 * len(clean) and set(range(700, 706)) <= kept
    assert len(kept & set(range(3, 600, 8))) <= 2
    assert len(kept & {100, 800, 801}) == 1 and not kept & {802, 803}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048


def test_stages_run_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
