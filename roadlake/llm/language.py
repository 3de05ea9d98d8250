"""Language identification: averaged embeddings of hashed letter groups and a linear softmax.

Groups of one to four letters, with the word's edges, are hashed to embeddings; their average
goes through a linear layer. Both are trained with stochastic gradient descent on short passages.
For prediction the two are multiplied out, so each letter group adds its scores by language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.frames import filter_batches, fold, map_batches, sample_by_label, table, texts_of
from roadlake.llm.hashing import slices
from roadlake.llm.letters import letter_values

BUCKETS = 1 << 17
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], dtype=np.uint64)


def letter_groups(texts: list[str], state: dict) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the groups of 1 to 4 letters at each letter or word edge, 0 for none; and where texts begin."""
    values, begins = letter_values(texts, state)
    inside = values != 0
    used = inside.copy()
    used[1:] |= inside[:-1]  # one edge after each word
    at = np.flatnonzero(used)
    v, inside = np.append(values[at], np.zeros(3, dtype=np.uint64)), np.append(inside[at], [False] * 3)
    n, whole, groups = len(at), np.ones(len(at), dtype=bool), []
    total = np.full(n, 0x51ED270B, dtype=np.uint64)
    for size in range(1, 5):
        total = total + (v[size - 1:n + size - 1] + np.uint64(size)) * _FACTORS[size - 1]
        if size > 2:
            whole = whole & inside[size - 2:n + size - 2]  # no edge within
        mixed = (total ^ (total >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        bucket = (mixed >> np.uint64(40)).astype(np.int32) % (BUCKETS - 1) + 1
        groups.append(np.where(whole if size > 1 else inside[:n], bucket, 0))
    return groups, np.searchsorted(at, begins)


def train(texts: list[str], labels: np.ndarray, classes: int, size: int = 8, epochs: int = 6, rate: float = 4.0,
          seed: int = 5) -> tuple[np.ndarray, float]:
    """The scores of each bucket by class, and the factor that makes the softmax of their average honest."""
    groups, begins = letter_groups(texts, {})
    groups = np.stack(groups, axis=1)
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    embeddings[0] = 0
    linear = random.normal(0, 0.5, (size, classes)).astype(np.float32)
    rows = np.flatnonzero(np.diff(begins) > 0)
    own = [groups[a:b][groups[a:b] > 0] for a, b in zip(begins[rows], begins[rows + 1])]
    order = random.permutation(len(own))
    held, order = order[:len(own) // 10], order[len(own) // 10:]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for chosen in np.array_split(random.permutation(order), max(1, len(order) // 32)):
            if not len(chosen):
                continue
            flat, sizes = np.concatenate([own[i] for i in chosen]), np.array([len(own[i]) for i in chosen])
            mean = np.add.reduceat(embeddings[flat], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
            wrong = softmax(mean @ linear)
            wrong[np.arange(len(chosen)), labels[rows[chosen]]] -= 1
            back = (wrong @ linear.T * (-step / sizes[:, None])).astype(np.float32)
            linear -= (step / 10 / len(chosen) * (mean.T @ wrong)).astype(np.float32)
            places = flat.astype(np.int64)[:, None] * size + np.arange(size)
            np.add.at(embeddings.reshape(-1), places.reshape(-1), np.repeat(back, sizes, axis=0).reshape(-1))
    scores = embeddings @ linear
    scores[0] = 0
    if not len(held):
        return scores, 1.0
    averages = np.stack([scores[own[i]].mean(axis=0) for i in held])
    loss = lambda t: -np.log(softmax(averages * t)[np.arange(len(held)), labels[rows[held]]] + 1e-6).mean()
    return scores, float(min((0.25, 0.5, 1.0, 2.0, 4.0, 8.0), key=loss))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(rows: DataFrame, per_language: int = 2500) -> dict:
    """A model from the texts and non-null ``lang`` of ``rows`` (``doc_id``, ``text``, ``lang``).

    It learns from one passage of 20 to 400 characters of each of about ``per_language`` documents
    a language. That bounds what reaches the driver. Every language is learned, however rare; each
    adds half a megabyte to the model.
    """
    length = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(380)) + 20
    start = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(F.length("text") - length + 1, F.lit(1))) + 1
    sample = (sample_by_label(rows.where(F.length("text") > 0), "lang", per_language)
              .select("lang", F.substr("text", start.cast("int"), length.cast("int")).alias("text"), "doc_id")
              .orderBy("doc_id", "lang", "text").collect())
    languages = sorted({r.lang for r in sample})
    if not languages:
        return {"languages": [], "scores": np.zeros((BUCKETS, 1), dtype=np.float32), "sharpness": 1.0}
    labels = np.array([languages.index(r.lang) for r in sample])
    scores, sharpness = train([r.text for r in sample], labels, len(languages))
    return {"languages": languages, "scores": scores, "sharpness": sharpness}


def languages_of(texts: list[str], m: dict) -> tuple[list[str], list[float]]:
    """The most likely language of each text and its probability; ``und`` and 0 without letters."""
    names, best = [], []
    for a, b in slices(texts):
        groups, begins = letter_groups(texts[a:b], m["state"])
        full = np.flatnonzero(np.diff(begins) > 0)
        chance = np.zeros((b - a, max(1, len(m["languages"]))))
        if len(full) and m["languages"]:
            starts = begins[full]
            total = sum(np.add.reduceat(m["scores"][g], starts, axis=0, dtype=np.float64) for g in groups)
            count = sum(np.add.reduceat(g > 0, starts, dtype=np.int64) for g in groups)
            chance[full] = softmax(total / count[:, None] * m["sharpness"])
        best += chance.max(axis=1).tolist()
        names += [m["languages"][k] if p > 0 else UNKNOWN for k, p in zip(chance.argmax(axis=1), chance.max(axis=1))]
    return names, best


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the probability that it is right) and ``accepted`` for every row.

    A null text or one without letters is ``und`` with score 0, and so is every text if nothing was
    learned. A prediction is rejected when it is more likely wrong than right. Repeated rows get
    equal results; very long texts are read whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model | {"state": {}})

    def run(batch: pa.RecordBatch) -> dict:
        names, scores = languages_of(texts_of(batch), shared.value)
        return {"doc_id": batch.column("doc_id"), "lang_pred": names, "score": scores, "accepted": [p >= 0.5 for p in scores]}

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, lang_pred string, score double, accepted boolean")


def keep_known_languages(docs: DataFrame, model: dict) -> DataFrame:
    """The rows of ``docs`` whose language the model accepts, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model | {"state": {}})
    return filter_batches(docs, lambda batch: [p >= 0.5 for p in languages_of(texts_of(batch), shared.value)[1]])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the documents."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    found = predict(docs, fit(docs.where(~held_out).select("doc_id", "text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
