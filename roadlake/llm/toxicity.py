"""A convolutional classifier of toxic texts, trained on all labelled texts by many tasks at once.

A word's embedding is the sum of hashed embeddings of the word (twice, by two hashes, so that rare
words that share one bucket stay apart) and of its first four and five letters, which stand for
inflected forms. Filters over one, two and three words run along the text, and the strongest answer
of each filter anywhere in it decides. The threshold is set for each group of texts by language,
which is guessed from the text's own function words.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.frames import filter_batches, fold, map_batches, map_partitions, table, texts_of
from roadlake.llm.hashing import scramble, slices
from roadlake.llm.letters import letter_values, words_of
from roadlake.session import stored

BUCKETS = 1 << 18
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 12
#: Words of the texts of one training step, unless a single text has more.
STEP_WORDS = 1 << 17
#: Texts from which a task learns before its weights are put together with the others'.
TASK_TEXTS = 20_000
#: Bits that mark the documents with a label.
SLOTS = 1 << 26
#: Frequent function words, which tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that it was for on are with be this",
    "de": "der die und den von zu das mit sich des auf für ist im dem",
    "fr": "le les et des une du dans est pour qui sur au pas avec par",
    "es": "el los las y del que una por con para se su al lo como",
    "it": "il di che della per sono gli nel alla dei le questo anche più non",
    "pt": "o os do da em um uma não dos na mais das ao pelo são",
    "nl": "het een van en op te dat niet zijn voor met aan ook bij door",
}


def function_words(state: dict) -> np.ndarray:
    """By bucket of a word's first hash, the language it speaks for, from 1; 0 for other words."""
    marks = np.zeros(BUCKETS, dtype=np.int8)
    for k, words in enumerate(FUNCTION_WORDS.values()):
        pieces, _ = word_pieces([words], state)
        marks[pieces[:-2, 0]] = k + 1
    return marks


def word_pieces(texts: list[str], state: dict) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each word's four pieces, with two empty words (0) after each text; and where texts begin."""
    values, begins = letter_values(texts, state)
    starts, lengths, whole = words_of(values)
    letters = [np.where(lengths > j, values[np.minimum(starts + j, len(values) - 1)], 0) for j in range(5)]
    beginning = np.zeros(len(starts), dtype=np.uint64)
    for j in range(4):
        beginning = (beginning + letters[j]) * np.uint64(0x9E3779B97F4A7C15)
    hashes = [whole, whole * np.uint64(0xBF58476D1CE4E5B9), beginning, (beginning + letters[4]) * np.uint64(0x94D049BB133111EB)]
    firsts = np.searchsorted(starts, begins)
    places = np.arange(len(starts)) + 2 * np.repeat(np.arange(len(texts)), np.diff(firsts))
    pieces = np.zeros((len(starts) + 2 * len(texts), 4), dtype=np.int32)
    for k, h in enumerate(hashes):
        pieces[places, k] = (scramble(h + np.uint64(k)) >> np.uint64(20)).astype(np.int64) % (BUCKETS - 1) + 1
    return pieces, firsts + 2 * np.arange(len(texts) + 1)


def all_pieces(texts: list[str], state: dict) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_pieces``, for many texts, of which only a slice is taken apart at a time."""
    parts = [word_pieces(texts[a:b], state) for a, b in slices(texts)]
    offsets = np.cumsum([0, *(len(pieces) for pieces, _ in parts)])
    begins = [begins[:-1] + offset for (_, begins), offset in zip(parts, offsets)]
    return np.concatenate([pieces for pieces, _ in parts]), np.concatenate([*begins, offsets[-1:]])


class Network:
    """The weights and how much each has moved so far, both in one row of numbers of which the parts are views."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        parts = [random.normal(0, 0.05, (BUCKETS, SIZE)), *(random.normal(0, 0.3, (SIZE, w * FILTERS)) for w in WIDTHS),
                 np.full(len(WIDTHS) * FILTERS, 0.5), np.full(1, -1.0)]
        parts[0][0] = 0
        self.shapes = [p.shape for p in parts]
        self.weights = np.concatenate([p.ravel() for p in parts]).astype(np.float32)
        self.moved = np.full(len(self.weights), 1e-3, dtype=np.float32)

    def views(self, row: np.ndarray) -> list[np.ndarray]:
        """The parts of ``weights`` or ``moved``: embeddings, the filters of each width, the filters' votes and the bias."""
        ends = np.cumsum([np.prod(shape) for shape in self.shapes])
        return [part.reshape(shape) for part, shape in zip(np.split(row, ends[:-1]), self.shapes)]


def answers(words: np.ndarray, filters: list[np.ndarray], pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The answer of each filter at each word, and the words' embeddings."""
    embedded = words[pieces[:, 0]] + words[pieces[:, 1]] + words[pieces[:, 2]] + words[pieces[:, 3]]
    out = []
    for width, f in zip(WIDTHS, filters):
        parts = embedded @ f
        total = parts[:, :FILTERS].copy()
        for j in range(1, width):
            total[:-j] += parts[j:, j * FILTERS:(j + 1) * FILTERS]
        out.append(total)
    return np.concatenate(out, axis=1), embedded


def steps(sizes: np.ndarray, random: np.random.Generator) -> list[np.ndarray]:
    """All texts in random order, up to 32 a step and fewer if they are long."""
    order = random.permutation(len(sizes))
    ends = (np.diff(np.arange(len(order)) // 32) > 0) | (np.diff(np.cumsum(sizes[order]) // STEP_WORDS) > 0)
    return np.split(order, np.flatnonzero(ends) + 1)


def train(net: Network, pieces: np.ndarray, begins: np.ndarray, labels: np.ndarray, shares: np.ndarray, epochs: int) -> None:
    """Adagrad on the log loss, weighted by ``shares`` of each label; only the words where a filter answers most take part in a step."""
    random, rate = np.random.default_rng(4), 0.1
    embeddings, *filters, out, bias = net.views(net.weights)
    past = net.views(net.moved)

    def update(weights: np.ndarray, gradient: np.ndarray, sums: np.ndarray, at=slice(None)) -> None:
        sums[at] += gradient ** 2
        weights[at] -= rate * gradient / np.sqrt(sums[at])

    for _ in range(epochs):
        for chosen in steps(np.diff(begins), random):
            sizes = begins[chosen + 1] - begins[chosen]
            starts = np.cumsum(sizes) - sizes
            own = np.concatenate([pieces[a:b] for a, b in zip(begins[chosen], begins[chosen + 1])])
            replies, embedded = answers(embeddings, filters, own)
            best = np.stack([replies[a:a + n].argmax(axis=0) + a for a, n in zip(starts, sizes)])
            pooled = np.maximum(np.take_along_axis(replies, best, axis=0), 0)
            wrong = (1 / (1 + np.exp(-np.clip(pooled @ out + bias, -30, 30))) - labels[chosen]) * shares[labels[chosen]]
            wrong = wrong.astype(np.float32)
            back = wrong[:, None] * out * (pooled > 0)
            touched, slopes = [], []
            for k, (width, f) in enumerate(zip(WIDTHS, filters)):
                b, at = back[:, k * FILTERS:(k + 1) * FILTERS], best[:, k * FILTERS:(k + 1) * FILTERS]
                gradient = np.zeros_like(f)
                for j in range(width):
                    there = np.minimum(at + j, len(own) - 1)
                    columns = slice(j * FILTERS, (j + 1) * FILTERS)
                    gradient[:, columns] = np.einsum("df,dfs->sf", b, embedded[there])
                    touched.append(own[there].reshape(-1, 4))
                    slopes.append((b[:, :, None] * f[:, columns].T[None]).reshape(-1, SIZE))
                update(f, gradient, past[k + 1])
            update(out, pooled.T @ wrong, past[-2])
            bias -= np.float32(0.01) * wrong.sum()
            touched, slopes = np.concatenate(touched), np.concatenate(slopes)
            moving = slopes.any(axis=1)
            for k in range(4):
                rows, which = np.unique(touched[moving, k], return_inverse=True)
                total = np.zeros((len(rows), SIZE), dtype=np.float32)
                np.add.at(total, which, slopes[moving])
                update(embeddings, total[rows > 0], past[0], rows[rows > 0])


def raw_scores(texts: list[str], model: dict, state: dict) -> tuple[np.ndarray, np.ndarray]:
    """The log odds of each text before any threshold, and the group of its language."""
    pieces, begins = word_pieces(texts, state)
    starts = begins[:-1]
    pooled = np.maximum(np.maximum.reduceat(answers(model["words"], model["filters"], pieces)[0], starts, axis=0), 0)
    marks = model["marks"][pieces[:, 0]]
    counts = np.stack([np.add.reduceat(marks == k, starts, dtype=np.int64) for k in range(1, len(FUNCTION_WORDS) + 1)], axis=1)
    return (pooled * model["out"]).sum(axis=1, dtype=np.float64) + model["bias"], np.where(counts.max(axis=1) > 0, counts.argmax(axis=1) + 1, 0)


def best_threshold(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """The middle of the widest gap at which the two classes' shares of errors are smallest in sum; ``counts`` texts have each score and label."""
    s, which = np.unique(scores, return_inverse=True)
    toxic, clean = (np.bincount(which, counts * (labels == label), len(s)) for label in (1, 0))
    errors = (np.cumsum(toxic) / max(1, toxic.sum()) + 1 - np.cumsum(clean) / max(1, clean.sum()))[:-1]
    if not len(errors):
        return float(s[0])
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    k = best[(s[best + 1] - s[best]).argmax()]
    return float((s[k] + s[k + 1]) / 2)


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of every document with a label, for ``fit``.

    Bits set by a hash of the labelled ids, 8 MB at most, go to the documents first, so that few texts without a label are shuffled.
    """
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1))
    slot = F.xxhash64("doc_id").bitwiseAND(SLOTS - 1)
    word, bit = F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    marks = known.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    likely = docs.select("doc_id", "text").join(F.broadcast(marks), (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0), "left_semi")
    return likely.join(known.hint("shuffle_hash"), "doc_id")  # sorts no text


def learn(rows: DataFrame, net: Network, shares: np.ndarray, epochs: int) -> None:
    """Train ``net`` on all ``rows``: each task on its own, and then every weight becomes its mean over the tasks that moved it."""
    shared = rows.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own, state = copy.deepcopy(shared.value), {}
        for batch in batches:
            if batch.num_rows:
                train(own, *all_pieces(texts_of(batch), state), batch.column("toxic").to_numpy(), shares, epochs)
        places = np.flatnonzero(own.weights != shared.value.weights)
        yield {"place": places, "weight": own.weights[places].astype(float), "moved": own.moved[places].astype(float)}

    found = map_partitions(rows.select("text", "toxic"), run, "place long, weight double, moved double") \
        .groupBy("place").agg(F.avg("weight").alias("weight"), F.avg("moved").alias("moved")).toArrow()
    places = found["place"].to_numpy()
    net.weights[places], net.moved[places] = found["weight"].to_numpy(), found["moved"].to_numpy()
    shared.destroy()


def fit(rows: DataFrame, start: int = 5000, least: int = 20) -> dict:
    """A model from all ``rows`` (``doc_id``, ``text``, ``toxic`` 0 or 1) that have a text and a label.

    Three fourths of them train it and the others set its thresholds. One task finds first weights with about
    ``start`` texts, so that all tasks begin alike; then the tasks go through all texts side by side.
    A language with fewer than ``least`` texts of a label to set its threshold takes the common one.
    """
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(4_000_000))
    texts = stored(rows.where((F.length("text") > 0) & F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("long").alias("toxic"), place.alias("place")))
    training, apart = texts.where("place >= 1000000"), texts.where("place < 1000000")
    counts = {r.toxic: r["count"] for r in training.groupBy("toxic").count().collect()}
    net = Network()
    embeddings, *filters, out, bias = net.views(net.weights)
    model = {"marks": function_words({}), "thresholds": np.zeros(len(FUNCTION_WORDS) + 1), "words": embeddings, "filters": filters, "out": out, "bias": bias}
    if len(counts) < 2:  # nothing to tell apart
        embeddings[:], bias[:] = 0, -3
        return model
    n = sum(counts.values())
    first = F.when(F.col("toxic") == 1, start / 2 / counts[1]).otherwise(start / 2 / counts[0])
    learn(training.where((F.col("place") - 1_000_000) / 3_000_000 < first).repartition(1).sortWithinPartitions("place", "text"), net, np.ones(2), 8)
    if n > start:
        learn(training.coalesce(-(-n // TASK_TEXTS)), net, np.array([n / 2 / counts[0], n / 2 / counts[1]]), 1)
    scores, groups, labels, sizes = threshold_counts(apart, model)
    if len(set(labels)) == 2:
        model["thresholds"][:] = best_threshold(scores, labels, sizes)
    for g in range(len(model["thresholds"])):
        own = groups == g
        if min(sizes[own & (labels == label)].sum() for label in (0, 1)) >= least:
            model["thresholds"][g] = best_threshold(scores[own], labels[own], sizes[own])
    return model


def threshold_counts(rows: DataFrame, model: dict) -> tuple[np.ndarray, ...]:
    """Log odds in steps of 1/256, group of the language, label, and how many of all ``rows`` have these."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict:
        texts, state = texts_of(batch), {}
        parts = [raw_scores(texts[a:b], shared.value, state) for a, b in slices(texts, 1 << 17)]
        odds, groups = (np.concatenate(x) for x in zip(*parts)) if parts else ([], [])
        return {"odds": np.round(np.multiply(odds, 256)) / 256, "language": groups, "toxic": batch.column("toxic")}

    found = map_batches(rows.select("text", "toxic"), run, "odds double, language long, toxic long") \
        .groupBy("odds", "language", "toxic").count().toArrow()
    return tuple(found[name].to_numpy() for name in ("odds", "language", "toxic", "count"))


def scores_of(texts: list[str], m: dict) -> list[float]:
    scores: list[float] = []
    for a, b in slices(texts, 1 << 17):
        odds, groups = raw_scores(texts[a:b], m, m["state"])
        scores += (1 / (1 + np.exp(np.clip(m["thresholds"][groups] - odds, -30, 30)))).tolist()
    return scores


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) for every row.

    Null and empty texts are scored as texts without words. Repeated rows get equal results; very
    long texts are read whole. A model that saw only one label calls every text clean.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model | {"state": {}})

    def run(batch: pa.RecordBatch) -> dict:
        scores = scores_of(texts_of(batch), shared.value)
        return {"doc_id": batch.column("doc_id"), "score": scores, "predicted": [int(s >= 0.5) for s in scores]}

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: dict) -> DataFrame:
    """The rows of ``docs`` that the model calls clean, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model | {"state": {}})
    return filter_batches(docs, lambda batch: [s < 0.5 for s in scores_of(texts_of(batch), shared.value)])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four of five folds of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    found = predict(docs, fit(labelled(docs, labels)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
