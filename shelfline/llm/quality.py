"""Quality scores from random-indexing word vectors and a small neural network.

Every word and every word shape (such as ``Aa.`` or ``AA!``) has a fixed sparse random
vector. A word's own vector is that plus the vectors of all its neighbours, summed over the
whole corpus, so words and shapes used alike end up close together. Words are kept in hashed
rows, so the table has the same size for every corpus. Labelled documents add one more
context: how much more often a row occurs in good documents than in bad ones.

A document is described by the mean of its vectors and by its most telling rows. A network
with one hidden layer turns that into a probability, and a temperature fitted on documents
that the network has not learned from keeps the probabilities honest.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.samples import fold_of, labelled_sample
from shelfline.llm.tables import add_up_sections, map_arrow, read

PER_CLASS = 6_000
FOLDS, HELD_OUT = 3, 1
ROWS, SHAPE_ROWS, WIDTH, SPARSE = 1 << 14, 1 << 10, 48, 4
REPEATED = ROWS - 1
SECTIONS = 64
FLUSH = 400_000
CACHED_WORDS = 200_000
HIDDEN = 24

_codes: dict[str, int] = {}


def _code(token: str) -> int:
    """Row of the word's first letters and row of its shape, in one number."""
    letters = "".join(filter(str.isalpha, token)).lower()[:6]
    shape = []
    for char in token:
        kind = "A" if char.isupper() else "a" if char.isalpha() else "0" if char.isdigit() else char
        if not shape or shape[-1] != kind:
            shape.append(kind)
    word_row = zlib.crc32(letters.encode("utf-8", "surrogatepass")) % (ROWS - SHAPE_ROWS)
    shape_row = ROWS - SHAPE_ROWS + zlib.crc32("".join(shape[:6]).encode("utf-8", "surrogatepass")) % (SHAPE_ROWS - 1)
    if len(_codes) >= CACHED_WORDS:
        _codes.clear()
    _codes[token] = word_row * ROWS + shape_row
    return _codes[token]


def encode(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Word rows and shape rows of a text; a word equal to the one before it has a shape row of its own."""
    tokens = (text or "").split()
    known = _codes.get
    codes = np.fromiter([known(t) or _code(t) for t in tokens], np.int64, len(tokens))
    words, shapes = codes // ROWS, codes % ROWS
    shapes[1:][codes[1:] == codes[:-1]] = REPEATED
    return words, shapes


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries that are not zero, for each row."""
    rng = np.random.default_rng(11)
    return rng.integers(0, WIDTH, (ROWS, SPARSE)), rng.choice([-1.0, 1.0], (ROWS, SPARSE))


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors of length 1, from the neighbours of all words of all whole texts.

    Each task sums its own documents; the sums are added up in sections, and the finished
    table, whose size is fixed, comes to the driver.
    """

    import pyarrow as pa

    def sums(batches):
        places, signs = index_vectors()
        total = np.zeros(ROWS * WIDTH)
        rows, others, held = [], [], 0

        def flush():
            a, b = np.concatenate(rows), np.concatenate(others)
            for x, y in ((a, b), (b, a)):
                for j in range(SPARSE):
                    np.add(total, np.bincount(x * WIDTH + places[y, j], signs[y, j], ROWS * WIDTH), out=total)
            rows.clear()
            others.clear()

        for batch in batches:
            for text in batch.column("text"):
                for line in encode(text.as_py()):
                    rows.append(line[:-1])
                    others.append(line[1:])
                    held += len(line)
                if held >= FLUSH:
                    flush()
                    held = 0
        if rows:
            flush()
        parts = total.reshape(SECTIONS, -1)
        yield pa.RecordBatch.from_pydict({"section": pa.array(range(SECTIONS), pa.int32()), "sums": [p.tobytes() for p in parts]})

    sections = add_up_sections(docs.select("text").mapInArrow(sums, "section int, sums binary"), "float64")
    vectors = np.zeros((SECTIONS, ROWS * WIDTH // SECTIONS))
    for section, total in sections.items():
        vectors[section] = total
    return _with_own_vectors(vectors.reshape(ROWS, WIDTH))


def _with_own_vectors(contexts: np.ndarray) -> np.ndarray:
    places, signs = index_vectors()
    own = np.zeros((ROWS, WIDTH))
    np.add.at(own, (np.arange(ROWS)[:, None], places), signs)
    contexts = contexts - contexts.mean(0)
    norms = np.linalg.norm(contexts, axis=1, keepdims=True)
    return (own / np.sqrt(SPARSE) + contexts / np.maximum(norms, 1e-9)).astype(np.float32)


@dataclass
class Model:
    vectors: np.ndarray
    leaning: np.ndarray
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None
    hidden: np.ndarray | None = None
    output: np.ndarray | None = None
    temperature: float = 1.0

    def describe(self, text: str | None) -> np.ndarray:
        words, shapes = encode(text)
        if not len(words):
            return np.zeros(2 * WIDTH + 6, np.float32)
        lean = self.leaning[words]
        telling = np.sort(np.unique(lean))
        low, high = telling[:3], telling[::-1][:3]
        extra = [lean.mean(), (lean < -1).mean(), low[0], low.mean(), high.mean(), np.log1p(len(words)) / 5]
        return np.concatenate([self.vectors[words].mean(0), self.vectors[shapes].mean(0), extra]).astype(np.float32)

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner = np.tanh(_with_one((x - self.mean) / self.spread) @ self.hidden)
        return _with_one(inner) @ self.output

    def score(self, text: str | None) -> float:
        if self.hidden is None or not (text or "").strip():
            return 0.0
        logit = float(self.logits(self.describe(text)[None, :])[0]) / self.temperature
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x), x.dtype)])


def class_leaning(sample: DataFrame) -> np.ndarray:
    """Per row, the log ratio of its shares in good and bad documents, near 0 for rare rows."""

    def count(batch):
        counts = np.zeros((2, ROWS), np.int64)
        sizes = [0, 0]
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts[label][np.unique(encode(text)[0])] += 1
            sizes[label] += 1
        return {"label": [0, 1], "n": sizes, "counts": [c.tolist() for c in counts]}

    found, sizes = np.zeros((2, ROWS)), np.zeros(2)
    sums = map_arrow(sample, count, "label int, n long, counts array<long>").select("label", "n", F.posexplode("counts"))
    for row in sums.groupBy("label", "pos").agg(F.sum("col").alias("c"), F.sum("n").alias("n")).where("c > 0").collect():
        found[row["label"], row["pos"]] = row["c"]
        sizes[row["label"]] = row["n"]
    share = (found + 0.5) / (sizes[:, None] + 1)
    seen = found.sum(0)
    return (np.log(share[1] / share[0]) * seen / (seen + 5)).astype(np.float32)


def train(docs: DataFrame, sample: DataFrame, seed: int = 3) -> Model:
    """Fit the classifier; ``sample`` holds ``text`` and ``label`` (1: good quality).

    One part of the sample gives the rows' leaning, another trains the network, the last
    sets the temperature; a text's hash decides its part, so copies stay together. Without
    both classes the model scores every text 0.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(10))
    model = Model(context_vectors(docs), class_leaning(sample.where(part < 4)))

    def describe(batch):
        rows = [model.describe(t) for t in batch.column("text").to_pylist()]
        return {"x": [r.tobytes() for r in rows], "label": batch.column("label"), "part": batch.column("part")}

    rows = map_arrow(sample.where(part >= 4).withColumn("part", part), describe, "x binary, label int, part int").collect()
    y = np.array([r["label"] for r in rows])
    if len(set(y)) < 2:
        return model
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows], np.float64)
    tuning = np.array([r["part"] for r in rows]) == 9
    if len(set(y[tuning])) < 2 or len(set(y[~tuning])) < 2:
        tuning = np.zeros(len(y), bool)
    fit_network(model, x[~tuning], y[~tuning], seed)
    check = tuning if tuning.any() else ~tuning
    logits, truth = model.logits(x[check]), y[check]
    model.temperature = min(np.geomspace(0.5, 8, 40), key=lambda t: _loss(logits / t, truth))
    return model


def _class_weights(y: np.ndarray) -> np.ndarray:
    return np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float((_class_weights(y) * np.logaddexp(0, np.where(y == 1, -logits, logits))).sum())


def fit_network(model: Model, x: np.ndarray, y: np.ndarray, seed: int, steps: int = 400, rate: float = 0.01) -> None:
    """Train both layers by Adam on all rows at once, with a small penalty on large weights."""
    model.mean, model.spread = x.mean(0), x.std(0) + 1e-3
    rng = np.random.default_rng(seed)
    inputs = _with_one((x - model.mean) / model.spread)
    weights = [rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), rng.normal(0, 0.1, HIDDEN + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    each = _class_weights(y)
    for step in range(1, steps + 1):
        inner = np.tanh(inputs @ weights[0])
        error = each * (1 / (1 + np.exp(-np.clip(_with_one(inner) @ weights[1], -30, 30))) - y)
        back = np.outer(error, weights[1][:-1]) * (1 - inner**2)
        slopes = [inputs.T @ back + 1e-3 * weights[0], _with_one(inner).T @ error + 1e-3 * weights[1]]
        for w, g, (m, v) in zip(weights, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g**2 - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.hidden, model.output = weights


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher: more likely good) for each row, from its whole text.

    Null, empty and blank texts score 0. Rows with equal ids are scored one by one. Only
    ``doc_id`` and ``text`` are read. The model has a fixed size and is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch):
        return {"doc_id": batch.column("doc_id"), "score": [shared.value.score(t) for t in batch.column("text").to_pylist()]}

    return map_arrow(docs.selectExpr("cast(doc_id as long) doc_id", "text"), score, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether its label was held out from learning."""
    docs = read(spark, folder, "documents")
    usable = fold_of(FOLDS) != HELD_OUT
    model = train(docs, labelled_sample(docs, read(spark, folder, "labels"), "quality", usable, PER_CLASS))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(fold_of(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
