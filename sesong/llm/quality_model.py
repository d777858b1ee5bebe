"""A learned quality score: random-indexing word vectors, pooled per document, and a small neural network.

Every word has a fixed random index vector with few entries.  A word's context
vector sums the index vectors of its neighbours over the whole corpus.  The
vocabulary is hashed into a fixed number of rows, so the table of vectors has
the same size for any corpus and adds up across tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sesong.llm.columns import with_computed
from sesong.llm.text_arrays import Texts, mix

ROWS, DIMENSIONS, WINDOW = 1 << 15, 64, 2
PARTS = 16


def _row(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(ROWS)).astype(np.int64)


def _contexts(texts: Texts) -> np.ndarray:
    """The summed index vectors of all words' neighbours, as a flat table of ``ROWS`` x ``DIMENSIONS``."""
    words, documents = texts.word_hashes, texts.word_documents
    at, signs = [], []
    for entry in (1, 2):  # the entries of a word's index vector
        index = mix(words + np.uint64(entry))
        dimension = (index % np.uint64(DIMENSIONS)).astype(np.int64)
        sign = np.where(index >> np.uint64(63), 1.0, -1.0)
        for distance in range(1, WINDOW + 1):
            near = np.flatnonzero(documents[distance:] == documents[:-distance])
            for word, neighbour in ((near, near + distance), (near + distance, near)):
                at.append(_row(words[word]) * DIMENSIONS + dimension[neighbour])
                signs.append(sign[neighbour])
    return np.bincount(np.concatenate(at), np.concatenate(signs), ROWS * DIMENSIONS)


TABLE = "part long, tasks long, sums binary"


def _rows(tables: dict[int, np.ndarray], tasks: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "part": pa.array(tables, pa.int64()), "tasks": pa.array([tasks] * len(tables), pa.int64()),
        "sums": pa.array([table.tobytes() for table in tables.values()], pa.binary())})


def _count_contexts(batches):
    table = np.zeros(ROWS * DIMENSIONS)
    for batch in batches:
        for texts in Texts.of(batch.column(0)).slices():
            table += _contexts(texts)
    yield _rows(dict(enumerate(np.split(table.astype(np.int32), PARTS))), TaskContext.get().partitionId() // 100)


def _add_tables(kind):
    def run(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums")):
                sums = np.frombuffer(sums.as_py(), kind).astype(np.int64)
                totals[part] = totals[part] + sums if part in totals else sums
        yield _rows(totals, 0)

    return run


def learn_word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The context vectors (``ROWS`` x ``DIMENSIONS``) of all words in ``docs``, scaled to length one.

    Each task sends one table of fixed size.  The tables of a hundred tasks are
    added up first, then those sums, in parts that different tasks handle."""
    tables = docs.select(text).mapInArrow(_count_contexts, TABLE)
    tables = tables.repartition("part", "tasks").mapInArrow(_add_tables(np.int32), TABLE)
    rows = tables.repartition("part").mapInArrow(_add_tables(np.int64), TABLE).collect()
    vectors = np.zeros((PARTS, ROWS * DIMENSIONS // PARTS))
    for row in rows:
        vectors[row["part"]] = np.frombuffer(row["sums"], np.int64)
    vectors = vectors.reshape(ROWS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """For each text the mean of its words' vectors, their spread, and the logarithm of its length.

    Zeros for a text without words."""
    features = np.zeros((len(texts), 2 * DIMENSIONS + 1), np.float32)
    documents = texts.word_documents
    if len(documents):
        found = vectors[_row(texts.word_hashes)]
        starts = np.flatnonzero(np.diff(documents, prepend=-1))
        counts = np.diff(np.append(starts, len(documents)))[:, None]
        mean = np.add.reduceat(found, starts) / counts
        square = np.add.reduceat(found * found, starts) / counts
        features[documents[starts]] = np.hstack((mean, np.sqrt(np.maximum(square - mean * mean, 0)), np.log1p(counts)))
    return features


def _features(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros((0, 2 * DIMENSIONS + 1), np.float32),
                           *(pooled(texts, vectors) for texts in Texts.of(column).slices())])


class Network(NamedTuple):
    """A network with one hidden layer, its input scaling and its temperature."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh((features - self.mean) / self.scale @ self.hidden + self.hidden_bias)
        return 1 / (1 + np.exp(-np.clip((inner @ self.out + self.out_bias) / self.temperature, -500, 500)))


def fit_network(features: np.ndarray, labels: np.ndarray, units: int = 32, epochs: int = 60, seed: int = 0) -> Network:
    """Train on four fifths of the rows by Adam and set the temperature on the last fifth.

    With fewer than ten rows or a single class every text gets the labels' mean."""
    random = np.random.default_rng(seed)
    n, width = features.shape
    share = (labels.sum() + 1) / (n + 2)
    if n < 10 or len(np.unique(labels)) < 2:
        return Network(np.zeros(width), np.ones(width), np.zeros((width, units)), np.zeros(units), np.zeros(units),
                       float(np.log(share / (1 - share))), 1.0)
    order = random.permutation(n)
    fit, check = order[n // 5:], order[:n // 5]
    mean, scale = features[fit].mean(0), features[fit].std(0) + 1e-6
    x, y = (features - mean) / scale, labels.astype(float)
    weights = [random.normal(0, width ** -0.5, (width, units)), np.zeros(units), random.normal(0, units ** -0.5, units),
               np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(fit), max(1, len(fit) // 128)):
            inner = np.tanh(x[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - inner ** 2)
            slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ error + 1e-4 * weights[2],
                      error.sum(keepdims=True)]
            step += 1
            for w, m, v, slope in zip(weights, first, second, slopes):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                w -= 0.003 * (1 - epoch / epochs) * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    logits = np.tanh(x[check] @ weights[0] + weights[1]) @ weights[2] + weights[3]
    temperatures = np.geomspace(0.25, 10, 60)
    losses = [np.logaddexp(0, np.where(y[check] > 0.5, -logits, logits) / t).mean() for t in temperatures]
    return Network(mean, scale, *weights[:3], float(weights[3][0]), float(temperatures[int(np.argmin(losses))]))


class QualityModel(NamedTuple):
    vectors: np.ndarray
    network: Network


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
          max_rows: int = 20_000) -> QualityModel:
    """Learn word vectors from all ``docs`` and the network from ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``max_rows`` labelled documents, chosen by the hash of their id, are
    used for the network; null labels are left out."""
    vectors = learn_word_vectors(docs, text)
    chosen = (labels.select(F.col(doc_id).alias("_id"), F.col("label").cast("double").alias("label"))
              .dropna().orderBy(F.xxhash64("_id"), "_id", "label").limit(max_rows))
    rows = docs.select(doc_id, text).join(F.broadcast(chosen), F.col(doc_id) == F.col("_id")).select("_id", text, "label")
    pooled_rows = with_computed(rows, text, "features binary", lambda column: [
        pa.array([row.tobytes() for row in _features(column, vectors)], pa.binary())], ["_id", "label"])
    found = sorted((row["_id"], row["label"], bytes(row["features"])) for row in pooled_rows.collect())
    features = np.frombuffer(b"".join(f for _, _, f in found), np.float32).reshape(len(found), 2 * DIMENSIONS + 1)
    return QualityModel(vectors, fit_network(features, np.array([label for _, label, _ in found])))


def score_documents(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that a text is good.

    The score depends on the text alone; a null text counts as empty."""
    return with_computed(docs, text, "score double", lambda column: [
        pa.array(model.network.probability(_features(column, model.vectors)))], keep)
