"""Quality scores from random-indexing word vectors and a small network.

Every hashed word has a sparse random index vector; its word vector is the sum
of the index vectors around its occurrences in the training texts. A document
is the mean of its word vectors, with how alike neighbouring words are and its
length. A two-layer network scores these features, and a temperature fitted on
held-back rows calibrates the scores as probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopstack.llm.storage import share_package, slices, stored

BUCKETS = 1 << 15
SIZE = 32
REACH = 2
HIDDEN = 32
MAX_TRAINING_DOCUMENTS = 20_000
TRAINING_TASKS = 8
MAX_WORDS = 200_000
WORDS = re.compile(r"\w+|[^\w\s]+")
_buckets: dict[str, int] = {}


def word_buckets(text: str | None) -> np.ndarray:
    """Hashed words and punctuation runs of the whole text, in order."""
    if len(_buckets) > MAX_WORDS:
        _buckets.clear()
    found = []
    for word in WORDS.findall(text or ""):
        bucket = _buckets.get(word)
        if bucket is None:
            bucket = _buckets[word] = crc32(word.encode()) % BUCKETS
        found.append(bucket)
    return np.array(found, dtype=np.int64)


def index_vectors() -> np.ndarray:
    """Fixed random vectors, mostly zeros, with the rest 1 or -1."""
    draws = np.random.default_rng(7).random((BUCKETS, SIZE))
    return (draws > 0.9).astype("float32") - (draws < 0.1).astype("float32")


def context_sums(texts: pd.Series, index: np.ndarray, sums: np.ndarray) -> None:
    """Adds to each word's sum the index vectors of the words up to ``REACH`` away."""
    for text in texts:
        words = word_buckets(text)
        for start in range(0, len(words), 100_000):
            part = words[start : start + 100_000 + REACH]
            for gap in range(1, min(REACH, len(part) - 1) + 1):
                left, right = part[:-gap], part[gap:]
                at = np.concatenate([left, right])
                order = np.argsort(at, kind="stable")
                own, first = np.unique(at[order], return_index=True)
                sums[own] += np.add.reduceat(index[np.concatenate([right, left])[order]], first, axis=0)


def document_features(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, mean likeness of neighbours and log length; zeros for no words."""
    words = word_buckets(text)
    features = np.zeros(SIZE + 2, dtype="float32")
    if len(words):
        for start in range(0, len(words), 100_000):
            part = vectors[words[start : start + 100_001]]
            features[:SIZE] += part[:100_000].sum(axis=0)
            features[SIZE] += np.einsum("ij,ij->", part[1:], part[:-1])
        features /= len(words)
        features[SIZE + 1] = np.log(len(words))
    return features


@dataclass
class QualityNetwork:
    """Word vectors, feature scaling and the network; ``layers`` is None for a constant score."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...] | None
    temperature: float = 1.0
    constant: float = 0.5

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        hidden = np.tanh((features - self.mean) / self.spread @ first + first_bias)
        return (hidden @ second + second_bias)[:, 0]

    def scores(self, texts: pd.Series) -> np.ndarray:
        if self.layers is None or not len(texts):
            return np.full(len(texts), self.constant)
        logits = self.logits(np.stack([document_features(text, self.vectors) for text in texts]))
        return _sigmoid(logits.astype("float64") / self.temperature)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def _train(features: np.ndarray, labels: np.ndarray, epochs: int = 60) -> tuple[np.ndarray, ...]:
    """Two layers fitted by Adam on the log loss."""
    random = np.random.default_rng(11)
    layers = [
        random.normal(0, 1 / np.sqrt(features.shape[1]), (features.shape[1], HIDDEN)), np.zeros(HIDDEN),
        random.normal(0, 1 / np.sqrt(HIDDEN), (HIDDEN, 1)), np.zeros(1),
    ]
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in layers]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(features))
        for start in range(0, len(order), 256):
            rows = order[start : start + 256]
            x, y = features[rows], labels[rows, None]
            hidden = np.tanh(x @ layers[0] + layers[1])
            wrong = (_sigmoid(hidden @ layers[2] + layers[3]) - y) / len(rows)
            back = wrong @ layers[2].T * (1 - hidden**2)
            slopes = (x.T @ back, back.sum(axis=0), hidden.T @ wrong, wrong.sum(axis=0))
            step += 1
            for layer, slope, (mean, square) in zip(layers, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                layer -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return tuple(layer.astype("float32") for layer in layers)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the least log loss."""
    choices = np.exp(np.linspace(np.log(0.25), np.log(8), 60))
    signs = np.where(labels == 1, 1.0, -1.0)
    return float(min(choices, key=lambda t: np.logaddexp(0, -signs * logits / t).mean()))


def is_held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether the CRC-32 of the id as text leaves ``fold`` modulo ``folds``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def fit_quality_network(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> QualityNetwork:
    """A network for ``labels.quality`` from at most ``max_documents`` labelled texts.

    Held-out and null ids are never learned from. The texts are chosen by the
    hash of their id; a document labelled twice counts as its lower label. With
    labels of one kind only, every score is that label's share; with none, 0.5.
    """
    spark = docs.sparkSession
    share_package(spark)
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = (
        known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    # At most ``max_documents`` ids, so small enough for every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(2 * max_documents)
    sample = stored(rows.select("doc_id", "text", "quality").repartition(TRAINING_TASKS), "quality-sample")

    def contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, sums = index_vectors(), np.zeros((BUCKETS, SIZE), dtype="float32")
        for frame in frames:
            context_sums(frame["text"], index, sums)
        yield pd.DataFrame({"sums": [sums.tobytes()]})

    vectors = np.zeros((BUCKETS, SIZE), dtype="float32")
    for row in sample.select("text").coalesce(TRAINING_TASKS).mapInPandas(contexts, "sums binary").collect():
        vectors += np.frombuffer(row["sums"], dtype="float32").reshape(vectors.shape)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    shared = spark.sparkContext.broadcast(vectors)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = [document_features(text, shared.value).tobytes() for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "quality": frame["quality"], "features": own})

    pooled = sample.mapInPandas(features, "doc_id long, quality int, features binary").toPandas()
    pooled = pooled.sort_values(["doc_id", "features"], ignore_index=True)
    y = pooled["quality"].to_numpy("float64")
    empty = np.zeros(SIZE + 2, dtype="float32")
    if len(set(y)) < 2:
        return QualityNetwork(vectors, empty, empty + 1, None, constant=float(y.mean()) if len(y) else 0.5)
    x = np.stack([np.frombuffer(row, dtype="float32") for row in pooled["features"]])
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    held_back = np.arange(len(y)) % 8 == 0
    network = QualityNetwork(vectors, mean, spread, _train((x[~held_back] - mean) / spread, y[~held_back]))
    network.temperature = _temperature(network.logits(x[held_back]), y[held_back])
    return network


def with_quality_score(docs: DataFrame, network: QualityNetwork, name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of every whole text as column ``name``.

    A null or empty text gets the score of no words. All rows and other columns stay.
    """
    share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in slices(batches):
            yield pd.Series(shared.value.scores(texts))

    return docs.withColumn(name, score("text"))
