"""A quality classifier: random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import PUNCTUATION, WHITE, Alphabet, Words, chunks, find_words, sums_by_text

BUCKETS = 1 << 14
DIMS = 32
REACH = 2
#: Text whose words are gathered at once.
GATHER_BYTES = 1 << 18
#: Text that is pooled at once; its word vectors take about 100 times as much memory.
POOL_BYTES = 1 << 17
#: Case and runs of punctuation tell noise from prose, so both stay visible.
ALPHABET = Alphabet(WHITE, PUNCTUATION, fold=False)


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and their signs for each word bucket: its sparse random vector."""
    rng = np.random.default_rng(5)
    return rng.integers(0, DIMS, (2, BUCKETS)), rng.choice([-1.0, 1.0], (2, BUCKETS))


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Vectors of all word buckets, from the words around them in all documents.

    Each task adds up the random index vectors of the words within ``REACH``
    words of every word; Spark sums the tasks' vectors.  The result has a fixed
    size of ``BUCKETS`` x ``DIMS``, whatever the size of the corpus.
    """
    places, signs = _index_vectors()
    names = [f"v{k}" for k in range(DIMS)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * DIMS)
        for batch in batches:
            for data, bounds in chunks(batch.column(0), GATHER_BYTES):
                words = find_words(data, bounds, ALPHABET)
                bucket, owner = _buckets(words), words.owner()
                for step in range(1, REACH + 1):
                    near = owner[step:] == owner[:-step]
                    left, right = bucket[:-step][near], bucket[step:][near]
                    word, other = np.concatenate([left, right]), np.concatenate([right, left])
                    total += np.bincount((word * DIMS + places[:, other]).ravel(), signs[:, other].ravel(), len(total))
        table = total.reshape(BUCKETS, DIMS)
        seen = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in table[seen].T)], ["bucket", *names])

    schema = "bucket long, " + ", ".join(f"{n} double" for n in names)
    sums = (docs.select(text).mapInArrow(gather, schema)
            .groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toPandas())  # at most BUCKETS rows
    vectors = np.zeros((BUCKETS, DIMS))
    vectors[sums["bucket"].to_numpy(np.int64)] = sums[names].to_numpy()
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(length, 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and variance of each text's word vectors; zeros for a text without words."""
    rows = [np.zeros((0, 2 * DIMS))]
    for data, bounds in chunks(texts, POOL_BYTES):
        words = find_words(data, bounds, ALPHABET)
        own = vectors[_buckets(words)].astype(np.float64)
        n = np.maximum(np.diff(words.first), 1)[:, None]
        mean = sums_by_text(own, words.first) / n
        rows.append(np.hstack([mean, sums_by_text(own ** 2, words.first) / n - mean ** 2]))
    return np.concatenate(rows)


class QualityModel(NamedTuple):
    """Word vectors, input scaling, both layers and the calibration temperature."""

    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.center) / self.scale
        logits = np.maximum(x @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -500, 500)))

    def score(self, text: Column) -> Column:
        """Probability of good quality of a text column, from 0 to 1.  NULL and
        empty texts get the score of a text without words."""
        model = self

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(model.probabilities(pooled(texts, model.vectors)), pa.float64())

        return scores(text)


def _train(x: np.ndarray, y: np.ndarray, units: int, steps: int) -> list[np.ndarray]:
    """Full-batch Adam on the cross entropy of a two-layer network."""
    rng = np.random.default_rng(11)
    weights = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], units)), np.zeros(units),
               rng.normal(0, (1 / units) ** 0.5, units), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for t in range(1, steps + 1):
        h = np.maximum(x @ weights[0] + weights[1], 0)
        error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -500, 500))) - y) / len(y)
        back = np.outer(error, weights[2]) * (h > 0)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(0), h.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            weights[k] = weights[k] - 0.01 * (first[k] / (1 - 0.9 ** t)) / (np.sqrt(second[k] / (1 - 0.999 ** t)) + 1e-8)
    return weights


def fit_network(features: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                units: int = 24, steps: int = 400) -> QualityModel:
    """Train on four fifths of the rows and set the temperature on the rest.

    Without rows of both classes every text gets the same score: the share of
    label 1, or 0.5 without any rows.
    """
    width = 2 * DIMS
    share = labels.mean() if len(labels) else 0.5
    if share in (0, 1) or not len(labels):
        bias = np.log((share + 1e-3) / (1 - share + 1e-3))
        return QualityModel(vectors, np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1), float(bias), 1.0)
    center, scale = features.mean(0), features.std(0) + 1e-3
    x = (features - center) / scale
    held = np.random.default_rng(3).random(len(x)) < 0.2
    w = _train(x[~held], labels[~held], units, steps)
    logits = np.maximum(x[held] @ w[0] + w[1], 0) @ w[2] + w[3]
    target = np.where(labels[held] > 0.5, 1, -1)
    loss = lambda t: np.logaddexp(0, -target * logits / t).mean() if len(target) else 0.0
    temperature = min(np.geomspace(0.5, 8, 60), key=loss)
    return QualityModel(vectors, center, scale, w[0], w[1], w[2], float(w[3][0]), float(temperature))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", max_rows: int = 20_000) -> QualityModel:
    """Learn quality from labelled documents.

    Word vectors come from all of ``docs``.  The network learns from the rows of
    ``labels`` (key, label 0 or 1), or from about ``max_rows`` of them chosen by a
    hash of the key when there are more.  Keys with several labels count with the
    label that most of them have; NULL keys and labels are left out.
    """
    votes = (labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(key).alias("key")).agg((F.avg(label) >= 0.5).cast("double").alias("label")))
    share = min(1.0, max_rows / max(1, votes.count()))
    chosen = votes.filter(F.abs(F.xxhash64(F.lit("labels"), "key") % 1_000_000) < share * 1_000_000)
    vectors = word_vectors(docs, text)

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = pooled(texts, vectors)
            yield pa.FixedSizeListArray.from_arrays(rows.ravel(), 2 * DIMS).cast(pa.list_(pa.float64()))

    sample = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
              .join(F.broadcast(chosen), "key")  # about max_rows rows at most
              .select("key", "label", features("text").alias("x")).toPandas().sort_values("key"))
    x = np.array(sample["x"].tolist(), np.float64).reshape(-1, 2 * DIMS)
    return fit_network(x, sample["label"].to_numpy(np.float64), vectors)
