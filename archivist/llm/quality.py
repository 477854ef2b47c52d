"""Quality classifier on random-indexing word vectors.

Every word has a fixed random vector; a word's meaning vector is the sum of
the random vectors around its occurrences in all documents, with or without a
label. A document is the mean and spread
of its words' vectors. A two-layer network turns that into a probability,
whose temperature is set on rows the network wasn't trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivist.llm.samples import labelled_sample

SAMPLE_ROWS = 8000
BUCKETS = 1 << 14
SIZE = 32
HIDDEN = 32
REACH = 2


def index_vectors() -> np.ndarray:
    """A fixed random vector of -1, 0 and 1 for each bucket of words."""
    return np.random.default_rng(7).choice(np.array([-1, 0, 1], np.float32), (BUCKETS, SIZE), p=[0.1, 0.8, 0.1])


class Buckets:
    """Texts to the bucket numbers of their words and runs of signs; remembers words it has seen."""

    def __init__(self):
        self.seen: dict[str, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        found = re.findall(r"\w+|[^\w\s]+", text or "")
        new = {w for w in set(found) if w not in self.seen}
        if len(self.seen) + len(new) > 1_000_000:
            self.seen, new = {}, set(found)
        for word in new:
            self.seen[word] = crc32(word.encode()) % BUCKETS
        return np.fromiter(map(self.seen.__getitem__, found), np.int64, len(found))


def context_sums(texts: list[str | None], buckets: Buckets, random: np.ndarray) -> np.ndarray:
    """For each bucket the sum of the random vectors of its neighbours."""
    total = np.zeros((BUCKETS, SIZE), np.float32)
    for text in texts:
        at = buckets.of(text)
        around = np.zeros((len(at), SIZE), np.float32)
        for k in range(1, REACH + 1):
            around[k:] += random[at[:-k]]
            around[:-k] += random[at[k:]]
        np.add.at(total, at, around)
    return total


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)).astype(np.float32)


def pooled(at: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the words' vectors, and the logarithm of their number; zeros for an empty text."""
    if not len(at):
        return np.zeros(2 * SIZE + 1, np.float32)
    own = vectors[at]
    return np.concatenate([own.mean(axis=0), own.std(axis=0), [np.log1p(len(at)) / 10]]).astype(np.float32)


@dataclass
class Model:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, epochs: int = 60) -> Model:
    """Train on four fifths of the rows by Adam, keep the best epoch and set the temperature on the last fifth."""
    rng = np.random.default_rng(11)
    held = np.arange(len(x)) % 5 == 4 if len(x) >= 50 else np.ones(len(x), bool)
    own = np.flatnonzero(~held) if len(x) >= 50 else np.arange(len(x))
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(1)]
    model = Model(vectors, x.mean(axis=0), x.std(axis=0) + 1e-3, tuple(layers))
    loss = lambda z, t: np.mean(np.logaddexp(0, z) - t * z)
    first, second, best, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], (np.inf, model.layers), 0
    z = (x - model.centre) / model.scale
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(own), max(1, len(own) // 64)):
            step += 1
            w1, b1, w2, b2 = layers
            hidden = np.maximum(z[part] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[part]) / len(part)
            back = error[:, None] * w2 * (hidden > 0)
            slopes = [z[part].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                layers[k] = layers[k] - 0.003 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        model.layers = tuple(layers)
        best = min(best, (loss(model.logits(x[held]), y[held]), model.layers), key=lambda b: b[0])
    model.layers = best[1]
    scores = model.logits(x[held])
    model.temperature = float(min(np.geomspace(0.25, 8, 61), key=lambda t: loss(scores / t, y[held])))
    return model


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Meaning vector of each bucket of words, from every text of `docs`; tasks sum their own texts, and the sums are merged by bucket."""
    names = [f"v{k}" for k in range(SIZE)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, random, total = Buckets(), index_vectors(), np.zeros((BUCKETS, SIZE))
        for batch in batches:
            total += context_sums(batch.column("text").to_pylist(), buckets, random)
        held = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(held), *(pa.array(column) for column in total[held].T)], names=["bucket", *names])

    schema = ", ".join(["bucket long", *(f"{n} double" for n in names)])
    # one row for each bucket at most
    merged = docs.select("text").mapInArrow(sums, schema).groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    total = np.zeros((BUCKETS, SIZE))
    total[merged["bucket"].to_numpy(int)] = merged[names].to_numpy()
    return unit(total)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit word vectors on all of `docs` and the network on up to `sample_rows` labelled ones; `labels` has doc_id and quality.

    Without labelled rows every text gets the score 0.5.
    """
    vectors = word_vectors(docs)
    sample = labelled_sample(docs, labels, "quality", sample_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for batch in batches:
            rows = [pooled(buckets.of(t), vectors).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "x"])

    found = sample.mapInArrow(features, "label int, x binary").toPandas()
    x = np.frombuffer(b"".join(found["x"]), np.float32).reshape(len(found), 2 * SIZE + 1)
    if not len(x):
        width = 2 * SIZE + 1
        return Model(vectors, np.zeros(width), np.ones(width), (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)))
    order = np.random.default_rng(3).permutation(len(x))
    return fit_network(x[order].astype(float), found["label"].to_numpy(float)[order], vectors)


def quality(text: Column, model: Model) -> Column:
    """Probability from 0 to 1 that a text is of good quality; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets = Buckets()
        for texts in batches:
            x = np.array([pooled(buckets.of(t), model.vectors) for t in texts]).reshape(len(texts), -1)
            yield pd.Series(model.probabilities(x) if len(x) else [], dtype="float64")

    return score(text)
