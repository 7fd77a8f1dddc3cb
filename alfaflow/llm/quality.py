"""Quality scores from random-indexing word vectors and a small network.

Every word has a fixed random index vector; its word vector adds up the index
vectors of the words around it, over the whole corpus.  A document is the mean
of its word vectors, which a two-layer network turns into a probability,
calibrated by a temperature on rows that the network did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alfaflow.llm.hashing import span_hashes
from alfaflow.llm.tokens import slices

ROW_BITS = 14  # words share 2 ** 14 vectors by hash
DIMENSIONS = 32
AROUND = 2
MAX_TRAIN_ROWS = 20_000
HIDDEN = 24


@cache
def _classes() -> np.ndarray:
    """0 white space, 1 letters and all non-ASCII bytes, 2 digits, 3 the rest."""
    return np.array([0 if chr(b).isspace() and b < 128 else 1 if chr(b).isalpha() or b > 127 else
                     2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vector row and text number of each word, in order.

    A word is a run of letters, of digits or of other signs.
    """
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _classes()[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    begin = np.flatnonzero(new)
    rows = (span_hashes(data, begin) >> np.uint64(64 - ROW_BITS)).astype(np.int64)
    word = kind[begin] > 0
    return rows[word], np.searchsorted(offsets, begin[word], "right") - 1


def _index_vectors(seed: int = 5) -> np.ndarray:
    """Random index vectors: entries -1, 0 and 1, mostly 0."""
    return np.random.default_rng(seed).choice(np.array([-1, 0, 1], np.int8), (1 << ROW_BITS, DIMENSIONS),
                                              p=[1 / 6, 2 / 3, 1 / 6])


def context_sums(texts: pa.Array, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the summed index vectors of their neighbours in these texts."""
    rows, text = word_rows(texts)
    if not len(rows):
        return rows, np.zeros((0, DIMENSIONS), np.int64)
    near = np.zeros((len(rows), DIMENSIONS), np.int8)
    for step in range(1, AROUND + 1):
        same = (text[step:] == text[:-step])[:, None]
        near[step:] += index[rows[:-step]] * same
        near[:-step] += index[rows[step:]] * same
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    heads = np.flatnonzero(np.diff(rows[order], prepend=-1))
    return rows[order][heads], np.add.reduceat(near[order], heads, axis=0, dtype=np.int64)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors of unit length, from the whole texts of all documents."""
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums = _index_vectors(), np.zeros((1 << ROW_BITS, DIMENSIONS), np.int64)
        for batch in batches:
            for texts in slices(batch.column("text")):
                rows, found = context_sums(texts, index)
                sums[rows] += found
        used = np.flatnonzero(sums.any(1))
        yield pa.record_batch([pa.array(used), *map(pa.array, np.ascontiguousarray(sums[used].T))], ["row", *names])
    # At most 2 ** ROW_BITS rows reach the driver.
    summed = (docs.select("text").mapInArrow(run, ", ".join(f"{n} long" for n in ["row", *names]))
              .groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).collect())
    vectors = np.zeros((1 << ROW_BITS, DIMENSIONS), np.float32)
    for r in summed:
        vectors[r[0]] = r[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def document_vectors(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """(doc_id, vector): the mean word vector, zeros for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(words)  # a fixed 2 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                rows, text = word_rows(texts)
                pooled = np.zeros((len(texts), DIMENSIONS), np.float32)
                heads = np.flatnonzero(np.diff(text, prepend=-1))
                if len(heads):
                    sizes = np.diff(np.append(heads, len(text)))[:, None]
                    pooled[text[heads]] = np.add.reduceat(shared.value[rows], heads, axis=0) / sizes
                yield pa.record_batch([batch.column("doc_id").slice(at, len(texts)),
                                       pa.array(list(pooled), pa.list_(pa.float32()))], ["doc_id", "vector"])
                at += len(texts)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, vector array<float>")


class Network(NamedTuple):
    """Two layers on standardised inputs, and the temperature of the output."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.02, seed: int = 1) -> Network:
    """Fit the network on four fifths of the rows, the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    fit, held = order[len(x) // 5:], order[:len(x) // 5]
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())]
    net = Network(x[fit].mean(0), x[fit].std(0) + 1e-6, layers)
    z, t = (x[fit] - net.mean) / net.scale, y[fit]
    first, second = [[np.zeros_like(w) for w in layers] for _ in range(2)]
    for step in range(1, steps + 1):
        hidden = np.maximum(z @ layers[0] + layers[1], 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - t) / len(t)
        back = np.outer(error, layers[2]) * (hidden > 0)
        slopes = [z.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    net = net._replace(layers=layers)
    if not len(held):
        return net

    def loss(temperature: float) -> float:
        p = np.clip(net._replace(temperature=temperature).probabilities(x[held]), 1e-9, 1 - 1e-9)
        return -float(np.mean(y[held] * np.log(p) + (1 - y[held]) * np.log(1 - p)))
    return net._replace(temperature=min(np.geomspace(0.25, 8, 41), key=loss))


def train_on_labels(vectors: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAIN_ROWS,
                    seed: int = 2) -> Network | None:
    """Network from labels (doc_id, quality); None when no row has a label.

    Learns from about ``max_rows`` labelled rows drawn at random, or from all
    if there are fewer.
    """
    labels = labels.select("doc_id", "quality").where("quality IS NOT NULL")
    rate = max_rows / max(1, labels.count())
    rows = labels.where(F.rand(seed) < rate).join(vectors, "doc_id").orderBy("doc_id").collect()
    if not rows:
        return None
    return train(np.array([r["vector"] for r in rows], float), np.array([r["quality"] for r in rows], float))


def score_quality(vectors: DataFrame, network: Network | None) -> DataFrame:
    """(doc_id, score): probability of label 1; 0.5 without a network."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("vector").flatten()).reshape(len(batch), -1).astype(float)
            scores = network.probabilities(x) if network else np.full(len(x), 0.5)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    return vectors.select("doc_id", "vector").mapInArrow(run, "doc_id long, score double")
