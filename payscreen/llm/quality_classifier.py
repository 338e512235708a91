"""Document quality by a vote of the nearest labelled documents.

A document is described by how often each run of three kinds of characters occurs (letters,
capitals, digits, spaces, line ends, sentence marks, decoration, separators) and by how
often words repeat their neighbour. A truncated singular value decomposition of labelled
documents turns this into latent vectors. The labelled vectors, at most ``PER_CLASS`` of
each class, go to every task; each document takes the exact cosine to all of them, in
blocks, and the closest vote with their similarity as weight.

Only texts and labels are used. A null or empty text has the zero vector and gets the
share of good documents as its score. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labels import labelled_sample
from .text import text_slices, word_hashes

PER_CLASS = 2000
LATENT = 24
NEIGHBOURS = 15

_KIND = np.full(256, 5, np.int64)
_KIND[[*range(97, 123), *range(128, 256)]] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[32] = 3
_KIND[[9, 10, 11, 12, 13]] = 4
_KIND[[ord(c) for c in "!#$%&*=~@^_+\\"]] = 6
_KIND[[ord(c) for c in "|<>{}[]/"]] = 7
RUNS = 512
WIDTH = RUNS + 2


def describe(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """One row per text: root of the share of each run of kinds, then the share of words
    that repeat their neighbour or the word before it."""
    texts = len(offsets) - 1
    out = np.zeros((texts, WIDTH), np.float32)
    if len(data) > 2:
        kind = _KIND[data]
        run = kind[:-2] * 64 + kind[1:-1] * 8 + kind[2:]
        owner = np.repeat(np.arange(texts), np.diff(offsets))
        inside = owner[:-2] == owner[2:]
        counts = np.bincount((owner[:-2] * RUNS + run)[inside], minlength=texts * RUNS).reshape(texts, RUNS)
        out[:, :RUNS] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    words, first = word_hashes(offsets, data)
    n = np.maximum(np.diff(first), 1)
    for k in (1, 2):
        same = np.zeros(len(words) + 1, np.int64)
        same[k + 1 :] = np.cumsum(words[k:] == words[:-k]) if len(words) > k else 0
        out[:, RUNS + k - 1] = np.sqrt((same[first[1:]] - same[np.minimum(first[:-1] + k, first[1:])]) / n)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class Neighbours:
    """Latent space and labelled vectors."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.prior = float(labels.mean()) if len(labels) else 0.5
        self.mean = rows.mean(axis=0) if len(rows) else np.zeros(WIDTH, np.float32)
        centred = rows - self.mean
        _, vectors = np.linalg.eigh(centred.T @ centred)
        self.axes = np.ascontiguousarray(vectors[:, ::-1][:, :LATENT], np.float32)
        self.vectors = _unit(centred @ self.axes).astype(np.float32)
        self.labels = labels.astype(np.float32)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Share of good labels among the nearest, weighted by similarity; 0 to 1."""
        if not len(self.labels):
            return np.full(len(rows), self.prior)
        out = np.empty(len(rows))
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(rows), 256):
            block = rows[at : at + 256]
            near = _unit((block - self.mean) @ self.axes) @ self.vectors.T
            chosen = np.argpartition(near, len(self.labels) - k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(near, chosen, axis=1), 0) ** 4 + 1e-6
            vote = (weight * self.labels[chosen]).sum(axis=1) / weight.sum(axis=1)
            out[at : at + 256] = np.where(block.any(axis=1), vote, self.prior)
        return np.clip(out, 0, 1)


def fit_neighbours(documents: DataFrame, labels: DataFrame, usable: Column, per_class: int = PER_CLASS) -> Neighbours:
    """Describe the labelled sample in Spark and fit the latent space on it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(1)):
                x = describe(offsets, data)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(first, len(x)), pa.array([r.tobytes() for r in x], pa.binary())], names=["label", "x"]
                )

    sample = labelled_sample(documents, labels, "quality", usable, per_class)
    got = sample.select("doc_id", "text", F.col("label").cast("int")).mapInArrow(rows, "label int, x binary").toPandas()
    x = np.frombuffer(b"".join(got["x"]), np.float32).reshape(-1, WIDTH)
    return Neighbours(x, got["label"].to_numpy(np.float32))


def score_quality(documents: DataFrame, model: Neighbours) -> DataFrame:
    """doc_id and score of every whole text; higher is better."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(1)):
                scores = shared.value.score(describe(offsets, data))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(scores)), pa.array(scores)], names=["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {rows.schema[0].dataType.simpleString()}, score double")
