"""Toxic passages by a small recurrent network over words and their letters.

A word enters as the sum of a vector of the whole word and of its four-byte runs. These vectors
are random but for one component, which says how sure the labels make it that toxic documents
hold the word or run; learning them freely would only memorise the few labelled texts. A
gated recurrent network reads a window of words in both directions, attention pools its
states, and a linear layer gives the window's score. Neighbouring windows overlap and cover the
whole text, and the document takes the highest score.

Labels belong to documents, not to windows. Training, in numpy, therefore alternates:
score all windows of a bounded sample of labelled documents, then learn from each
document's highest window (and, for clean documents, a random one). Only texts and labels
are used. A null or empty text is one empty window. Repeated rows score alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labels import labelled_sample
from .text import SLICE_BYTES, text_slices, word_hashes, word_starts

PER_CLASS = 1500
WINDOW, STRIDE = 32, 16
INPUT = HIDDEN = 8
BUCKETS = 1 << 15
#: Rounds over the sample; more if it is so small that fewer than ``UPDATES`` steps would result.
ROUNDS, UPDATES, BATCH, RATE = 6, 100, 128, 0.01

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


class Words:
    """Words of a slice of texts: bucket of the word, buckets of its letter runs."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray):
        hashes, self.first = word_hashes(offsets, data)
        self.word = (hashes >> np.uint64(49)).astype(np.int64)
        starts, stops = word_starts(offsets, data)
        runs = np.maximum(stops - starts - 2, 0)
        self.begin = np.concatenate([[0], np.cumsum(runs)])
        at = np.repeat(starts - self.begin[:-1], runs) + np.arange(self.begin[-1])
        low = _LOWER[data]
        code = sum((low[at + k] << np.uint32(8 * k) for k in range(4)), np.zeros(len(at), np.uint32))
        self.run = ((code * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and number of words of each window, and each text's first window."""
        n = np.diff(self.first)
        many = 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE))
        text = np.repeat(np.arange(len(n)), many)
        edge = np.concatenate([[0], np.cumsum(many)])
        start = self.first[text] + STRIDE * (np.arange(len(text)) - edge[text])
        return start, np.minimum(WINDOW, self.first[text + 1] - start), edge


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Weights, scores and gradients."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.3: random.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "word": normal(BUCKETS, INPUT, scale=0.02), "run": normal(BUCKETS, INPUT, scale=0.02),
            "input": normal(2, INPUT, 3 * HIDDEN), "state": normal(2, HIDDEN, 3 * HIDDEN), "bias": np.zeros((2, 3 * HIDDEN), np.float32),
            "look": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "shift": np.zeros(1, np.float32),
        }

    def inputs(self, words: Words) -> np.ndarray:
        """One vector per word, and a zero vector for places after the end."""
        w = self.weights
        x = np.zeros((len(words.word) + 1, INPUT), np.float32)
        x[:-1] = w["word"][words.word]
        full = np.flatnonzero(np.diff(words.begin))
        if len(full):
            x[full] += np.add.reduceat(w["run"][words.run], words.begin[full], axis=0)
        return x

    def forward(self, x: np.ndarray, start: np.ndarray, length: np.ndarray, keep: bool = False):
        """Scores of windows before the sigmoid; with ``keep`` also what gradients need."""
        w, n = self.weights, len(start)
        place = np.arange(WINDOW)
        valid = place < length[:, None]
        at = np.where(valid, start[:, None] + place, len(x) - 1)
        states = np.zeros((WINDOW, n, 2 * HIDDEN), np.float32)
        steps = []
        for d, order in ((0, range(WINDOW)), (1, range(WINDOW - 1, -1, -1))):
            entered = x @ w["input"][d] + w["bias"][d]
            h = np.zeros((n, HIDDEN), np.float32)
            for t in order:
                a, b = entered[at[:, t]], h @ w["state"][d]
                gates = _sigmoid(a[:, : 2 * HIDDEN] + b[:, : 2 * HIDDEN])
                z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(a[:, 2 * HIDDEN :] + r * b[:, 2 * HIDDEN :])
                on = valid[:, t, None]
                if keep:
                    steps.append((d, t, h, z, r, new, b[:, 2 * HIDDEN :], on))
                h = np.where(on, new + z * (h - new), h)
                states[t, :, d * HIDDEN : (d + 1) * HIDDEN] = h
        weight = np.where(valid.T, np.exp(np.clip(states @ w["look"], -30, 30)), 0)
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        score = pooled @ w["out"] + w["shift"][0]
        return (score, states, weight, pooled, steps, at) if keep else score

    def gradients(self, words: Words, start: np.ndarray, length: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = self.inputs(words)
        score, states, weight, pooled, steps, at = self.forward(x, start, length, keep=True)
        error = ((_sigmoid(score) - label) / len(label)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in w.items() if k not in ("word", "run")}
        g["out"], g["shift"] = pooled.T @ error, error.sum(keepdims=True)
        into_pool = error[:, None] * w["out"]
        toward = np.einsum("tnh,nh->tn", states, into_pool)
        look = weight * (toward - (weight * toward).sum(axis=0))
        g["look"] = np.einsum("tn,tnh->h", look, states)
        into_states = weight[..., None] * into_pool + look[..., None] * w["look"]
        carried = [np.zeros((len(start), HIDDEN), np.float32) for _ in range(2)]
        for d, t, h, z, r, new, inner, on in reversed(steps):
            dh = carried[d] + into_states[t, :, d * HIDDEN : (d + 1) * HIDDEN]
            live = np.where(on, dh, 0)
            dnew = live * (1 - z) * (1 - new * new)
            dz, dr = live * (h - new) * z * (1 - z), dnew * inner * r * (1 - r)
            da = np.concatenate([dz, dr, dnew], axis=1)
            db = np.concatenate([dz, dr, dnew * r], axis=1)
            carried[d] = np.where(on, dh * z, dh) + db @ w["state"][d].T
            g["state"][d] += h.T @ db
            g["bias"][d] += da.sum(axis=0)
            g["input"][d] += x[at[:, t]].T @ da
        return g

    def score_texts(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic: that of its worst window."""
        words = Words(offsets, data)
        start, length, edge = words.windows()
        x = self.inputs(words)
        scores = [self.forward(x, start[a : a + 4096], length[a : a + 4096]) for a in range(0, len(start), 4096)]
        return _sigmoid(np.maximum.reduceat(np.concatenate(scores), edge[:-1]).astype(np.float64))


def train(texts: pa.Array, labels: np.ndarray, seed: int = 5) -> Network:
    """Fit a network on labelled texts."""
    net, random = Network(seed), np.random.default_rng(seed)
    slices = [(first, Words(offsets, data)) for first, offsets, data in text_slices(texts, SLICE_BYTES // 4)]
    _start_from_counts(net, slices, labels)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.weights.items()}
    step = 0
    for _ in range(max(ROUNDS, -(-UPDATES * BATCH // max(1, 2 * len(labels))))):
        for s in random.permutation(len(slices)):
            first, words = slices[s]
            start, length, edge = words.windows()
            x = net.inputs(words)
            scores = np.concatenate([net.forward(x, start[a : a + 4096], length[a : a + 4096]) for a in range(0, len(start), 4096)])
            owner = np.repeat(np.arange(len(edge) - 1), np.diff(edge))
            worst = np.lexsort((scores, owner))[edge[1:] - 1]
            label = labels[first : first + len(worst)]
            clean = np.flatnonzero(label == 0)
            other = random.integers(edge[clean], edge[clean + 1])
            chosen, label = np.concatenate([worst, other]), np.concatenate([label, np.zeros(len(other))])
            order = random.permutation(len(chosen))
            for a in range(0, len(order), BATCH):
                part = order[a : a + BATCH]
                step += 1
                for k, g in net.gradients(words, start[chosen[part]], length[chosen[part]], label[part]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    net.weights[k] -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def _start_from_counts(net: Network, slices: list[tuple[int, Words]], labels: np.ndarray) -> None:
    """Let the first component of words and runs say how much more often toxic documents hold
    them: the log odds, where they are above chance by at least one standard error."""
    seen = {"word": np.full((2, BUCKETS), 0.5), "run": np.full((2, BUCKETS), 0.5)}
    for first, words in slices:
        for text in range(len(words.first) - 1):
            low, high = words.first[text : text + 2]
            label = int(labels[first + text])
            seen["word"][label, np.unique(words.word[low:high])] += 1
            seen["run"][label, np.unique(words.run[words.begin[low] : words.begin[high]])] += 1
    for table, (clean, toxic) in seen.items():
        odds = np.log(toxic / (np.sum(labels == 1) + 1)) - np.log(clean / (np.sum(labels == 0) + 1))
        net.weights[table][:, 0] += np.where(odds - np.sqrt(1 / toxic + 1 / clean) > 1, 0.3 * odds, 0)


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column, per_class: int = PER_CLASS) -> Network:
    """Train on at most ``per_class`` labelled documents of each class."""
    sample = labelled_sample(documents, labels, "toxic", usable, per_class).toArrow()
    return train(sample.column("text").combine_chunks(), sample.column("label").to_numpy().astype(np.float32))


def score_toxicity(documents: DataFrame, network: Network) -> DataFrame:
    """All columns of the documents, and ``toxicity``, 0 to 1, for every whole text.

    Only texts and scores pass between Spark and Python."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score_texts(offsets, data) for _, offsets, data in text_slices(texts, SLICE_BYTES // 2))]))

    return documents.withColumn("toxicity", score(F.col("text")))
