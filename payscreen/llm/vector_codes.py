"""Compress vectors to a few bytes: each part of a vector becomes a codebook entry's number.

Components are whole numbers (256 times the value, rounded down), so every sum and distance is
exact, whatever the order of rows. Vectors are cut into equal parts with a codebook each; the
codebooks start from the vectors of smallest ids and are improved by Lloyd rounds.

Parts meet their nearest entry through two trees, one over the parts of a block of rows and
one over the entries. Both are descended together. For a pair of nodes, their boxes bound the
distances from below and above; entries that lie farther from a whole node than some other
entry must are dropped for it. A node with one entry left is assigned as a whole, with its
stored sum. What is undecided in the leaves is settled by integer distances. Spark deals the
rows; a round returns at most one sum per entry and task.

Vectors that are null, or hold null, NaN or infinite components, take no part, neither do
those whose length differs from that of the first usable vector. Repeated ids all count (their
order is by components). Fewer rows than entries give smaller codebooks; an empty table gives
an empty result. Labels may be null. Distances are exact for components up to a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import new_work_dir
from .vector_search import quantised

PARTS = 16
ENTRIES = 64
ROUNDS = 2
BLOCK_ROWS = 1 << 13
LEAF_ROWS = 16


class BoxTree:
    """A balanced tree over points: each level halves the nodes along their widest side.

    ``order`` lists the points node by node; ``edges[d]`` has the node borders of depth d, and
    ``low``, ``high`` and ``total`` the boxes and sums of its nodes."""

    def __init__(self, points: np.ndarray, leaf: int):
        n = len(points)
        self.depth = max(0, (n // leaf).bit_length() - 1)
        self.edges = [(np.arange((1 << d) + 1) * n) >> d for d in range(self.depth + 1)]
        order = np.arange(n)
        for edge in self.edges[:-1]:
            own = points[order]
            side = np.argmax(np.maximum.reduceat(own, edge[:-1]) - np.minimum.reduceat(own, edge[:-1]), axis=1)
            node = np.repeat(np.arange(len(side)), np.diff(edge))
            order = order[np.lexsort((own[np.arange(n), side[node]], node))]
        self.order, self.points = order, points[order]
        self.low = [np.minimum.reduceat(self.points, edge[:-1]) for edge in self.edges]
        self.high = [np.maximum.reduceat(self.points, edge[:-1]) for edge in self.edges]
        self.total = [np.add.reduceat(self.points, edge[:-1]) for edge in self.edges]


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the ranges [low, high), and which range each is from."""
    size = high - low
    which = np.repeat(np.arange(len(low)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[which], which


class Assignment:
    """The nearest entry for every point: whole nodes (depth, node, entry) and single points
    (place in the tree's order, entry)."""

    def __init__(self, tree: BoxTree, entries: np.ndarray):
        self.tree = tree
        # A full tree needs a power of two; spare places repeat the last entry.
        number = np.minimum(np.arange(1 << (len(entries) - 1).bit_length()), len(entries) - 1)
        targets = BoxTree(entries[number], 1)
        number = number[targets.order]
        self.whole: list[tuple[int, np.ndarray, np.ndarray]] = []
        a = b = np.zeros(1, np.int64)
        depth = deep = 0
        while True:
            low, high = tree.low[depth][a], tree.high[depth][a]
            from_, to = targets.low[deep][b], targets.high[deep][b]
            least = (np.maximum(0, np.maximum(from_ - high, low - to)) ** 2).sum(axis=1)
            most = (np.maximum(to - low, high - from_) ** 2).sum(axis=1)
            first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
            bound = np.repeat(np.minimum.reduceat(most, first), np.diff(np.append(first, len(a))))
            a, b = a[least <= bound], b[least <= bound]
            if deep == targets.depth:
                alone = np.bincount(a, minlength=len(tree.edges[depth]) - 1)[a] == 1
                self.whole.append((depth, a[alone], number[b[alone]]))
                a, b = a[~alone], b[~alone]
            if not len(a) or (depth == tree.depth and deep == targets.depth):
                break
            # Children of both nodes; pairs stay sorted by the first.
            if deep < targets.depth:
                a, b = np.repeat(a, 2), (2 * b[:, None] + [0, 1]).ravel()
                deep += 1
            if depth < tree.depth:
                a, b = np.concatenate([2 * a, 2 * a + 1]), np.concatenate([b, b])
                order = np.argsort(a, kind="stable")
                a, b = a[order], b[order]
                depth += 1
        place, pair = _expand(tree.edges[depth][a], tree.edges[depth][a + 1])
        entry = number[b[pair]]
        distance = ((tree.points[place] - entries[entry]) ** 2).sum(axis=1)
        order = np.lexsort((entry, distance, place))
        place, entry = place[order], entry[order]
        nearest = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else place
        self.places, self.entries = place[nearest], entry[nearest]

    def sums(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the points of each entry."""
        total, n = np.zeros((count, self.tree.points.shape[1]), np.int64), np.zeros(count, np.int64)
        for depth, nodes, entries in self.whole:
            np.add.at(total, entries, self.tree.total[depth][nodes])
            np.add.at(n, entries, np.diff(self.tree.edges[depth])[nodes])
        np.add.at(total, self.entries, self.tree.points[self.places])
        np.add.at(n, self.entries, 1)
        return total, n

    def codes(self) -> np.ndarray:
        """The entry of each point, in the points' first order."""
        own = np.empty(len(self.tree.order), np.int64)
        for depth, nodes, entries in self.whole:
            place, which = _expand(self.tree.edges[depth][nodes], self.tree.edges[depth][nodes + 1])
            own[place] = entries[which]
        own[self.places] = self.entries
        codes = np.empty_like(own)
        codes[self.tree.order] = own
        return codes


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of bounded size with their vectors as a matrix."""
    for batch in batches:
        for first in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(first, BLOCK_ROWS)
            yield block, block.column(column).flatten().to_numpy().reshape(len(block), -1)


def _part_sums(codebooks: np.ndarray) -> Callable:
    parts, entries, size = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for _, vectors in _blocks(batches, 0):
            for part in range(parts):
                tree = BoxTree(vectors[:, part * size : (part + 1) * size], LEAF_ROWS)
                more = Assignment(tree, codebooks[part]).sums(entries)
                total[part] += more[0]
                n[part] += more[1]
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total.reshape(-1, size)[used]), pa.list_(pa.int64())), pa.array(n.ravel()[used])], names=["entry", "total", "n"])

    return sums


def _encode(codebooks: np.ndarray) -> Callable:
    parts, _, size = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, vectors in _blocks(batches, 2):
            codes = [Assignment(BoxTree(vectors[:, k * size : (k + 1) * size], LEAF_ROWS), codebooks[k]).codes() for k in range(parts)]
            near = np.concatenate([codebooks[k][codes[k]] for k in range(parts)], axis=1)
            code = np.stack(codes, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*block.columns[:2], pa.array([row.tobytes() for row in code], pa.binary()), pa.array(((vectors - near) ** 2).sum(axis=1))], names=["vec_id", "label", "code", "error"]
            )

    return encode


def _usable(vectors: DataFrame, parts: int) -> DataFrame:
    """vec_id, label and x of the vectors that take part."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", quantised(F.col("embedding")).alias("x"))
    rows = rows.where(F.col("x").isNotNull() & (F.size("x") % parts == 0))
    first = rows.orderBy("vec_id", "x").select(F.size("x").alias("size")).head()
    return rows.where(F.size("x") == (first["size"] if first else 0))


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array (part, entry, component), from usable rows (see above)."""
    start = np.array([row["x"] for row in rows.orderBy("vec_id", "x").select("x").limit(entries).collect()], np.int64)
    if not len(start):
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    size = codebooks.shape[2]
    for _ in range(rounds):
        sums = rows.select("x").mapInArrow(_part_sums(codebooks), "entry long, total array<long>, n long")
        added = [F.sum(F.col("total")[k]).alias(f"s{k}") for k in range(size)]
        for row in sums.groupBy("entry").agg(F.sum("n").alias("n"), *added).collect():
            # One row per entry of each codebook at most.
            part, entry = divmod(row["entry"], codebooks.shape[1])
            codebooks[part, entry] = [row[f"s{k}"] // row["n"] for k in range(size)]
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Rows vec_id, label, code (one byte per part) and error (squared distance to what the
    code stands for), and the codebooks."""
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part: 1 to 256 entries")
    rows = _usable(vectors, parts)
    codebooks = fit_codebooks(rows, parts, entries, rounds)
    schema = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code binary, error long"
    if not codebooks.size:
        return vectors.sparkSession.createDataFrame([], schema), codebooks
    return rows.select("vec_id", "label", "x").mapInArrow(_encode(codebooks), schema), codebooks


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add label_error, the errors of all rows of equal label added up (nulls are equal)."""
    target = new_work_dir(codes.sparkSession, "vector-codes")
    codes.write.parquet(target)
    codes = codes.sparkSession.read.parquet(target)
    # Summed apart and joined, so that a label with very many rows is never one group.
    sums = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("same"))).drop("same")
