"""Exact nearest vectors by integer inner product, on a bit-sliced index.

Each component is quantised to a whole number. A block of rows keeps, per component, one
bitmap for each binary digit. The score of all rows of a block against a query is added
up digit by digit with bitmap arithmetic (three bitmaps of one weight become two), which
leaves the scores themselves bit-sliced. The best rows are then found from the most
significant slice downwards; rows still equal at the end are taken by id.

Blocks have a fixed number of rows, and queries travel in blocks too, so a task holds one
of each whatever the table's size. Vectors that are null, or hold null, NaN or infinite
components, take no part; neither do vectors of another length than the query's. Of
repeated ids each row counts. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 1 << 15
BLOCK_QUERIES = 512


def quantised(vector: Column) -> Column:
    """Components as floor(256 x); null for vectors that take no part."""
    sound = F.size(vector) > 0
    sound &= ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(SCALE * x.cast("double"))))


class SlicedBlock:
    """Bitmaps of one block of rows, ordered by id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.low = self.rows.min(axis=0)
        raised = (self.rows - self.low).T
        self.digits = max(1, int(raised.max()).bit_length())
        padded = np.zeros((raised.shape[0], -(-len(ids) // 64) * 64), np.int64)
        padded[:, : len(ids)] = raised
        bits = np.stack([padded >> k & 1 for k in range(self.digits)], axis=1).astype(np.uint8)
        self.slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        self.all = np.packbits(np.arange(padded.shape[1]) < len(ids), bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bit slices, least significant first, of scores moved up to start from zero or
        more. A negative factor counts with the complement of the row's digits."""
        by_weight: dict[int, list[np.ndarray]] = {}
        for sign in (1, -1):
            factor = query * sign
            for k in range(int(factor.max(initial=0)).bit_length()):
                chosen = np.flatnonzero((factor > 0) & (factor >> k & 1 == 1))
                if len(chosen):
                    for digit in range(self.digits):
                        part = self.slices[chosen, digit]
                        by_weight.setdefault(k + digit, []).append(part if sign > 0 else ~part)
        out, weight = [], 0
        while by_weight:
            parts = by_weight.pop(weight, [])
            stack = np.concatenate(parts) if parts else np.zeros((1, len(self.all)), np.uint64)
            carried = []
            while len(stack) > 1:
                third = len(stack) // 3
                if third:
                    a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
                    half = a ^ b
                    carried.append(a & b | half & c)
                    stack = np.concatenate([half ^ c, stack[3 * third :]])
                else:
                    a, b = stack
                    carried.append((a & b)[None])
                    stack = (a ^ b)[None]
            if carried:
                by_weight.setdefault(weight + 1, []).extend(carried)
            out.append(stack[0])
            weight += 1
        return out

    def best(self, query: np.ndarray, k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows, ties to the smaller id."""
        equal, sure = self.all.copy(), np.zeros_like(self.all)
        if without is not None:
            for at in np.flatnonzero(self.ids == without):
                equal[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
        for bits in reversed(self.sums(query)):
            high = equal & bits
            count = int(np.bitwise_count(sure | high).sum())
            if count >= k:
                equal = high
            else:
                sure |= high
                equal &= ~bits
        places = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        chosen = places(sure)
        chosen = np.concatenate([chosen, places(equal)[: k - len(chosen)]])
        return self.ids[chosen], self.rows[chosen] @ query


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k highest-scoring rows for each query, the query's own id left out.

    Returns query_id, rank (from 1), the id and score."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), quantised(F.col(vector_column)).alias("x")).where("x is not null")
    asked = queries.select(F.col(id_column).cast("long").alias("id"), quantised(F.col(vector_column)).alias("x")).where("x is not null")
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    asked_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    # Every block of rows meets every block of queries once; rows carry their own block.
    left = rows.withColumn("block", deal(blocks)).withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(asked_blocks - 1))))
    right = asked.withColumn("asked", deal(asked_blocks)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        size = rows["x"].map(len)
        for width in asked["x"].map(len).unique() if len(asked) else ():
            same = rows[size == width]
            if not len(same):
                continue
            block = SlicedBlock(same["id"].to_numpy(), np.stack(same["x"].to_numpy()).astype(np.int64))
            for query, x in zip(asked["id"], asked["x"]):
                if len(x) == width:
                    ids, scores = block.best(np.asarray(x, np.int64), k, query)
                    found.append(pd.DataFrame({"query_id": query, "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    near = left.groupBy("block", "asked").cogroup(right.groupBy("block", "asked")).applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
