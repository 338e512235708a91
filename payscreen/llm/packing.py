"""Pack tokenised documents into as few fixed-length training sequences as possible.

Best fit, largest first, as bulk-synchronous rounds. Pieces are ranked within their
length, which Spark does in parallel. A round takes all pieces of one length and sweeps
the sorted gaps upwards from that length: the smallest gap that still holds a piece gets
the next ranks, conflicts go to the lower rank, gaps are updated, and the next length
follows. Pieces of one length are interchangeable, and so are equal gaps, so a sweep
handles runs of both; there are at most as many lengths as a sequence has tokens. Only the
runs pass through the driver; every piece finds its place by a join on its length.

A null or empty text is a document of its end token alone. Repeated rows are packed as
documents of their own.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import new_work_dir
from .bpe import PATTERN, read_ranks
from .text import small_batches

LENGTH = 2048
END_TOKEN = 0


#: Building an encoding takes a while, so a worker process keeps the last one.
_encoders: dict[str, tiktoken.Encoding] = {}


def pieces_of(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenised pieces of at most ``LENGTH`` tokens: the id, piece, start, length, ids.

    A document is its tokens and an end token. Only a longer one is cut; its first piece
    takes what is over, so that the others are full."""
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(documents.sparkSession, ranks_path))
    end = np.array([END_TOKEN], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks_path not in _encoders:
            _encoders.clear()
            _encoders[ranks_path] = tiktoken.Encoding(
                "vocabulary", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={}
            )
        encode = _encoders[ranks_path].encode_to_numpy
        for batch in small_batches(batches):
            rows, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                tokens = encode(text or "", disallowed_special=()).tobytes() + end
                n = len(tokens) // 4
                at, number = 0, 0
                stop = n % LENGTH or LENGTH
                while at < n:
                    rows.append(row)
                    piece.append(number)
                    start.append(at)
                    length.append(stop - at)
                    ids.append(tokens[4 * at : 4 * stop])
                    at, stop, number = stop, stop + LENGTH, number + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=[id_column, "piece", "start", "length", "ids"],
            )

    rows = documents.select(F.col(id_column), F.col(text_column).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{id_column}` {kind}, piece int, start long, length long, ids binary")


def plan_places(counts: dict[int, int], capacity: int = LENGTH) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, by rank.

    Returns runs (length, first rank, last rank + 1, first sequence, pieces per sequence,
    offset of the first piece in each)."""
    runs, made = [], 0
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), ascending
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, first, many = gaps.pop(at)
            else:
                gap, first, many = capacity, made, -(-left // (capacity // length))
                made += many
            each = gap // length
            full = min(many, left // each)
            if full:
                runs.append((length, rank, rank + full * each, first, each, capacity - gap))
                rank, left = rank + full * each, left - full * each
                if gap > each * length:
                    insort(gaps, (gap - each * length, first, full))
            rest = many - full
            if rest and left and left < each:
                runs.append((length, rank, rank + left, first + full, left, capacity - gap))
                insort(gaps, (gap - left * length, first + full, 1))
                left, full, rest = 0, full + 1, rest - 1
            if rest:
                insort(gaps, (gap, first + full, rest))
    return runs


def pack(pieces: DataFrame) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces (column ``length``).

    ``part`` numbers the task that wrote a piece; ranks continue from one part to the
    next, so no length, however common, is ranked in one task."""
    spark = pieces.sparkSession
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    offsets = by_part.select("length", "part", before.alias("before"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    schema = "length long, low long, high long, first long, each long, base long"
    runs = spark.createDataFrame(plan_places(counts), schema)
    runs = runs.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("low", "high", "first", "each", "base"))).alias("runs"))
    ranked = pieces.join(offsets, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    run = F.filter("runs", lambda r: (r["low"] <= F.col("rank")) & (F.col("rank") < r["high"]))[0]
    placed = ranked.join(F.broadcast(runs), "length").withColumn("run", run)
    step = F.col("rank") - F.col("run.low")
    return placed.select(
        *pieces.columns,
        (F.col("run.first") + F.floor(step / F.col("run.each"))).cast("long").alias("sequence_id"),
        (F.col("run.base") + step % F.col("run.each") * F.col("length")).alias("offset"),
    )


def pack_documents(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack. Returns per piece: the id, piece, start, length, ids_crc32,
    sequence_id and offset, and with ``keep_ids`` the token ids themselves."""
    spark = documents.sparkSession
    target = new_work_dir(spark, "pieces")
    pieces = pieces_of(documents, ranks_path, id_column, text_column).withColumn("ids_crc32", F.crc32("ids"))
    if not keep_ids:
        pieces = pieces.drop("ids")
    numbered(pieces).write.parquet(target)
    return pack(spark.read.parquet(target)).drop("part", "place")


def numbered(pieces: DataFrame) -> DataFrame:
    """Add ``part``, the task's number, and ``place``, a count per length within it."""
    names = pieces.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LENGTH + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            first = np.searchsorted(ordered, ordered)
            place = np.empty(len(length), np.int64)
            place[order] = seen[ordered] + np.arange(len(length)) - first
            seen += np.bincount(length, minlength=LENGTH + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=[*names, "place"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(count, f"{kinds}, place long").withColumn("part", F.spark_partition_id())
