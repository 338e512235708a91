"""Remove passages that occur more than once anywhere in a corpus, byte for byte.

Every string of ``LENGTH`` bytes that starts at two or more places is a repeat, in one
document or in several. All bytes that a repeat covers are removed.

1. In each string the run of ``SEED`` bytes with the smallest hash is its anchor. Equal
   strings have equal anchors at the same place, so only documents that share an anchor
   can share a string. Anchors found once are dropped.
2. Each remaining anchor takes along the bytes around it that a string could cover. A
   sorted file of these contexts is read in sequence, and the suffix order of all contexts
   with one anchor is built column by column: each round inserts one byte of every context
   before what is there, re-sorts the order by that byte alone, and updates the common
   prefixes of neighbours. A string is repeated where a neighbour shares ``LENGTH`` bytes.
   Anchors with many contexts are not sorted in one task. Equal contexts are merged by
   digest, and what the others share is counted by digest, in blocks of strings first.
3. Repeats become spans of their documents, which are merged and cut out.

Copies of a whole document are found by digest first; only one of them takes part.
A null or empty text has no bytes. Only the id, a distinct whole number, and the text are
read. A row without an id takes no part and keeps its text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import checkpoint_root, new_work_dir
from .text import mix, place_values, text_slices, whole_groups

LENGTH = 200
SEED = 32
#: Contexts of one anchor that a single task sorts; those of more frequent anchors are counted.
CROWD = 1000
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
#: Stands for places before and after a document's text.
OUTSIDE = 256


def anchors(offsets: np.ndarray, data: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings in a slice of texts."""
    starts = len(data) - length + 1
    if starts <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    place, undo = place_values(len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * place)])
    hashes = mix((total[seed:] - total[:-seed]) * undo[: len(data) - seed + 1])
    # Hash above, place below: the smallest value of a stretch names its first best place.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach, wanted = 1, length - seed + 1
    while 2 * reach <= wanted:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if wanted > reach:
        low = np.minimum(low[: reach - wanted], low[wanted - reach :])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[:starts] == owner[length - 1 :]
    at = np.unique((low[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64))
    return at, hashes[at]


def _find_anchors(length: int, seed: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, offsets, data in text_slices(batch.column(1)):
                at, hashes = anchors(offsets, data, length, seed)
                text = np.searchsorted(offsets, at, "right") - 1
                columns = [pa.array(hashes.view(np.int64)), pa.array(ids[first + text]), pa.array(at - offsets[text])]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "doc_id", "at"])

    return find


def _met_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the anchors that occur more than once. Rows come by anchor; only the last one
    waits for the next batch."""
    last, met = [], False
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([*last, batch])
        key = table.column(0).to_numpy()
        same = key[1:] == key[:-1]
        before = np.concatenate([[met], same])
        several = before[:-1] | same
        yield from table.slice(0, len(table) - 1).filter(pa.array(several)).combine_chunks().to_batches()
        last, met = [batch.slice(len(batch) - 1)], bool(before[-1])
    if met:
        yield from last


def _take_contexts(length: int, seed: int) -> Callable:
    """The bytes that strings with an anchor can cover, as many before as after it."""
    before = length - seed

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                data = text.as_buffer().to_pybytes()
                found = batch.column(2)[i].values
                at, keys = found.field(0), found.field(1)
                around = [data[max(0, a - before) : a + length] for a in at.to_pylist()]
                ids = pa.array(np.full(len(at), batch.column(0)[i].as_py()))
                yield pa.RecordBatch.from_arrays([keys, ids, at, pa.array(around, pa.binary())], names=["anchor", "doc_id", "at", "around"])

    return take


def _digest(*numbers: Column | str, data: Column) -> Column:
    """16 bytes that stand for some numbers and the bytes that go with them."""
    return F.substring(F.unhex(F.sha2(F.concat(F.encode(F.concat_ws(" ", *numbers, F.lit("")), "utf-8"), data), 256)), 1, 16)


def _crowded_spans(texts: DataFrame, places: DataFrame, length: int, seed: int) -> DataFrame:
    """Spans of repeats around frequent anchors (doc_id, at, anchor), without a task that
    holds all contexts of one anchor.

    Equal contexts repeat each other everywhere; one of them stands for all. Its strings are
    taken in blocks of neighbouring starts. The bytes that all strings of a block share are its
    core, those that any of them covers its hull. Where a hull is found twice, all its strings
    are repeats; where a core is found in one hull only, none is. Single strings are listed for
    the remaining blocks alone, those in which a shared passage ends."""
    spark = texts.sparkSession
    before = length - seed
    width = max(1, math.isqrt(before + 1))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        target = new_work_dir(spark, name)
        rows.write.parquet(target)
        return spark.read.parquet(target)

    listed = places.groupBy("doc_id").agg(F.collect_list(F.struct("at", "anchor")).alias("places"))
    contexts = texts.join(listed, "doc_id").select("doc_id", "text", "places")
    contexts = contexts.mapInArrow(_take_contexts(length, seed), "anchor long, doc_id long, at long, around binary")
    # Starts are counted from the first one that a string with this anchor can have.
    contexts = contexts.withColumn("first", F.greatest(F.lit(0), before - F.col("at")))
    contexts = stored(contexts.withColumn("context", _digest("anchor", "first", data=F.col("around"))), "contexts")
    equal = contexts.groupBy("context").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("one"))
    start = F.col("at") - before + F.col("first")
    whole = contexts.join(equal.where("n > 1").select("context"), "context", "left_semi").where(F.octet_length("around") >= length)
    whole = whole.select("doc_id", start.alias("start"), (start + F.octet_length("around")).alias("end"))
    one = stored(contexts.join(equal.select("one.*", (F.col("n") == 1).alias("alone")), ["doc_id", "at"]).drop("context"), "standing")

    part = lambda low, size: F.substring(F.col("around"), (low - F.col("first") + 1).cast("int"), size.cast("int"))
    edge = F.least(F.col("block") + width - 1, F.lit(before))
    blocks = one.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(before), F.lit(width))))
    blocks = blocks.withColumn("low", F.greatest("block", "first"))
    blocks = blocks.withColumn("high", F.least(edge, F.col("first") + F.octet_length("around") - length)).where("low <= high")
    blocks = blocks.select(
        "doc_id", "at", "low", "high", "alone",
        _digest("anchor", "block", data=part(edge, F.col("block") + length - edge)).alias("core"),
        _digest("anchor", "low", "high", data=part(F.col("low"), F.col("high") - F.col("low") + length)).alias("hull"),
    )
    blocks = stored(blocks, "blocks")
    hulls = blocks.groupBy("core", "hull").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at", "low", "high", "alone")).alias("one"))
    hulls = stored(hulls, "hulls")
    twice = blocks.where("alone").join(hulls.where("n > 1").select("hull"), "hull", "left_semi")
    start = F.col("at") - before + F.col("low")
    twice = twice.select("doc_id", start.alias("start"), (F.col("at") - before + F.col("high") + length).alias("end"))

    shared = hulls.groupBy("core").agg(F.count("*").alias("hulls")).where("hulls > 1").select("core")
    open_ = hulls.join(shared, "core", "left_semi").select("one.*", (F.col("one.alone") & (F.col("n") == 1)).alias("asks")).drop("alone")
    strings = open_.join(one.select("doc_id", "at", "anchor", "first", "around"), ["doc_id", "at"])
    strings = strings.withColumn("from", F.explode(F.sequence("low", "high")))
    strings = strings.select("doc_id", (F.col("at") - before + F.col("from")).alias("start"), "asks", _digest("anchor", "from", data=part(F.col("from"), F.lit(length))).alias("string"))
    strings = stored(strings, "strings")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    found = strings.where("asks").join(again, "string", "left_semi").select("doc_id", "start", (F.col("start") + length).alias("end"))
    return whole.unionByName(twice).unionByName(found)


def repeated_starts(group: np.ndarray, rows: np.ndarray, length: int) -> np.ndarray:
    """Where in each row a string of ``length`` symbols starts that another row of its
    group has at the same place. Rows come sorted by group."""
    many, width = rows.shape
    found = np.zeros((many, width - length + 1), bool)
    order = np.arange(many)
    common = np.zeros(many + 1, np.int64)  # with the row before, in order
    common[1:-1] = np.where(group[1:] == group[:-1], 0, -1)
    base = group.astype(np.int64) * 512
    columns = np.ascontiguousarray(rows.T)
    for c in range(width - 1, -1, -1):
        key = base[order] + columns[c][order]
        moved = np.argsort(key, kind="stable")
        key, order = key[moved], order[moved]
        same = key[1:] == key[:-1]
        new = np.zeros(many + 1, np.int64)
        low, high = moved[:-1][same] + 1, moved[1:][same] + 1
        if len(low):
            # The smallest value between the two rows' former places.
            new[1:-1][same] = 1 + np.minimum.reduceat(common, np.stack([low, high], axis=1).ravel())[::2]
        common = np.minimum(new, length)
        if c + length <= width:
            full = common == length
            found[order, c] = full[:-1] | full[1:]
    return found


def _repeats(length: int, seed: int) -> Callable:
    before = length - seed

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            key, docs, at = (table.column(k).to_numpy() for k in range(3))
            left = np.maximum(0, before - at)
            group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            # Equal contexts of one anchor repeat each other everywhere; one of them stands for all.
            around = pa.chunked_array(table.column(3).chunks, pa.binary()).combine_chunks().dictionary_encode()
            around = around.chunk(0) if isinstance(around, pa.ChunkedArray) else around
            code = around.indices.to_numpy().astype(np.int64)
            one = (group * (int(code.max()) + 1) + code) * (before + 1) + left
            _, chosen, which, count = np.unique(one, return_index=True, return_inverse=True, return_counts=True)
            texts = [around.dictionary[int(k)].as_py() for k in code[chosen]]
            size = np.array([len(t) for t in texts])
            width = before + length
            padded = b"".join([(b"\0" * int(n) + t).ljust(width, b"\0") for n, t in zip(left[chosen], texts)])
            rows = np.frombuffer(padded, np.uint8).reshape(-1, width).astype(np.uint16)
            column = np.arange(width)
            begin, end = left[chosen, None], (left[chosen] + size)[:, None]
            rows[(column < begin) | (column >= end)] = OUTSIDE
            found = repeated_starts(group[chosen], rows, length) | (count > 1)[:, None]
            start = np.arange(found.shape[1])
            found = (found & (start >= begin) & (start + length <= end))[which]
            # Runs of starts become one span each.
            edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, low = np.nonzero(edge == 1)
            high = np.nonzero(edge == -1)[1] - 1
            shift = at[row] - before
            yield pa.RecordBatch.from_arrays([pa.array(docs[row]), pa.array(shift + low), pa.array(shift + high + length)], names=["doc_id", "start", "end"])

    return repeats


def merged(spans: np.ndarray) -> np.ndarray:
    """Union of spans (start, end) as ascending spans that do not touch."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]], axis=1)


def _runs(spans: pa.ListScalar) -> np.ndarray:
    return merged(np.stack([spans.values.field(k).to_numpy() for k in (0, 1)], axis=1))


def _kept(data: bytes, runs: np.ndarray) -> bytes:
    edges = [0, *runs.ravel().tolist(), len(data)]
    return b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, counts, kept = [], [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            runs = _runs(spans) if spans.is_valid else np.zeros((0, 2), np.int64)
            sizes.append(len(data))
            removed.append(int((runs[:, 1] - runs[:, 0]).sum()))
            counts.append(len(runs))
            kept.append(_kept(data, runs))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def repeated_spans(documents: DataFrame, length: int = LENGTH, seed: int = SEED, crowd: int = CROWD) -> DataFrame:
    """doc_id and byte spans (start, end) of repeats; spans may overlap."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.octet_length("text") >= length)
    texts = texts.where("doc_id is not null")
    digests = texts.select("doc_id", F.octet_length("text").cast("long").alias("size"), F.unhex(F.sha2("text", 256)).alias("digest"))
    copies = digests.groupBy("digest", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copied = digests.join(copies, ["digest", "size"]).select("doc_id", "size", (F.col("doc_id") != F.col("first")).alias("again"))
    target = new_work_dir(spark, "copies")
    copied.write.parquet(target)
    copied = spark.read.parquet(target)
    found = texts.mapInArrow(_find_anchors(length, seed), "anchor long, doc_id long, at long")
    again = found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_met_again, "anchor long, doc_id long, at long")
    target = new_work_dir(spark, "anchors")
    again.join(copied.where("again"), "doc_id", "left_anti").write.parquet(target)
    again = spark.read.parquet(target)
    # Read back from storage, its size is known when the joins with it are planned.
    target = new_work_dir(spark, "crowded")
    again.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor").write.parquet(target)
    crowded = spark.read.parquet(target)
    few = again.join(crowded, "anchor", "left_anti")
    places = few.groupBy("doc_id").agg(F.collect_list(F.struct("at", "anchor")).alias("places"))
    contexts = texts.join(places, "doc_id").select("doc_id", "text", "places")
    contexts = contexts.mapInArrow(_take_contexts(length, seed), "anchor long, doc_id long, at long, around binary")
    spans = contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeats(length, seed), "doc_id long, start long, end long")
    if crowded.head(1):
        spans = spans.unionByName(_crowded_spans(texts, again.join(crowded, "anchor"), length, seed))
    return spans.unionByName(copied.select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))


def cut_texts(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents, all columns, with the spans cut out of their texts. Bytes of a
    character that a cut splits go with it."""
    by_document = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    rows = documents.join(by_document, "doc_id", "left").select(*documents.columns, "_spans")
    names = documents.columns
    place = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, own in zip(batch.column(place), batch.column(len(names))):
                if own.is_valid and text.is_valid:
                    texts.append(_kept(text.as_buffer().to_pybytes(), _runs(own)).decode("utf-8", "ignore"))
                else:
                    texts.append(text.as_py())
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(cut, documents.schema)


def remove_repeats(documents: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes."""
    spans = repeated_spans(documents, length, seed).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
