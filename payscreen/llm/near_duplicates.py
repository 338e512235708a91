"""Near-duplicate documents: a similarity join on word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
threshold; every link between different texts counts, and documents that links connect
form one class.

1. Documents with equal sets are one: the smallest id stands for them.
2. Sets are ordered by hash, shingles that many documents share last. Similar sets must
   share one of their first few shingles, so these are the tiles where documents meet.
3. In a tile, documents meet only others of fitting size. Hashed bitmaps, as wide as the
   set's size band asks for, bound their overlap from above; pairs that cannot reach the
   threshold part here. What remains connected is a candidate group.
4. In a candidate group the sorted sets are intersected exactly. A document already in the
   class is not compared again, so a group of copies costs one pass, not all its pairs.

Large tiles and groups are compared in blocks, so no task holds more than two blocks. Every
block also gets the smallest document, which joins near copies of one text across blocks.
Only documents outside the largest class then still meet the other blocks.

Texts are read whole. A null text, or one without words, links with nothing and is its own
class; one with fewer words than a shingle is a single shingle. Only the id, a distinct
whole number, and the text are read; other columns do no harm. Rows that share an id stand
or fall together; a row without an id gets the class of its equals, if any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import new_work_dir
from .components import connected_components
from .text import mix, shingle_hashes, text_slices, whole_groups, word_hashes

WORDS = 5
PERCENT = 80
#: A shingle in this share of the documents is ordered last; the list of them is broadcast
#: and so has a size limit. The order steers the work only, never the result.
FREQUENT_SHARE = 1 / 500
MAX_FREQUENT = 200_000
#: Documents that one task compares with each other, or with as many others.
BLOCK = 512


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text."""
    for _, offsets, data in text_slices(column):
        words, first = word_hashes(offsets, data)
        for a, b in zip(first[:-1], first[1:]):
            yield shingle_hashes(words[a:b], width)


def _frequent(documents: DataFrame, width: int) -> np.ndarray:
    """Shingles that a good share of the documents holds, ascending."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found, n = np.unique(np.concatenate(list(shingle_sets(batch.column(0), width))), return_counts=True)
                often = n >= max(3, FREQUENT_SHARE * len(batch))
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], names=["shingle", "n"])

    counts = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    least = FREQUENT_SHARE * documents.count() / 2
    rows = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def _bitmap(shingles: np.ndarray) -> bytes:
    """One bit per shingle in a bitmap of at least twice as many bits."""
    width = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _describe(frequent, width: int, percent: int) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = frequent.value
        for batch in batches:
            sizes, digests, starts, bitmaps = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                n = len(s)
                keep = n - (percent * n + 99) // 100 + 1
                if len(last) and n:
                    common = last[np.minimum(np.searchsorted(last, s), len(last) - 1)] == s
                    start = np.concatenate([s[~common], s[common]])[:keep]
                else:
                    start = s[:keep]
                sizes.append(n)
                digests.append(np.array([s.sum(), mix(s).sum()], np.uint64).tobytes())
                starts.append(start.tobytes())
                bitmaps.append(_bitmap(s) if n else b"")
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(starts, pa.binary()), pa.array(bitmaps, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n", "digest", "start", "bitmap"])

    return describe


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = batch.column(2).to_pylist()
        many = [len(s) // 8 for s in starts]
        columns = [np.frombuffer(b"".join(starts), np.int64), *(np.repeat(batch.column(k).to_numpy(), many) for k in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "n", "doc_id"])


def _tiles(percent: int) -> Callable:
    """Documents of fitting sizes that meet under a key. Rows come by key and size, so a gap
    too wide for any link ends a tile. A tile is named by a hash of who meets: documents
    that meet under many keys need to be compared once."""

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            key, size, doc = (table.column(k).to_numpy() for k in range(3))
            new = (key[1:] != key[:-1]) | (100 * size[:-1] < percent * size[1:])
            first = np.flatnonzero(np.concatenate([[True], new]))
            n = np.diff(np.append(first, len(key)))
            tile = np.repeat(np.add.reduceat(mix(doc.view(np.uint64) + np.uint64(1)), first), n)
            several = np.repeat(n > 1, n)
            yield pa.RecordBatch.from_arrays([pa.array(tile[several].view(np.int64)), pa.array(doc[several])], names=["group", "doc_id"])

    return tiles


def _spread(docs: np.ndarray, n: np.ndarray, percent: int, reaches: Callable) -> np.ndarray:
    """Per document the smallest id that it is connected to. ``reaches(i, others)`` says
    which others document i links with; only those of fitting size and not yet in a class
    are asked about."""
    order = np.argsort(docs, kind="stable")
    label = np.full(len(docs), -1, np.int64)
    free = np.ones(len(docs), bool)
    for root in order:
        if not free[root]:
            continue
        free[root] = False
        waiting = [root]
        while waiting:
            i = waiting.pop()
            label[i] = docs[root]
            others = np.flatnonzero(free & (100 * n >= percent * n[i]) & (100 * n[i] >= percent * n))
            if len(others):
                linked = others[reaches(i, others)]
                free[linked] = False
                waiting.extend(linked.tolist())
    return label


def _candidates(percent: int) -> Callable:
    """Connect the documents of each tile whose bitmaps leave a link possible."""

    def fold(bits: np.ndarray, words: int) -> np.ndarray:
        while len(bits) > words:
            bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
        return bits

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            tile, docs, sizes = (table.column(k).to_numpy() for k in range(3))
            bitmaps = [np.frombuffer(b, np.uint64) for b in table.column(3).to_pylist()]
            first = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
            a, b = [], []
            for low, high in zip(first, np.append(first[1:], len(tile))):
                n, own = sizes[low:high], bitmaps[low:high]
                words = np.array([len(x) for x in own])
                # Per width in the tile, all bitmaps that can be folded to it.
                at = {w: np.stack([fold(x, w) if len(x) >= w else np.zeros(w, np.uint64) for x in own]) for w in np.unique(words)}

                def reaches(i, others, n=n, words=words, at=at):
                    possible = np.zeros(len(others), bool)
                    for w in np.unique(np.minimum(words[others], words[i])):
                        same = np.minimum(words[others], words[i]) == w
                        x, y = at[w][i], at[w][others[same]]
                        both = np.minimum(
                            n[i] - np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64),
                            n[others[same]] - np.bitwise_count(y & ~x).sum(axis=1, dtype=np.int64),
                        )
                        possible[same] = (100 + percent) * both >= percent * (n[i] + n[others[same]])
                    return possible

                label = _spread(docs[low:high], n, percent, reaches)
                joined = label != docs[low:high]
                a.append(label[joined])
                b.append(docs[low:high][joined])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return connect


def _sets(width: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column(2), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], names=["tasks", "doc_id", "shingles"])

    return sets


def _exact(percent: int) -> Callable:
    """Connect the documents of each task whose sets are similar enough."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            task, docs = table.column(0).to_numpy(), table.column(1).to_numpy()
            sets = [np.frombuffer(b, np.uint64) for b in table.column(2).to_pylist()]
            first = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]]))
            labels = []
            for low, high in zip(first, np.append(first[1:], len(task))):
                own = sets[low:high]
                n = np.array([len(s) for s in own])

                def reaches(i, others, own=own, n=n):
                    mine, edge = own[i], np.concatenate([[0], np.cumsum(n[others])])
                    theirs = np.concatenate([own[k] for k in others])
                    hit = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
                    both = np.add.reduceat(hit.astype(np.int64), edge[:-1])
                    return 100 * both >= percent * (n[i] + n[others] - both)

                labels.append(_spread(docs[low:high], n, percent, reaches))
            label = np.concatenate(labels)
            joined = label != docs
            yield pa.RecordBatch.from_arrays([pa.array(label[joined]), pa.array(docs[joined])], names=["a", "b"])

    return connect


def _links(members: DataFrame, compare: Callable[[DataFrame], DataFrame], block: int) -> DataFrame:
    """Links (a, b) that connect what similarity connects inside each group.

    ``members`` has group and doc_id and is read several times. ``compare`` takes doc_id and
    tasks, the numbers of the tasks that a document takes part in, and returns the links that
    each task finds."""
    spark = members.sparkSession
    blocks = lambda n: F.ceil(n / block).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    place = lambda n: F.array(F.pmod(F.xxhash64("doc_id"), n).cast("int"))
    counts = members.groupBy("group").agg(F.count("*").alias("many"), F.min("doc_id").alias("smallest"))
    # At most one row for each ``block`` members, so the list is short.
    large = counts.where(F.col("many") > block).select("group", blocks(F.col("many")).alias("n"), "smallest").checkpoint()
    placed = members.join(F.broadcast(large), "group", "left")
    own = F.when(F.col("n").isNull(), F.array(F.lit(0))).when(F.col("doc_id") == F.col("smallest"), every(F.col("n"))).otherwise(place(F.col("n")))
    tasks = F.transform(own, lambda i: F.xxhash64("group", i))
    target = new_work_dir(spark, "links")
    compare(placed.select("doc_id", tasks.alias("tasks"))).write.parquet(target)
    links = spark.read.parquet(target)
    if not large.head(1):
        return links
    classes = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    inside = members.join(F.broadcast(large), "group").join(classes, "doc_id", "left")
    inside = inside.select("group", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")).checkpoint()
    sizes = inside.groupBy("group", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("group").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("many"))
    main = main.select("group", F.col("main.component").alias("main"), blocks(F.col("many") - F.col("main.size")).alias("n_rest")).where("n_rest > 0")
    open_ = inside.join(F.broadcast(main), "group")
    pairs = lambda rest, others: F.flatten(F.transform(rest, lambda i: F.transform(others, lambda j: F.xxhash64("group", i, j))))
    one = open_.where("component != main").select("doc_id", pairs(place(F.col("n_rest")), every(F.col("n"))).alias("tasks"))
    other = open_.select("doc_id", pairs(every(F.col("n_rest")), place(F.col("n"))).alias("tasks"))
    return links.unionByName(compare(one.unionByName(other)))


def near_duplicate_classes(documents: DataFrame, width: int = WORDS, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to."""
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = spark.sparkContext.broadcast(_frequent(documents, width))
    target = new_work_dir(spark, "shingles")
    documents.mapInArrow(_describe(frequent, width, percent), "doc_id long, n long, digest binary, start binary, bitmap binary").write.parquet(target)
    described = spark.read.parquet(target)
    full = described.where("n > 0")
    equal = full.groupBy("n", "digest").agg(F.min("doc_id").alias("doc_id"))
    first = full.join(equal.select("doc_id"), "doc_id", "left_semi")
    keys = first.select("doc_id", "n", "start").mapInArrow(_keys, "key long, n long, doc_id long")
    met = keys.repartition("key").sortWithinPartitions("key", "n").mapInArrow(_tiles(percent), "group long, doc_id long").distinct()
    target = new_work_dir(spark, "tiles")
    met.write.parquet(target)

    def dealt(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("tasks", F.explode("tasks")).withColumnRenamed("tasks", "task")
        return rows.repartition("task").sortWithinPartitions("task")

    def by_bitmap(rows: DataFrame) -> DataFrame:
        rows = rows.join(full.select("doc_id", "n", "bitmap"), "doc_id").select("tasks", "doc_id", "n", "bitmap")
        return dealt(rows).mapInArrow(_candidates(percent), "a long, b long")

    def by_set(rows: DataFrame) -> DataFrame:
        rows = documents.join(rows, "doc_id").select("tasks", "doc_id", "text")
        return dealt(rows.mapInArrow(_sets(width), "tasks array<long>, doc_id long, shingles binary")).mapInArrow(_exact(percent), "a long, b long")

    groups = connected_components(_links(spark.read.parquet(target), by_bitmap, block))
    groups = groups.select(F.col("component").alias("group"), F.col("node").alias("doc_id"))
    classes = connected_components(_links(groups, by_set, block)).select(F.col("node").alias("doc_id"), F.col("component").alias("class_id"))
    standing = equal.join(classes, "doc_id", "left").select("n", "digest", F.coalesce("class_id", "doc_id").alias("class_id"))
    return described.join(standing, ["n", "digest"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("class_id", "doc_id").alias("component_id")
    )
