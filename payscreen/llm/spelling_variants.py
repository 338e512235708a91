"""Spelling variants: words one letter apart, grouped under their most frequent form.

Two words are near if one inserted, deleted or replaced letter makes them equal. Near words are
found through rare pairs of letters (grams). Each word picks two grams that share no letter,
its pivots, from its rarest three. One changed letter can spoil only one of the two, so of two
near words, one has a pivot that is among the other's rarest grams. Position limits sharpen
the search: a gram that survives has the change either after it or before it, so everything on
its other side is equal too, and of the side that holds the change, at least the half without
it. Words meet only if all of that agrees; the letters are then compared exactly.

A word's form is its near word of largest count, if that is at least twice the word's own
(ties go to the smallest in code-point order). Counts at least double from form to form, so
following forms ends after few steps; that last word is the root.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, of whole texts, with A-Z read as
a-z. Null and empty texts have none, repeated rows all count, columns other than the text are
ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import checkpoint_root, new_work_dir
from .text import mix, place_values

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHORTEST = 5
SELDOM = 3
#: Letters of a word: a-z and U+00C0 to U+00FF. Grams are pairs of them, so a table of all is small.
ALPHABET = 26 + 64
PREFIX = 3


def word_counts(documents: DataFrame, shortest: int = SHORTEST, seldom: int = SELDOM) -> DataFrame:
    """word and n for words of at least ``shortest`` letters found at least ``seldom`` times."""
    words = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(LETTERS), F.lit(0))
    found = documents.select(F.explode(F.filter(words, lambda w: F.length(w) >= shortest)).alias("word"))
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= seldom)


def gram_counts(words: DataFrame) -> np.ndarray:
    """How many places each gram has in the words, by gram code (at most 8,100 numbers)."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(2)))).alias("gram")).groupBy("gram").count()
    counts = np.zeros(ALPHABET**2, np.int64)
    for row in grams.collect():
        counts[letter_codes([row["gram"]]) @ np.array([ALPHABET, 1])] = row["count"]
    return counts


def letter_codes(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of letter codes from 0."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.int64)
    return np.where(points < 128, points - ord("a"), points - 0xC0 + 26)


def choose_pivots(cost: np.ndarray) -> np.ndarray:
    """Per row the two places, at least two apart, whose costs add up to the least.

    Dynamic programming from left to right: the best single place so far, and the best pair
    that ends here."""
    row = np.arange(len(cost))
    single = np.zeros(len(cost), np.int64)
    best = np.full(len(cost), np.inf)
    pair = np.zeros((len(cost), 2), np.int64)
    for place in range(2, cost.shape[1]):
        single = np.where(cost[row, place - 2] < cost[row, single], place - 2, single)
        total = cost[row, single] + cost[:, place]
        better = total < best
        best = np.where(better, total, best)
        pair[better] = np.stack([single, np.full(len(cost), place)], axis=1)[better]
    return pair


def _known_parts(hashes: np.ndarray, row: np.ndarray, at: np.ndarray, pivot: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and keys for the gram at ``at``: one key per part that may be all equal.

    ``hashes`` has the running sums of place-valued letters, from an extra 0. A pivot's word
    sets the length of the halves; the other word may be one letter longer or shorter, so it
    offers each length that may be meant."""
    n = hashes.shape[1] - 1
    undo = place_values(n + 1)[1]
    part = lambda low, high: (hashes[row, high] - hashes[row, low]) * undo[low]
    none, end = np.zeros_like(at), np.full_like(at, n)
    for before, open_ in ((False, n - at - 2), (True, at)):
        from_edge = n - at if before else at
        near_half = [open_ // 2] if pivot else [(open_ - 1) // 2, (open_ + 1) // 2]
        far_half = [open_ - open_ // 2] if pivot else [open_ // 2, open_ // 2 + 1]
        for size in near_half:
            fits = (size >= 0) & (size <= open_)
            low, high = (at - size, end) if before else (none, at + 2 + size)
            known = part(np.where(fits, low, 0), np.where(fits, high, 0))
            yield row[fits], mix(known + np.uint64(1 + before) * mix(from_edge.astype(np.uint64) + np.uint64(1)))[fits]
        for size in far_half:
            fits = (size >= 0) & (size <= open_)
            low, high = (none, size) if before else (n - size, end)
            known = mix(part(np.where(fits, low, 0), np.where(fits, high, 0)))
            known += part(at, end) if before else part(none, at + 2)
            yield row[fits], mix(known + np.uint64(3 + before) * mix(from_edge.astype(np.uint64) + np.uint64(1)))[fits]


def _keys(counts: np.ndarray, pivot: bool) -> Callable:
    """Keys of the pivots, or of the rarest grams, of each word."""
    rank = np.empty(len(counts), np.int64)
    rank[np.lexsort((np.arange(len(counts)), counts))] = np.arange(len(counts))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), object)
            length = np.array([len(w) for w in words], np.int64)
            which, key = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for n in np.unique(length):
                same = np.flatnonzero(length == n)
                letters = letter_codes(list(words[same]))
                grams = letters[:, :-1] * ALPHABET + letters[:, 1:]
                # All places of the rarest grams: equal grams are all in or all out.
                rare = rank[grams] <= np.partition(rank[grams], PREFIX - 1, axis=1)[:, PREFIX - 1 : PREFIX]
                if pivot:
                    places = choose_pivots(np.where(rare, counts[grams].astype(float), np.inf))
                    row, at = np.repeat(np.arange(len(same)), 2), places.ravel()
                else:
                    row, at = np.nonzero(rare)
                sums = np.cumsum((letters + 1).astype(np.uint64) * place_values(n)[0], axis=1)
                hashes = np.concatenate([np.zeros((len(same), 1), np.uint64), sums], axis=1)
                for rows, values in _known_parts(hashes, row, at, pivot):
                    which.append(same[rows])
                    key.append(values)
            which, key = np.concatenate(which), np.concatenate(key)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *(c.take(pa.array(which)) for c in batch.columns)], names=["key", "word", "n"])

    return keys


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words once: a, a_n, b, b_n. Takes word and n, words of at least five letters."""
    counts = gram_counts(words)
    side = lambda pivot, name: words.select("word", "n").mapInArrow(_keys(counts, pivot), f"key long, {name} string, {name}_n long")
    # Each word has dozens of keys. Spark judges them by the small file of words and would
    # broadcast them all, so the join is told to shuffle.
    met = side(True, "a").join(side(False, "b").hint("merge"), "key")
    met = met.where((F.abs(F.length("a") - F.length("b")) <= 1) & (F.col("a") != F.col("b")))
    near = met.where(F.levenshtein("a", "b", 1) == 1)
    first = F.col("a") < F.col("b")
    ordered = lambda one, other: F.when(first, F.col(one)).otherwise(F.col(other))
    return near.select(ordered("a", "b").alias("a"), ordered("a_n", "b_n").alias("a_n"), ordered("b", "a").alias("b"), ordered("b_n", "a_n").alias("b_n")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """word and root for rows (word, form): where following forms from a word ends."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not reached.where("moved").head(1):
            return reached.drop("moved")


def spelling_variants(documents: DataFrame, shortest: int = SHORTEST, seldom: int = SELDOM) -> DataFrame:
    """Every word with its form (null if it has none), its root (the word itself if it has no
    form), its count n, the number of near words n_near, and the form's count form_n."""
    if shortest < SHORTEST:
        raise ValueError(f"words need at least {SHORTEST} letters to have two pivots each")
    spark = documents.sparkSession
    checkpoint_root(spark)
    target = new_work_dir(spark, "words")
    word_counts(documents, shortest, seldom).write.parquet(target)
    words = spark.read.parquet(target)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("form"), F.col("b_n").alias("n")), F.struct(F.col("b").alias("word"), F.col("a").alias("form"), F.col("a_n").alias("n")))
    pairs = near_words(words).select(F.explode(both).alias("pair")).select("pair.*")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("rank"), "form")).alias("best"))
    target = new_work_dir(spark, "variants")
    known = words.join(best.hint("merge"), "word", "left").withColumn("form_n", -F.col("best.rank")).withColumn("has_form", F.coalesce(F.col("form_n") >= 2 * F.col("n"), F.lit(False)))
    known.select(
        "word",
        F.when(F.col("has_form"), F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("has_form"), F.col("form_n")).alias("form_n"),
    ).write.parquet(target)
    known = spark.read.parquet(target)
    ends = roots(known.where("form is not null"))
    return known.join(ends.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
