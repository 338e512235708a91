"""Line-first cleaning of documents, in DataFrame expressions only.

Every line is judged on its own: navigation (separators between many words), decorated or
shouted words (marks piled onto many words), mechanical repetition, and boilerplate.
Failing lines are removed; a document is rejected when too small a share of its text is
left, or when it already fails the base checks on length and repetition.

A null or empty text has no words and is rejected. Repeated rows are judged alike. Only
the id and text columns are read, so other columns, whatever their names, do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
#: Marks that prose carries rarely.
SYMBOLS = r"[#*$%&|<>]"
#: A document needs this many words, and at most this share of them in repeated windows.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A line fails when this share of its words carries the fault.
MAX_FAULTY_PERCENT = 20
#: A document is kept when this share of its characters is in lines that pass.
MIN_KEPT_PERCENT = 60

SEPARATOR = r"(?<=[\x20\t])[|>»•](?=[\x20\t]|$)"
DECORATED = r"[!?#*$%&~=]{2,}+(?=[\x20\t]|$)"
TWICE = r"(?<![^\x20])([^\x20]++)\x20\1(?![^\x20])"
BOILERPLATE = (
    r"(?i)^\s*+(?:accept cookies|all rights reserved|click here|log in|privacy policy|"
    r"read more|share this|sign up|subscribe|terms of use)\b"
)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE), "")


def line_fails(line: Column) -> Column:
    """Whether a line is page furniture or noise rather than prose."""
    n = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    faults = F.greatest(
        F.regexp_count(line, F.lit(SEPARATOR)),
        F.regexp_count(line, F.lit(DECORATED)),
        2 * F.regexp_count(line, F.lit(TWICE)),
    )
    return (100 * faults > MAX_FAULTY_PERCENT * n) | line.rlike(BOILERPLATE)


def _repeated(sorted_keys: Column, key) -> Column:
    """The elements of a sorted array whose key equals that of a neighbour."""
    equal = lambda x, y: F.coalesce(key(x) == key(y), F.lit(False))
    return F.filter(
        sorted_keys,
        lambda x, k: equal(x, F.get(sorted_keys, k + 1)) | equal(x, F.get(sorted_keys, k - 1)),
    )


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows found twice or more.

    Windows are hashed to 64 bits. A hash set tells which texts repeat any window. Those
    sort plain numbers (33 hash bits and the window's place), which leaves the repeated
    windows and a few chance ones; only these are compared by their whole hash. A repeated
    window counts the words up to the next repeated one, three at most."""
    w = F.col("words")
    windows = F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
        lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)),
    )
    df = df.withColumn("windows", windows)
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    keys = F.sort_array(F.transform("windows", lambda h, i: F.shiftleft(h, 31).bitwiseOR(i.cast("long"))))
    df = df.withColumn("keys", F.when(repeats, keys))
    near = _repeated(F.col("keys"), lambda x: F.shiftright(x, 31))
    place = lambda x: x.bitwiseAND(F.lit(2**31 - 1)).cast("int")
    placed = F.sort_array(F.transform(near, lambda x: F.struct(F.get("windows", place(x)).alias("h"), place(x).alias("i"))))
    df = df.withColumn("placed", placed)
    again = _repeated(F.col("placed"), lambda x: x["h"])
    df = df.withColumn("places", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.aggregate(
        F.col("places"),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(3))).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "windows", "keys", "placed", "places"
    )


def clean_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: base measures, the cleaned text and the verdict.

    Columns: the id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_chars, clean_text (passing lines, joined by newlines),
    base_failed, kept."""
    df = documents.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    df = df.withColumn("words", words_of(F.col("text")))
    df = df.withColumn("lines", F.split("text", "\n"))
    full = F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumn("full_lines", full)
    df = _repeated_words(df)
    df = df.select(
        id_column,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.length("text").cast("long").alias("n_chars"),
        F.array_join(F.filter("lines", lambda x: ~line_fails(x)), "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    df = df.withColumn("base_failed", failed)
    return df.withColumn(
        "kept", ~F.col("base_failed") & (100 * F.length("clean_text") >= MIN_KEPT_PERCENT * F.col("n_chars"))
    )
