"""Jobs that run the corpus operators over a folder of tables.

Each takes (spark, data_dir) and returns a DataFrame with one row per document, vector or
piece. Tokenizer files come from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.workspace import ship_package
from . import bpe, near_duplicates, packing, personal_data, quality_classifier, quality_rules, repeated_passages, token_counts, toxicity, vector_codes, vector_search
from .labels import held_out

#: A document counts as toxic, or as good, from this score on.
DECISION = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and credentials per document: counts by kind, all spans, and a digest
    of the spans that the fixed patterns find."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.fit_redactor(documents))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.BASE],
        F.sha2(personal_data.digest(F.col("base_spans")), 256).alias("base_sha256"),
        personal_data.digest(F.col("spans")).alias("spans"),
    )


def near_duplicates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"), width=3, percent=90)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text, decode the ids, and return counts and digests of both."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents"), path)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")


def _scored(scores: DataFrame, held) -> DataFrame:
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from training."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held = held_out(F.col("doc_id"), 4, 2)
    network = toxicity.fit_toxicity(documents, labels, ~held)
    scores = toxicity.score_toxicity(documents.select("doc_id", "text"), network)
    return _scored(scores.withColumnRenamed("toxicity", "score"), held)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures of every document and whether line-first cleaning keeps it."""
    report = quality_rules.clean_documents(_table(spark, data_dir, "documents"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def unigram_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the unigram reading of the piece vocabulary."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    cut = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from fitting."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held = held_out(F.col("doc_id"), 5, 0)
    return _scored(quality_classifier.score_quality(documents, quality_classifier.fit_neighbours(documents, labels, ~held)), held)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents cut and packed into training sequences."""
    path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return packing.pack_documents(_table(spark, data_dir, "documents"), path)


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code and its error, alone and by label, with a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"))
    return vector_codes.with_label_errors(codes).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )
