"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each near-duplicate class stays, passages found more
than once are cut, personal data is masked, and what is left is packed. Every stage takes
the documents its predecessor kept, as stored, and returns documents of the same columns;
the last one returns the packed pieces.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm import near_duplicates, packing, personal_data, repeated_passages, toxicity
from payscreen.llm.jobs import DECISION, tokenizer_file
from payscreen.plans.workspace import new_work_dir, ship_package


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Documents with a new text: the character count follows it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    network = toxicity.fit_toxicity(docs, labels, F.lit(True))
    rows = docs.withColumnRenamed("toxicity", "_toxicity") if "toxicity" in docs.columns else docs
    clean = toxicity.score_toxicity(rows, network).where(F.col("toxicity") < DECISION).drop("toxicity")
    return clean.withColumnRenamed("_toxicity", "toxicity").select(docs.columns)


def _with_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with a column _row that no two rows share: the id, or, where ids are
    missing or repeated, a number stored with the rows."""
    count = docs.agg(F.count("*").alias("rows"), F.count_distinct(F.col("doc_id").cast("long")).alias("ids")).head()
    if count["rows"] == count["ids"]:
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    target = new_work_dir(spark, "rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(target)
    return spark.read.parquet(target)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class stays, whether or not its rows have ids of their own."""
    rows = _with_rows(spark, docs)
    classes = near_duplicates.near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text"))
    others = classes.where(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias("_row"))
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A cut can fall inside a character; what is left of such a character goes too."""
    rows = _with_rows(spark, docs).withColumnsRenamed({"doc_id": "_id", "_row": "doc_id"})
    cut = repeated_passages.cut_texts(rows, repeated_passages.repeated_spans(rows))
    return _with_text(cut.drop("doc_id").withColumnRenamed("_id", "doc_id"), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Columns that the operator would add under the same name are set aside."""
    aside = {name: f"_own_{name}" for name in docs.columns if name in ("spans", "base_spans")}
    rows = docs.withColumnsRenamed(aside)
    found = personal_data.find_personal_data(rows, personal_data.fit_redactor(rows))
    masked = found.withColumn("text", personal_data.redact(F.col("text"), F.col("spans"))).drop("spans", "base_spans")
    return _with_text(masked.withColumnsRenamed({own: name for name, own in aside.items()}), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
