"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no classifier learns from."""
    return F.crc32(doc_id.cast("string")) % parts == part


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> DataFrame:
    """Texts and labels of at most ``per_class`` documents of each class, by hash order.

    ``usable`` says, over doc_id, which labels may be learned from. The sample's ids are
    bounded by ``per_class`` and therefore broadcast; documents are not shuffled."""
    known = labels.select("doc_id", F.col(label).alias("label")).where(usable & F.col("label").isin(0, 1))
    known = known.withColumn("order", F.xxhash64("doc_id"))
    parts = [known.where(F.col("label") == c).orderBy("order", "doc_id").limit(per_class) for c in (0, 1)]
    chosen = parts[0].unionByName(parts[1]).select("doc_id", "label")
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
