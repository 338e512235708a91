"""Toxicity on held-out documents, with few labels to learn from."""

import os

import numpy as np
from pyspark.sql import functions as F

from payscreen.llm import jobs, toxicity


def test_few_labels_are_enough(spark):
    # Made up: prose of random syllables; toxic texts have some of ten scolding words.
    r = np.random.default_rng(3)
    bad = ["zonk", "drebbel", "ukwat", "fropp", "snarvik", "gludge", "mirpo", "quazzle", "tobbrat", "veskin"]
    rows = []
    for i in range(600):
        words = ["".join(r.choice(["la", "ne", "to", "ri", "sen", "ka", "mo"], r.integers(1, 4))) for _ in range(r.integers(5, 300))]
        toxic = i % 8 == 0
        for word in r.choice(bad, 4) if toxic else []:
            words[r.integers(len(words))] = word
        rows.append((i, " ".join(words), int(toxic), "clash"))
    rows += [(1000, None, 0, ""), (1001, "", 0, ""), (1002, "la ne " * 200_000 + "zonk fropp mirpo", 1, ""), (1003, "\n", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, source string")
    network = toxicity.fit_toxicity(docs, docs, F.col("doc_id") % 3 != 0)
    got = {row.doc_id: row.toxicity for row in toxicity.score_toxicity(docs, network).where("doc_id % 3 = 0 or doc_id >= 1000").collect()}
    caught = [got[i] >= jobs.DECISION for i, _, label, _ in rows if i in got and label]
    spared = [got[i] < jobs.DECISION for i, _, label, _ in rows if i in got and not label]
    assert np.mean(caught) >= 0.9 and np.mean(spared) >= 0.95 and got[1002] >= jobs.DECISION


def test_held_out_documents_of_a_small_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    held = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    toxic = held[held.toxic == 1]
    assert (toxic.predicted == 1).mean() >= 0.7 and (held[held.toxic == 0].predicted == 0).mean() >= 0.95


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.score_toxicity(docs, toxicity.Network()).collect() == []
