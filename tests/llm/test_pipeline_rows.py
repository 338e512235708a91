"""Stages of the corpus pipeline on rows at their limits: shared or missing ids, scores."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_of_repeated_rows_stays_whole(spark):
    # Made-up texts for the test, each longer than the shortest passage that is cut.
    text = lambda name: " ".join(f"{name}{k}" for k in range(80))
    rows = [(1, text("a")), (1, text("a")), (2, text("b")), (2, text("c")), (None, text("d")), (None, text("d")), (None, text("b")), (3, text("e"))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    whole = corpus_pipeline.cut_repeats(spark, kept, "").collect()
    assert sorted(r.text for r in whole) == [text(name) for name in "abcde"]
    assert all(r.n_chars == len(r.text) for r in whole)


def test_documents_judged_toxic_go(spark, monkeypatch, sf001):
    # Made-up scores on both sides of the value from which a document counts as toxic.
    docs = spark.createDataFrame([(1, 0.29), (2, 0.3), (3, 0.45), (4, 0.9)], "doc_id long, s double")
    monkeypatch.setattr(corpus_pipeline.toxicity, "fit_toxicity", lambda *a: None)
    monkeypatch.setattr(corpus_pipeline.toxicity, "score_toxicity", lambda d, network: d.withColumn("toxicity", F.col("s")))
    assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, sf001).collect()] == [1]
