"""Corpus operators against plain definitions, on small made-up texts."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from payscreen.llm import bpe, near_duplicates, packing, personal_data, quality_classifier, quality_rules, repeated_passages, token_counts, toxicity, vector_search

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, source string, spans string"


@pytest.fixture(scope="module")
def documents(spark):
    # Made up: words of a small language, copies, near copies, a shared passage, odd rows.
    r = random.Random(3)
    word = lambda: "".join(r.choice(["ka", "to", "ri", "né", "su"]) for _ in range(r.randint(1, 3)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, base = prose(60), prose(120)
    texts = [prose(r.randint(1, 150)) for _ in range(40)]
    texts += [base, base, base + " end", "new " + base, f"{prose(30)} {passage} {prose(30)}", f"{prose(90)} {passage}"]
    texts += [None, "", "one", "ONE", "x" * 5000, "\n \t", "a@b.example +49 (30) 123-4567, 10.0.0.999 or 4111 1111 1111 1111"]
    return spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], SCHEMA).cache()


def texts_of(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


def test_near_duplicates_equal_brute_force(documents):
    sets = {}
    for i, text in texts_of(documents).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_classes(documents, 3, 90).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}


def test_large_groups_are_compared_in_blocks(spark):
    # Made up: a chain in which only neighbours are similar, and near copies of one text.
    chain = [" ".join(f"w{k}" for k in range(4 * i, 4 * i + 100)) for i in range(40)]
    copies = [" ".join(f"v{k}" for k in range(100)) + f" end{i}" for i in range(40)]
    rows = [(i, text) for i, text in enumerate(chain + copies)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(docs, 3, 90, block=8).collect()}
    assert got == {i: 0 if i < 40 else 40 for i in range(80)}
    held = []

    def compare(rows):
        held.append(rows.select(F.explode("tasks").alias("task")).groupBy("task").count().agg(F.max("count")).head()[0])
        return spark.createDataFrame([(0, 1)], "a long, b long")

    near_duplicates._links(spark.range(400).select(F.lit(7).alias("group"), F.col("id").alias("doc_id")), compare, 40)
    assert len(held) == 2 and max(held) <= 120


def test_repeats_equal_brute_force(documents):
    data = {i: t.encode() for i, t in texts_of(documents).items()}
    places = {}
    for i, b in data.items():
        for k in range(len(b) - 199):
            places.setdefault(b[k : k + 200], []).append((i, k))
    gone = {i: bytearray(len(b)) for i, b in data.items()}
    for found in places.values():
        for i, k in found if len(found) > 1 else ():
            gone[i][k : k + 200] = b"\1" * 200
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeated_passages.remove_repeats(documents).collect()}
    assert got == {i: (sum(gone[i]), bytes(c for c, g in zip(b, gone[i]) if not g)) for i, b in data.items()}
    assert any(0 < n < len(data[i]) for i, (n, _) in got.items())


def test_frequent_anchors_are_counted_not_sorted(spark, documents, monkeypatch):
    # Made up: one passage in every text, with other words around it and sometimes the same.
    r = random.Random(5)
    prose = lambda n: " ".join(r.choice(["ka", "to", "ri", "né", "su"]) + str(r.randint(0, 99)) for _ in range(n))
    passage, end = prose(150), prose(20)
    rows = [(i, f"{prose(r.randint(0, 40))} {passage} {end if i % 3 else prose(30)}") for i in range(30)]
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in rows], "doc_id long, text string"))

    def cut(crowd):
        spans = repeated_passages.repeated_spans(docs, crowd=crowd)
        return {row.doc_id: row.text for row in repeated_passages.cut_texts(docs, spans).collect()}

    sorted_, counted = cut(1000), cut(1)
    assert counted == sorted_ and all(len(counted[100 + i]) < len(t) - 500 for i, t in rows)
    largest = []
    take = repeated_passages._crowded_spans
    monkeypatch.setattr(repeated_passages, "_crowded_spans", lambda texts, places, *a: largest.append(places.groupBy("anchor").count().agg(F.min("count")).head()[0]) or take(texts, places, *a))
    assert cut(10) == sorted_ and largest[0] > 10


def test_bpe_round_trip_equals_library(spark, documents):
    ranks = bpe.read_ranks(spark, RANKS)
    library = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, decoder, r = bpe.Encoder(ranks), bpe.Decoder(ranks), random.Random(1)
    odd = ["".join(r.choice("ab  \n\t'sé漢😀\x01,1") for _ in range(r.randint(0, 25))) for _ in range(2000)]
    for text in [*odd, *texts_of(documents).values()]:
        ids = np.frombuffer(encoder.encode(text), np.uint32)
        assert ids.tolist() == library.encode_ordinary(text)
        assert "".join([*(decoder.feed(ids[k : k + 1]) for k in range(len(ids))), decoder.feed(ids[:0], True)]) == text


def test_neighbours_stay_apart_as_plain_merging_says(spark):
    machine, r = bpe.Transducer(bpe.read_ranks(spark, RANKS)), random.Random(3)
    tokens = sorted(machine.ranks)
    short = [token for token in tokens if len(token) < 4]
    pairs = [(r.choice(some), r.choice(some)) for some in (tokens, short) for _ in range(5000)]
    assert all(machine.apart(a, b) == (machine.merged(a + b) == [a, b]) for a, b in pairs)


def test_packing_is_gapless_and_tight(spark, documents):
    rows = packing.pack_documents(documents, RANKS).toPandas().sort_values(["sequence_id", "offset"])
    for _, s in rows.groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= packing.LENGTH
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // packing.LENGTH) + 1
    empty = rows[rows.doc_id == 47]
    assert empty.length.tolist() == [1] and empty.ids_crc32.tolist() == [zlib.crc32(bytes(4))]


def test_search_equals_brute_force(spark):
    r = np.random.default_rng(2)
    x = np.round(r.normal(0, 0.2, (300, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).toPandas().sort_values(["query_id", "rank"])
    whole = np.floor(256 * x).astype(int)
    for q, found in got.groupby("query_id"):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert found.vec_id.tolist() == best and found.score.tolist() == scores[best].tolist()


def test_token_counts_equal_all_splits():
    vocabulary = [("▁a", -2.0), ("a", -3.0), ("ab", -4.0), ("b", -2.0), ("bb", -4.0), ("▁", -5.0)]
    scores, counter, r = dict(vocabulary), token_counts.PieceCounter(vocabulary), random.Random(4)

    def splits(word):
        if not word:
            yield 0.0, ()
        for k in range(1, len(word) + 1):
            if word[-k:] in scores:
                for score, lengths in splits(word[:-k]):
                    yield score + scores[word[-k:]], (k, *lengths)

    for _ in range(200):
        word = "▁" + "".join(r.choice("ab") for _ in range(r.randint(0, 7)))
        assert counter[word] == len(max(splits(word))[1])


def test_personal_data_spans_and_masking(documents):
    found = personal_data.find_personal_data(documents).where("doc_id = 52")
    row = found.select(personal_data.digest(F.col("spans")).alias("d"), personal_data.redact(F.col("text"), F.col("spans")).alias("t")).head()
    assert row.d == "email:0:11,card:45:64,phone:12:29"
    assert row.t == "<EMAIL> <PHONE>, 10.0.0.999 or <CARD>"


def test_all_known_credentials_are_masked(spark):
    # Made-up credentials for the test; none was ever valid.
    secrets = [
        'password = "P@ssw0rd!2024"', "PRODUCTION_DATABASE_ADMIN_PASSWORD=correcthorse", "db_password=hunter2hunter2",
        "AWS_SECRET_ACCESS_KEY=abcdEFGH1234/+xyz", "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.c2lnbmF0dXJl-x_1",
    ]
    docs = spark.createDataFrame([(i, f"see {s} there") for i, s in enumerate(secrets)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.fit_redactor(docs))
    got = [r.t for r in found.select(personal_data.redact(F.col("text"), F.col("spans")).alias("t")).collect()]
    assert got == ["see <SECRET> there"] * len(secrets)


def test_long_credentials_and_those_around_other_spans_are_masked_whole(spark):
    # Made-up credentials for the test; none was ever valid.
    secrets = [
        'password="' + "aB3$ " * 90 + '"', "A" * 200 + "_SECRET_KEY=hunter2hunter2", "token: " + "x" * 3000 + "9",
        "api_key=4111111111111111abcdefgh", 'password="my pass 10.0.0.1 word77"', "eyJhbGci" + ".eyJzdWIi-x" * 9,
    ]
    docs = spark.createDataFrame([(i, f"see {s} there") for i, s in enumerate(secrets)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.fit_redactor(docs))
    got = [r.t for r in found.select(personal_data.redact(F.col("text"), F.col("spans")).alias("t")).collect()]
    assert got == ["see <SECRET> there"] * len(secrets)


def test_rules_judge_lines(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [(1, prose), (2, prose.replace(" ", " | ")), (3, None), (4, prose + "\n" + prose)]
    got = {r.doc_id: r for r in quality_rules.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and not got[2].kept and not got[3].kept
    assert got[4].base_failed and got[4].n_dup_lines == 1 and got[4].n_repeat_words == 120


def test_empty_tables_and_labels(spark, documents):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(20)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(0).alias("toxic"), F.lit(1).alias("quality"))
    learn = F.lit(True)
    none = labels.where("false")
    assert quality_classifier.score_quality(documents, quality_classifier.fit_neighbours(docs, none, learn)).count() == 53
    assert toxicity.score_toxicity(documents, toxicity.fit_toxicity(docs, none, learn)).count() == 53
    assert near_duplicates.near_duplicate_classes(docs.where("false")).count() == 0
    assert repeated_passages.remove_repeats(docs.where("false")).count() == 0
    assert packing.pack_documents(docs.where("false"), RANKS).count() == 0
