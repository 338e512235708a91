"""Spelling variants against all pairs of words, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from payscreen.llm import spelling_variants


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts, seldom):
    counts = Counter(
        w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) if len(w) >= 5
    )
    counts = {w: n for w, n in counts.items() if n >= seldom}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def variants(spark, texts, seldom=3):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    return {tuple(r) for r in spelling_variants.spelling_variants(docs, seldom=seldom).collect()}


def misspell(r, word):
    i = r.randrange(len(word))
    letter = r.choice("abné")
    return r.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i + 1 :], word[:i] + letter + word[i:], word])


def test_variants_equal_all_pairs(spark):
    # Made up: words of few letters, so that most have near words, misspelt up to three times.
    r = random.Random(5)
    words = ["".join(r.choice(["ab", "na", "é", "ba", "aa", "ÿt"]) for _ in range(r.randint(2, 7))) for _ in range(120)]
    texts = [None, "", "Aaaaa aaaaa AAAAA aaaaaa aaaaaa aaaaaa", "ÉTAIT ÉTAIT ÉTAIT Était", "1 2 3", "abcd " * 5, "xy" * 400 + " "]
    for _ in range(250):
        line = []
        for word in r.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=40):
            for _ in range(r.choice([0, 0, 0, 1, 2, 3])):
                word = misspell(r, word) or word
            line.append(r.choice([word, word.upper(), word.capitalize()]))
        texts.append(r.choice([" ", "-", "\n", "'"]).join(line))
    want = brute_force(texts, 2)
    assert len(want) > 300 and sum(row[1] is not None for row in want) > 100
    assert variants(spark, texts, 2) == want


def test_forms_lead_to_the_root(spark):
    # Made up: each word is one letter from the next and half as frequent.
    chain = ["stone", "stoned", "stoneda", "stonedab", "stonedabc", "stonedabcd"]
    texts = [" ".join([word] * 3 * 2**k) for k, word in enumerate(chain)]
    got = {row[0]: row[2] for row in variants(spark, texts)}
    assert got == dict.fromkeys(chain, chain[-1])


def test_keys_of_words_are_never_broadcast(spark, tmp_path):
    spark.createDataFrame([("stone", 9), ("stones", 3)], "word string, n long").write.parquet(str(tmp_path / "words"))
    near = spelling_variants.near_words(spark.read.parquet(str(tmp_path / "words")))
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [tuple(row) for row in near.collect()] == [("stone", 9, "stones", 3)]


def test_no_words(spark):
    assert variants(spark, []) == set()
    assert variants(spark, [None, "", "ab cd", "lonely words"]) == set()


def test_pivots_are_the_cheapest_pair_without_a_common_letter():
    cost = np.random.default_rng(1).integers(0, 9, (50, 7)).astype(float)
    cost[cost > 6] = np.inf
    cost[:, [0, 3]] = 1
    for row, (i, j) in zip(cost, spelling_variants.choose_pivots(cost)):
        assert j >= i + 2 and row[i] + row[j] == min(row[a] + row[b] for a in range(7) for b in range(a + 2, 7))
