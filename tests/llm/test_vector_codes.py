"""Vector codes against direct assignment, on small made-up vectors."""

import math

import numpy as np
import pytest

from payscreen.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, parts, entries, rounds):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v], lab) for i, v, lab, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    x = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def assign(k):
        return ((x[:, k, None] - books[k]) ** 2).sum(axis=2).argmin(axis=1)

    for _ in range(rounds):
        for k in range(parts):
            code = assign(k)
            books[k] = [x[code == e, k].sum(axis=0) // max(1, (code == e).sum()) if (code == e).any() else books[k][e] for e in range(len(books[k]))]
    codes = np.stack([assign(k) for k in range(parts)], axis=1)
    error = sum(((x[:, k] - books[k][codes[:, k]]) ** 2).sum(axis=1) for k in range(parts))
    label = {}
    for (_, _, lab), e in zip(kept, error):
        label[lab] = label.get(lab, 0) + int(e)
    return sorted((i, bytes(c.astype(np.uint8)).hex(), int(e), label[lab]) for (i, _, lab), c, e in zip(kept, codes, error)), books


@pytest.mark.parametrize("n, spread", [(700, 0.2), (700, 0.004), (9, 0.2), (1, 0.2)])
def test_codes_equal_direct_assignment(spark, n, spread):
    # Made up: clustered vectors, some with equal parts, and rows that take no part.
    r = np.random.default_rng(n)
    middle = r.normal(0, spread, (12, 8))
    vectors = (middle[r.integers(0, 12, n)] + r.normal(0, spread / 9, (n, 8))).round(3).tolist()
    rows = [(int(i), v, None if i % 7 == 0 else int(i % 5), "clash") for i, v in zip(r.permutation(n), vectors)]
    rows += [(-5, None, 1, ""), (-4, [0.1] * 7 + [None], 1, ""), (-3, [math.nan] * 8, 1, ""), (-2, [math.inf] * 8, None, ""), (-1, [], 2, "")]
    want, books = brute_force(rows, 4, 16, 2)
    codes, codebooks = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=16)
    assert codebooks.tolist() == books.tolist()
    got = vector_codes.with_label_errors(codes).collect()
    assert sorted((row.vec_id, bytes(row.code).hex(), row.error, row.label_error) for row in got) == want


def test_whole_nodes_and_leaves_give_the_nearest_entry():
    r = np.random.default_rng(4)
    points = np.concatenate([r.integers(-9, 9, (500, 3)), r.integers(900, 905, (300, 3))])
    entries = np.concatenate([r.integers(-9, 9, (20, 3)), [[902, 902, 902]], r.integers(-9, 9, (3, 3))])
    found = vector_codes.Assignment(vector_codes.BoxTree(points, 16), entries)
    assert found.codes().tolist() == ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1).tolist()
    assert sum(len(nodes) for _, nodes, _ in found.whole) > 0 and len(found.places) < 520


def test_repeated_and_missing_rows(spark):
    rows = [(1, [0.5] * 4, 1, ""), (1, [0.5] * 4, 1, ""), (2, [0.25] * 8, 1, "")]
    codes, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=4)
    assert [(row.vec_id, row.error) for row in codes.collect()] == [(1, 0), (1, 0)]
    codes, codebooks = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert vector_codes.with_label_errors(codes).collect() == [] and not codebooks.size
