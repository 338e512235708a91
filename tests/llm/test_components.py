"""Connected components against a direct walk, and the number of rounds on long paths."""

import random

from payscreen.llm import components


def test_components_equal_a_direct_walk(spark):
    r = random.Random(5)
    edges = [(r.randrange(300), r.randrange(300)) for _ in range(170)] + [(400, 400), (7, 7), (500, 501), (500, 501), (501, 500)]
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted(label.items())
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_long_path_takes_few_rounds(spark, monkeypatch):
    path = list(range(10_000))
    random.Random(1).shuffle(path)
    rounds, step = [], components._to_smallest
    monkeypatch.setattr(components, "_to_smallest", lambda edges: rounds.append(1) or step(edges))
    got = components.connected_components(spark.createDataFrame(list(zip(path, path[1:])), "a long, b long"))
    assert got.where("component = 0").count() == 10_000
    assert len(rounds) < 30
