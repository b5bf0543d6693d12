"""Connected components against a plain union-find, on shapes that are hard for propagation."""

import random

from outlay.operators.components import connected_components


def union_find(pairs):
    parent = {}

    def top(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {x: top(x) for x in parent}


def found(spark, pairs, kind="bigint"):
    rows = connected_components(spark.createDataFrame(pairs, f"src {kind}, dst {kind}")).collect()
    assert len({r["node"] for r in rows}) == len(rows)
    return {r["node"]: r["component"] for r in rows}


def test_shuffled_chain_of_a_thousand(spark):
    names = list(range(1000))
    random.Random(3).shuffle(names)
    pairs = list(zip(names, names[1:]))
    assert found(spark, pairs) == {n: 0 for n in names}


def test_star_chain_cycle_and_repeats(spark):
    pairs = [(5000, i) for i in range(5001, 5400)] + [(1, 2), (2, 3), (3, 1), (3, 1), (7, 8), (9, 9)]
    assert found(spark, pairs) == union_find([p for p in pairs if p[0] != p[1]])


def test_random_graph_of_names(spark):
    rng = random.Random(5)
    pairs = [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(150)]
    assert found(spark, pairs, "string") == union_find([p for p in pairs if p[0] != p[1]])


def test_no_links_and_null_ends(spark):
    assert found(spark, []) == {}
    assert found(spark, [(1, None), (4, 4)]) == {}
