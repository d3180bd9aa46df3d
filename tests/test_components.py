"""Connected components against a plain union-find, chains in the worst order included."""

import random

import pytest

from strata.operators.components import connected_components


def union_find(links):
    parent = {}

    def top(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {x: top(x) for x in parent}


def long_chain():
    return [(i, i + 1) for i in range(1000)]


def shuffled_chain():
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    return list(zip(ids, ids[1:]))


def stars_loops_and_repeats():
    r = random.Random(2)
    return [(r.randrange(400), r.randrange(400)) for _ in range(200)] * 2 + [(5000, 5000)] + [(7000, 7000 + i) for i in range(300)]


@pytest.mark.parametrize("links", [long_chain, shuffled_chain, stars_loops_and_repeats])
def test_components_match_union_find(spark, links):
    links = links()
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == union_find(links)


def test_no_links_and_null_ends(spark):
    links = spark.createDataFrame([(None, 1), (2, None)], "a long, b long")
    assert connected_components(links, "a", "b").collect() == []
