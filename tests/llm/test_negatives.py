"""Hard negatives against all scores."""

import random

from strata.llm import negatives


def expected(rows, positives, count, low, high):
    found = []
    usable = [r for r in rows if r[0] is not None and r[1] and r[2] is not None]
    for i, (own, v, label, anchor) in enumerate(usable):
        if not anchor:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), other, l == label) for j, (other, w, l, _) in enumerate(usable) if j != i and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fit = [s for s in scored if not s[2] and -low * p <= -100 * s[0] <= -high * p][:count]
            found += [(own, positive, rank, s[1], -p, -s[0]) for rank, s in enumerate(fit, 1)]
    return sorted(found)


def rows_of(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<long>, label string, is_anchor boolean, slot string")


def test_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 50)  # several blocks on either side
    r = random.Random(7)
    rows = [(i, [r.randrange(-3, 9) for _ in range(4)], r.choice("aaabc"), i % 3 == 0) for i in range(300)]
    rows += rows[:20]  # repeated rows, and ties throughout
    rows += [(900, None, "a", True), (901, [1, 2, 3, 4], None, True), (None, [1, 2, 3, 4], "a", False), (902, [], "a", True)]
    rows += [(903, [0, 0, 0, 0], "a", True), (904, [5, 5], "a", True), (905, [4, 5], "b", False), (906, [9, 5], "a", False), (907, [1, 1, 1, 1], "only", True)]
    got = negatives.hard_negatives(rows_of(spark, rows), "vec_id", "vector", "label", "is_anchor", 3, 4).collect()
    assert sorted(map(tuple, got)) == expected(rows, 3, 4, negatives.LOW, negatives.HIGH)


def test_large_components_multiply_exactly(spark):
    rows = [(1, [2**30 + 1, 3], "a", True), (2, [2**30 + 3, 1], "a", False), (3, [2**29 + 1, 1], "b", False), (4, [2**29 + 1, 2], "b", False)]
    got = negatives.hard_negatives(rows_of(spark, rows), "vec_id", "vector", "label", "is_anchor").collect()
    assert sorted(map(tuple, got)) == expected(rows, 5, 10, 30, 90)


def test_empty_table_has_no_negatives(spark):
    assert negatives.hard_negatives(rows_of(spark, []), "vec_id", "vector", "label", "is_anchor").collect() == []
