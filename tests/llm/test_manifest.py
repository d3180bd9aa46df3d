"""Manifest proofs against a tree built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm.manifest import leaf_digest, proven


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(leaves):
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i : i + 3])) for i in range(0, len(found[-1]), 3)])
    return found


def path(tree, place):
    steps = []
    for level in tree[:-1]:
        first = place // 3 * 3
        steps.append((level[first:place], level[place + 1 : first + 3]))
        place //= 3
    return steps


def expected(rows):
    """Rows of ``(source, id, leaf, claim)`` to the manifest's rows."""
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row[1:])
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([r[1] for r in sorted(groups[s])]) for s in order}
    top = levels([trees[s][-1][0] for s in order]) if order else []
    found = []
    for k, source in enumerate(order):
        for i, (row_id, leaf, claim) in enumerate(sorted(groups[source])):
            steps = path(trees[source], i) + path(top, k)
            folded = claim
            for left, right in steps:
                folded = digest("".join(left) + folded + "".join(right))
            proof = digest("".join("".join(left + right) for left, right in steps))
            found.append((row_id, leaf, trees[source][-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    return sorted(found)


@pytest.mark.parametrize("sizes", [{}, {None: 1}, {"a": 1, None: 2, "": 3, "é": 4, "z": 9}, {"large": 2300, "edge": 729, "over": 730, "b": 1}])
def test_proofs_match_a_tree_built_by_hand(spark, sizes):
    rows = [(s, i, digest(f"{s}{i}"), digest(f"{s}{i}" if i % 3 else "changed")) for s, n in sizes.items() for i in range(n)]
    rows += rows[-2:]  # repeated rows
    given = spark.createDataFrame([(*r, "x") for r in rows], "source string, doc_id long, leaf string, claim string, place string")
    assert sorted(map(tuple, proven(given, "source", "doc_id", "leaf", "claim").collect())) == expected(rows)


def test_leaf_tells_nulls_and_field_borders_apart(spark):
    rows = spark.createDataFrame([(1, "ab", "c"), (1, "a", "bc"), (1, None, "é"), (1, "", "-")], "n long, a string, b string")
    got = [r[0] for r in rows.select(leaf_digest(F.col("n"), F.col("a"), F.col("b"))).collect()]
    assert got == [digest(t) for t in ("1:12:ab1:c", "1:11:a2:bc", "1:1-2:é", "1:10:1:-")]
