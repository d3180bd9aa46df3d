"""Suffix arrays and repeated passages against all strings."""

import random

import numpy as np
import pytest

from strata.llm import passages
from strata.llm.suffixes import reach, sorted_by_prefix, suffix_array


@pytest.mark.parametrize("seed", range(40))
def test_suffix_array_orders_all_suffixes(seed):
    r = np.random.default_rng(seed)
    text = r.integers(1, 2 + seed % 4, r.integers(1, 200)).astype(np.uint8)
    text = np.repeat(text, r.integers(1, 40, len(text))) if seed % 5 == 0 else text
    data, order = text.tobytes(), suffix_array(text, 16)
    assert sorted(order) == list(range(len(text)))
    starts = [data[i : i + 16].ljust(16, b"\0") for i in order]
    assert starts == sorted(starts)
    assert reach(text, order, 12).tolist() == [a[:12] == b[:12] for a, b in zip(starts, starts[1:])]


def test_repeats_are_not_sorted_again(monkeypatch):
    r = np.random.default_rng(1)
    text = np.tile(r.integers(1, 100, 1000).astype(np.uint8), 30)
    sizes = []
    for name, size in (("argsort", len), ("lexsort", lambda keys: len(keys[0]))):
        monkeypatch.setattr(np, name, lambda x, *a, sort=getattr(np, name), size=size, **k: (sizes.append(size(x)), sort(x, *a, **k))[1])
    places = sorted_by_prefix(np.concatenate([text, np.zeros(64, np.uint8)]), np.arange(len(text)), 48)
    assert sum(sizes) < 2 * len(text)
    starts = [text[i : i + 48].tobytes().ljust(48, b"\0") for i in places]
    assert starts == sorted(starts)


def expected(rows):
    """Rows of ``(id, text)``; strings of smaller ids go."""
    owner = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - 49 if i is not None else 0):
            owner[text[at : at + 50]] = min(i, owner.get(text[at : at + 50], i))
    found = []
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 49 if i is not None else 0):
            if owner[text[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        edges = [at for at in range(len(text) + 1) if (gone[at - 1 : at] or b"\0") != (gone[at : at + 1] or b"\0")] if text else []
        found.append((i, len(text), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(found, key=repr)


def found_in(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, passages string")
    got = passages.without_repeats(docs, "doc_id", "text").collect()
    return sorted(((r.id, r.n_bytes, [tuple(p) for p in r.removed], bytes(r.kept)) for r in got), key=repr)


@pytest.mark.parametrize("common", [passages.COMMON, 3])
def test_passages_match_all_strings(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)  # 3: nearly all shared anchors are dealt by whole strings
    monkeypatch.setattr(passages, "BUCKET_BYTES", 4000)
    r = random.Random(5)
    words = [f"wörd{i}" for i in range(400)]
    pool = [" ".join(r.choices(words, k=r.randrange(5, 40))) for _ in range(12)]
    rows = [(i, " ".join(r.choice(pool) if r.random() < 0.5 else " ".join(r.choices(words, k=20)) for _ in range(6))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "short"), (73, "x" * 49), (74, "x" * 50), (75, "x" * 51), (76, "-" * 9000), (77, "a" + "-" * 300 + "b"), (78, "ab" * 400)]
    rows += [(79, "ba" * 60), (80, rows[0][1]), (80, rows[1][1]), (80, rows[1][1]), (None, rows[0][1]), (-1, rows[5][1][10:200]), (81, "\0" * 60), (82, "\0" * 70)]
    r.shuffle(rows)
    assert found_in(spark, rows) == expected(rows)


def test_empty_table_has_no_passages(spark):
    assert found_in(spark, []) == []
