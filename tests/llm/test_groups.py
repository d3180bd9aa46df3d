"""Sharding, search, near duplicates, repeated lines and URL rules against brute force."""

import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from strata.llm import neardups, search, shards, similar, urls, vectordups
from tests.oracle import assert_same


def groups(sets, ids, similar):
    """Smallest id of each set's component, linking all pairs that are similar enough."""
    parent = list(range(len(sets)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(range(len(sets)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= similar * (len(sets[a]) + len(sets[b]) - shared):
            parent[top(a)] = top(b)
    least = {}
    for i, x in enumerate(ids):
        least[top(i)] = min(x, least.get(top(i), x))
    return [least[top(i)] for i in range(len(sets))]


def word_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def copies():
    """Made-up documents: one text with one to thirty changed words each, short and empty ones, repeats."""
    r = random.Random(4)
    base = [f"w{r.randrange(500)}" for _ in range(200)]
    texts = [None, "", " \n", "one two", "One two", "a b c d e", "long " * 5000]
    for changes in list(range(30)) * 4:
        words = list(base)
        for _ in range(changes):
            words[r.randrange(200)] = f"x{r.randrange(9999)}"
        texts.append(" ".join(words))
    return list(enumerate(texts)) + [(7, texts[7]), (8, "another text under an id in use")]


def test_near_duplicates_match_all_pairs(spark, copies):
    docs = spark.createDataFrame([(i, t, "x") for i, t in copies], "doc_id long, text string, component_id string")
    got = neardups.near_duplicates(docs, "doc_id", "text").collect()
    sets = [word_set(t) for _, t in copies]
    want = groups(sets, [i for i, _ in copies], neardups.SIMILAR)
    assert sorted(map(tuple, got)) == sorted((i, len(s), c, i == c) for (i, _), s, c in zip(copies, sets, want))
    kept = neardups.without_near_duplicates(docs, "doc_id", "text")
    assert kept.columns == docs.columns and kept.where("doc_id = 7").count() == 1
    # an unlike text under an id in use is a document of its own
    assert [r.text for r in kept.where("doc_id = 8").collect()] == ["another text under an id in use"]
    assert neardups.near_duplicates(docs.where("false"), "doc_id", "text").collect() == []


@pytest.mark.parametrize("similar", [50, 80, 85, 100])
def test_bands_find_pairs_at_any_similarity(similar):
    assert (1 - (similar / 100) ** neardups.BAND_SLOTS) ** neardups.bands_for(similar) <= neardups.MISSED


def test_hot_groups_are_compared_in_chunks(spark, copies, monkeypatch):
    monkeypatch.setattr("strata.llm.similar.CHUNK_TEXTS", 16)
    test_near_duplicates_match_all_pairs(spark, copies)


def test_linked_vectors_match_all_pairs(spark):
    r = np.random.default_rng(6)
    centres = r.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + r.normal(size=8) * 0.1).tolist(), i % 2) for i in range(400)]
    rows += [(400, rows[0][1], 0), (401, None, 0), (402, [0.0] * 8, 0), (403, [float("nan")] * 8, 0), (404, rows[0][1], None), (405, [1.0], 0)]
    got = {x.vec_id: x for x in vectordups.linked_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>, label int"), "vec_id", "v", "label").collect()}
    good = [x for x in rows if x[0] <= 400]
    units = np.array([x[1] for x in good]) / np.linalg.norm([x[1] for x in good], axis=1)[:, None]
    labels = np.array([x[2] for x in good])
    near = (units @ units.T >= vectordups.COSINE) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    reach = np.arange(len(good))
    while True:
        smaller = np.minimum(reach, np.where(near, reach[None, :], len(good)).min(axis=1))
        if (smaller == reach).all():
            break
        reach = smaller
    assert near.sum() > 400
    assert all((got[i].n_links, got[i].component_id) == (near[i].sum(), reach[i]) for i in range(len(good)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(401, 406))


def test_top_k_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATES", 100)
    monkeypatch.setattr(search, "QUERIES", 10)
    r = np.random.default_rng(7)
    rows = [(i, r.integers(-3, 4, 6).tolist(), i % 20 == 0) for i in range(700)] + [(1000, [0] * 6, True), (1001, None, True)]
    found = search.top_k(spark.createDataFrame(rows, "id long, v array<long>, asks boolean"), "id", "v", "asks", 5)
    got = {}
    for x in found.orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.vec_id, x.score))
    for i, v, asks in rows[:-1]:
        if asks:
            scores = sorted((-int(np.dot(v, w)), j) for j, w, _ in rows[:-1] if j != i)[:5]
            assert got[i] == [(j, -s) for s, j in scores]
    assert 1001 not in got


@pytest.mark.parametrize("found_early", [False, True])
def test_lists_are_read_only_while_they_meet_many_rows(found_early):
    class Lists:
        entries = 0

        def __getitem__(self, key):
            got = lists[key]
            self.entries += got.size
            return got

    r = np.random.default_rng(8)
    rows = r.integers(-30, 31, (4000, 32)).astype(np.float64)
    query, ids = rows[0], np.arange(4000) // 2  # each id comes twice
    if found_early:
        rows[100:110] = 40 * np.sign(query)
    lists, read = np.argsort(rows, axis=0, kind="stable").T.copy(), Lists()
    found, scores = search.best_of_block(query, 0, ids, rows, read, 5)
    best = sorted((-s, i) for s, i in zip(rows @ query, ids) if i != 0)[:5]
    assert list(zip(-scores, found)) == best
    assert read.entries < (2 * search.FIRST_DEPTH if found_early else len(rows) / 4) * 32


def test_shards_are_even_and_repeatable(spark, odd_dir):
    got = shards.sharded_documents(spark, odd_dir).toPandas()
    by_shard = got.groupby("shard").slot
    assert len(got) == 1000 and by_shard.count().max() - by_shard.count().min() <= 1
    assert (by_shard.max() + 1 == by_shard.count()).all() and (by_shard.nunique() == by_shard.count()).all()
    again = shards.sharded_documents(spark, odd_dir).toPandas()
    assert got.sort_values(["shard", "slot"]).doc_id.tolist() == again.sort_values(["shard", "slot"]).doc_id.tolist()
    assert got.sort_values(["shard", "slot"]).doc_id.corr(got.index.to_series()) < 0.9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_verdicts_match_sql(spark, data_root, folder):
    assert_same(urls.judged_pages(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", urls.JUDGED_PAGES_SQL)


def test_url_parts_and_the_longest_rule(spark):
    cases = {
        None: ("", "", None, "allow"), "example.org/es/": ("", "", None, "allow"), "x://": ("", "", None, "allow"),
        "http://A.Example.ORG/es/1?q#f": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?x": ("example.org", "", None, "allow"), "http://com/de/": ("com", "/de/", "com/de/", "block"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in cases], "url string, verdict string")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, "url", rules).collect()} == cases


def test_small_integers_take_the_smallest_exact_numbers():
    for largest, kind in ((1000, np.float32), (4096, np.float64), (2**26, np.int64)):
        rows, queries = search.matrices(*(pa.chunked_array([pa.array([[largest, largest - 1], [-largest, 0]], pa.list_(pa.int64()))]) for _ in range(2)))
        assert rows.dtype == queries.dtype == kind
        assert [int(x) for x in rows @ queries[0]] == [largest**2 + (largest - 1) ** 2, -(largest**2)]


def test_scores_of_one_large_vector_are_exact(spark):
    rows = [(0, [2**53 + 1, 1], True), (1, [1, 1], False), (2, [1, 0], False)]
    found = search.top_k(spark.createDataFrame(rows, "id long, v array<long>, asks boolean"), "id", "v", "asks").collect()
    assert sorted((r.vec_id, r.score) for r in found) == [(1, 2**53 + 2), (2, 2**53 + 1)]


def test_chains_of_chance_agreements_make_no_groups(spark):
    # each class shares one band with the next; the last band has many classes, two of them out of the chain
    name = "abcdefghijklmnopqrstuvwxyz"
    rows = [(x.encode(), [i, i + 1]) for i, x in enumerate(name)] + [(f"{x}{x}".encode(), [99]) for x in name]
    found = similar.band_links(spark.createDataFrame(rows, "class binary, bands array<long>").coalesce(1)).where("a <> b").collect()
    ends = {bytes(x) for r in found if not r.pair for x in (r.a, r.b) if not bytes(x).startswith(b"band")}
    pairs = {tuple(sorted((bytes(r.a), bytes(r.b)))) for r in found if r.pair}
    assert {f"{x}{x}".encode() for x in name} <= ends
    chain = {(a.encode(), b.encode()) for a, b in zip(name, name[1:])}
    # bands at the ends of a task's stretch are linked as such
    assert pairs <= chain and len(pairs) >= len(chain) - 2 * spark.sparkContext.defaultParallelism
