"""Exact top-k search by inner product with Fagin's threshold algorithm.

A block of candidates keeps one list per dimension, sorted by that component.
A query reads all its lists from the favourable end, scores every candidate it
meets in full, and stops once nothing further down the lists can beat its kth
result.  When it has met nearly all candidates before that, it scores the rest.
Blocks of queries meet blocks of candidates, both of bounded size, and a query's
best rows of every block are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.tasks import ship_with_tasks
from strata.plans.workspace import WorkTables
from strata.sources.tables import read_table

ship_with_tasks(__name__)

TOP, GRID, QUERIES_EVERY = 20, 64, 20
#: Rows of a block of candidates and of a block of queries.
CANDIDATES, QUERIES = 8192, 1024
#: Entries read from each list before the first check of the bound; each further round reads twice as many.
FIRST_DEPTH = 32


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Lists of integers of one length, as the rows of matrices that multiply exactly with one another."""
    whole = [c.combine_chunks().flatten().to_numpy().reshape(len(c), -1) for c in columns]
    # sums of products below 2^24 or 2^53 are exact in floating point, which multiplies faster; both sides count
    largest = [float(np.abs(w).max(initial=0)) for w in whole]
    most = np.prod(largest) * max(whole[0].shape[1], 1)
    exact = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return [w.astype(exact, copy=False) for w in whole]


def best_of_block(query: np.ndarray, own: int, ids: np.ndarray, rows: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's ``k`` best rows for ``query``, not counting rows with the id ``own``.

    ``lists[d]`` has the row numbers by ascending component d.
    """
    n = len(ids)
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    met, scores, unseen = np.zeros(0, np.int64), np.zeros(0, rows.dtype), np.ones(n, bool)
    at, depth = 0, FIRST_DEPTH
    while True:
        # to score a row takes as many steps as there are lists, and so does reading one place further in all of them
        end = min(at + depth, n) if np.count_nonzero(unseen) > depth else n
        fresh = np.zeros(n, bool)
        if end == n:
            fresh[:] = True  # a query of zeros has no lists
        else:
            fresh[lists[up, n - end : n - at]] = True
            fresh[lists[down, at:end]] = True
        new = np.flatnonzero(fresh & unseen)
        unseen[new] = False
        new = new[ids[new] != own]
        met, scores = np.concatenate([met, new]), np.concatenate([scores, rows.take(new, axis=0) @ query])
        if len(met) > k:  # every row that ties with the kth stays, so that ids can decide
            kth = np.partition(scores, len(scores) - k)[-k]
            keep = scores >= kth
            met, scores = met[keep], scores[keep]
        if end == n:
            break
        bound = rows[lists[up, n - end], up] @ query[up] + rows[lists[down, end - 1], down] @ query[down]
        if len(met) >= k and bound < scores.min():
            break
        at, depth = end, depth * 2
    order = np.lexsort((ids[met], -scores))[:k]
    return ids[met][order], scores[order]


def top_k(vectors: DataFrame, vec_id: str, vector: str, is_query: str, k: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best rows of each query by integer inner product.

    ``vector`` is an array of longs; rows compare with vectors of their own length.  ``is_query`` is a
    boolean column.  Ties go to the smaller id.  A query meets no row with its own id, and an id that
    is queried with several vectors gets the best rows over all of them.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), F.size(vector).alias("width"), F.col(is_query).alias("asks")
    ).where("id IS NOT NULL AND v IS NOT NULL AND width > 0")
    # rows get numbers that are written down, so that repeated rows spread over the blocks and stay in theirs
    rows = WorkTables(vectors.sparkSession, "search").save(rows.withColumn("n", F.monotonically_increasing_id()), "rows")
    count, asked = rows.agg(F.count("*"), F.expr("count_if(asks)")).first()
    across, along = -(-count // CANDIDATES) or 1, -(-asked // QUERIES) or 1

    def dealt(side: DataFrame, own: str, into: int, other: str, others: int, seed: int) -> DataFrame:
        block = F.pmod(F.xxhash64(F.lit(seed), "n"), F.lit(into)).cast("int")
        return side.select("id", "v", "width", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    candidates = dealt(rows, "c", across, "q", along, 1)
    queries = dealt(rows.where("asks"), "q", along, "c", across, 2)

    def search(_: tuple, asked: pa.Table, block: pa.Table) -> pa.Table:
        out = [], [], []
        if len(asked) and len(block):
            ids, (matrix, queries) = block.column("id").to_numpy(), matrices(block.column("v"), asked.column("v"))
            lists = np.argsort(matrix, axis=0, kind="stable").T.copy()
            for own, query in zip(asked.column("id").to_numpy(), queries):
                found, scores = best_of_block(query, own, ids, matrix, lists, k)
                out[0].append(np.full(len(found), own)), out[1].append(found), out[2].append(scores.astype(np.int64))
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in out]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    cell = ("c", "q", "width")
    found = queries.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every 20th embedding, on a grid of 64ths."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = read_table(spark, data_dir, "embeddings").where(finite).select(
        "vec_id",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * GRID)).alias("vector"),
        (F.col("vec_id") % QUERIES_EVERY == 0).alias("is_query"),
    )
    return top_k(rows, "vec_id", "vector", "is_query")
