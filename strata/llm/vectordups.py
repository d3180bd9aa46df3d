"""Linking near-duplicate embeddings with an inverted multi-index.

Each half of the vectors has a codebook of its own, learned on a bounded
sample; a vector's cell is the pair of its nearest codewords.  A vector looks
for its neighbours cell by cell, nearest first, until no further cell can hold
one: a vector of another cell lies beyond the planes halfway between the
codewords, which bounds its distance from below.  All links are found this way,
not just a share of them, and every candidate is verified by its cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.tasks import ship_with_tasks
from strata.operators.components import connected_components
from strata.plans.workspace import WorkTables
from strata.sources.tables import read_table

ship_with_tasks(__name__)

COSINE = 0.98
#: Codewords of each half, the vectors they are learned from, and the passes over those.
CODEWORDS, SAMPLE, PASSES = 8, 8192, 12
#: Vectors of a cell that one task compares with as many others.
CHUNK = 2048


def learn_codebook(half: np.ndarray) -> np.ndarray:
    """Codewords of one half of the sampled vectors by k-means."""
    words = half[np.linspace(0, len(half) - 1, min(CODEWORDS, len(half))).astype(int)].copy()
    for _ in range(PASSES):
        nearest = distances(half, words).argmin(axis=1)
        for i in np.unique(nearest):
            words[i] = half[nearest == i].mean(axis=0)
    return np.unique(words, axis=0)


def distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distance of each row from each codeword."""
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ words.T + (words**2).sum(axis=1)[None, :]


def least_distance(rows: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each row, and how near a vector of each other codeword's cell may come at least."""
    apart = distances(rows, words)
    own = apart.argmin(axis=1)
    between = np.sqrt(np.maximum(distances(words, words), 1e-30))
    beyond = (apart - apart[np.arange(len(rows)), own][:, None]) / (2 * between[own])
    beyond[np.arange(len(rows)), own] = 0
    return own, np.maximum(beyond, 0)


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> list[tuple[int, int]]:
    """Cells within ``reach``, nearest first, by walking both halves' codewords in order of their distance."""
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    found = []
    for a in one:
        if first[a] > reach:
            break
        for b in two:
            if math.hypot(first[a], second[b]) > reach:
                break
            found.append((math.hypot(first[a], second[b]), int(a), int(b)))
    return [(a, b) for _, a, b in sorted(found)]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The lists of a column, all of one length, as rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def linked_vectors(vectors: DataFrame, vec_id: str, vector: str, label: str, cosine: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors with the same label, of the same length and with a cosine of at least ``cosine`` in double
    precision are linked.  Rows whose label or vector is null, or whose vector is empty, zero or holds a
    null or non-finite component, are linked with nothing.  Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    tables = WorkTables(spark, "linked-vectors")
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.when(good & F.col(label).isNotNull(), F.col(vector)).alias("v"),
        F.col(label).alias("label"),
    ).withColumn("class", F.when(F.col("v").isNotNull(), F.sha2(F.to_json(F.struct("label", "v")), 256)))
    rows = tables.save(rows, "rows")
    classes = tables.save(
        rows.where("class IS NOT NULL").groupBy("class").agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("v").alias("v"), F.any_value("label").alias("label")
        ),
        "classes",
    )
    sample = classes.select(F.size("v").alias("width"), "v").orderBy(F.xxhash64("class")).limit(SAMPLE)
    by_width: dict[int, list] = {}
    for row in sample.collect():
        by_width.setdefault(row.width, []).append(row.v)
    books = {}
    for width, found in by_width.items():
        units = np.array(found) / np.linalg.norm(found, axis=1)[:, None]
        books[width] = learn_codebook(units[:, : width // 2]), learn_codebook(units[:, width // 2 :])
    shared = spark.sparkContext.broadcast(books)
    # unit vectors with this cosine are so far apart; the rest is for rounding
    reach = math.sqrt(max(2 - 2 * cosine, 0)) + 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.diff(batch.column("v").offsets.to_numpy())
            for width in np.unique(widths):
                some = batch.filter(pa.array(widths == width))
                units = matrix(some.column("v"))
                units = units / np.linalg.norm(units, axis=1)[:, None]
                words = shared.value.get(int(width))
                if words is None:  # a length that the sample missed has a single cell
                    cells, visits = ["0 0"] * len(units), [["0 0"]] * len(units)
                else:
                    (a, first), (b, second) = (
                        least_distance(half, book) for half, book in zip((units[:, : width // 2], units[:, width // 2 :]), words)
                    )
                    cells = [f"{i} {j}" for i, j in zip(a, b)]
                    visits = [[f"{i} {j}" for i, j in nearest_cells(x, y, reach)] for x, y in zip(first, second)]
                yield pa.RecordBatch.from_pydict(
                    {"class": some.column("class"), "cell": pa.array(cells, pa.string()), "visits": pa.array(visits, pa.list_(pa.string()))}
                )

    placed = tables.save(
        classes.select("class", "v").mapInArrow(place, "class string, cell string, visits array<string>").join(classes, "class")
        .withColumn("width", F.size("v")), "placed",
    )
    cell = ["label", "width", "cell"]
    sizes = tables.save(placed.groupBy(*cell).agg(F.ceil(F.count("*") / CHUNK).alias("chunks")), "sizes")
    chunk = F.pmod(F.xxhash64("class"), F.col("chunks"))
    visitors = placed.select("label", "width", F.explode("visits").alias("cell"), "class", "v", "copies")
    asked = tables.save(visitors.groupBy(*cell).agg(F.ceil(F.count("*") / CHUNK).alias("askers")), "askers")
    held = placed.join(sizes, cell).join(asked, cell).select(
        *cell, chunk.alias("i"), F.explode(F.sequence(F.lit(0), F.col("askers") - 1)).alias("j"), "class", "v", "copies"
    )
    asking = visitors.join(sizes, cell).join(asked, cell).select(
        *cell, F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("i"), F.pmod(F.xxhash64("class"), F.col("askers")).alias("j"), "class", "v"
    )

    def verify(_: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table({"a": pa.array([], pa.string()), "b": pa.array([], pa.string()), "links": pa.array([], pa.int64())})
        left, right = matrix(asked.column("v")), matrix(held.column("v"))
        near = left @ right.T >= cosine * np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(right, axis=1)[None, :]
        names, others = np.array(asked.column("class").to_pylist()), np.array(held.column("class").to_pylist())
        near &= names[:, None] != others[None, :]
        links = near @ held.column("copies").to_numpy()
        # one link of each row and each column would not do: this keeps every component of the comparison whole
        a, b = spanning(near)
        return pa.table(
            {
                "a": pa.array([*names, *names[a]], pa.string()),
                "b": pa.array([None] * len(names) + others[b].tolist(), pa.string()),
                "links": pa.array(np.concatenate([links, np.zeros(len(a), np.int64)]).astype(np.int64)),
            }
        )

    keys = [*cell, "i", "j"]
    held = held.select(*(F.col(c).alias(c) for c in held.columns))  # columns of its own beside the other side's
    found = tables.save(
        asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(verify, "a string, b string, links long").where("links > 0 OR b IS NOT NULL"),
        "found",
    )
    groups = connected_components(found.where("b IS NOT NULL"), "a", "b").select(F.col("node").alias("class"), "component")
    counted = found.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    named = tables.save(
        classes.select("class", "first_id", "copies").join(counted, "class", "left").join(groups, "class", "left")
        .select("class", "first_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component")),
        "named",
    )
    least = tables.save(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "least")
    named = tables.save(named.join(least, "component").select("class", "n_links", "component_id"), "components")
    return rows.join(named, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def spanning(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of links that connect what ``near`` connects, at most one for each row and column."""
    rows, columns = [], []
    row_left, column_left = near.any(axis=1), near.any(axis=0)
    while row_left.any():
        edge = [int(np.argmax(row_left))]
        row_left[edge] = False
        while edge:
            row = edge.pop()
            for column in np.flatnonzero(near[row] & column_left):
                rows.append(row), columns.append(column)
                column_left[column] = False
                more = np.flatnonzero(near[:, column] & row_left)
                row_left[more] = False
                rows.extend(more), columns.extend([column] * len(more))
                edge.extend(more.tolist())
    return np.array(rows, int), np.array(columns, int)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
