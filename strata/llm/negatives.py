"""Mining hard negatives: for every anchor and each of its nearest rows of its own label, near rows of other labels.

A negative's score must lie between two shares of the positive's, so each positive asks for the best rows
in a window of scores, and the windows overlap.  The windows' upper limits cut the scores into disjoint
slots.  Every block of rows keeps its best few rows a slot, blocks are merged slot by slot, and a window
reads its own slot and the lower ones from the top down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.tasks import ship_with_tasks
from strata.plans.workspace import WorkTables

ship_with_tasks(__name__)

POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these hundredths of the positive's.
LOW, HIGH = 30, 90
#: Rows of a block of anchors or candidates, and anchors scored at once.
BLOCK, TOGETHER = 8192, 64


def matrix(column: pa.ChunkedArray, exact: bool) -> np.ndarray:
    """Vectors of one length as the rows of a matrix; floating point where its sums are ``exact``, as it multiplies faster."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64 if exact else np.int64).reshape(len(column), -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def best_of_slots(scores: np.ndarray, ids: np.ndarray, limits: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """The ``k`` best places of every slot; slot i holds the scores up to ``limits[i]`` and over the next, lower limit."""
    slots = len(limits) - np.searchsorted(limits[::-1], scores, "left") - 1  # -1: over the highest limit
    for slot in range(len(limits)):
        places = np.flatnonzero(slots == slot)
        yield slot, places[best(scores[places], ids[places], k)]


def scored(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], exact: bool, same: bool, k: int) -> DataFrame:
    """``(anchor, slot, id, score)``: each block's ``k`` best rows for every slot of every anchor.

    Both sides have ``(n, id, label, v, width)``, ``n`` the row's number; anchors also have ``limits``, falling.
    Rows of an anchor's own label count if ``same``, else those of the others.
    """

    def dealt(side: DataFrame, own: str, into: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64(F.lit(own), "n"), F.lit(into)).cast("int")
        return side.select(*(F.col(c).alias(c) for c in side.columns), block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(_: tuple, asking: pa.Table, block: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(asking) and len(block):
            number, ids = (block.column(c).to_numpy() for c in ("n", "id"))
            label = block.column("label").combine_chunks()
            candidates, queries = matrix(block.column("v"), exact), matrix(asking.column("v"), exact)
            own, labels, limits = asking.column("n").to_numpy(), asking.column("label").to_pylist(), asking.column("limits").to_pylist()
            code = {value: i for i, value in enumerate(label.unique().to_pylist())}
            codes = np.array([code[value] for value in label.to_pylist()])
            for at in range(0, len(own), TOGETHER):
                for i, scores in enumerate((queries[at : at + TOGETHER] @ candidates.T).astype(np.int64), at):
                    counts = ((codes == code.get(labels[i], -1)) == same) & (number != own[i])
                    places = np.flatnonzero(counts & (scores <= limits[i][0])) if limits[i] else np.zeros(0, np.int64)
                    for slot, found in best_of_slots(scores[places], ids[places], np.array(limits[i], np.int64), k):
                        for column, values in zip(out, (np.full(len(found), own[i]), np.full(len(found), slot), ids[places[found]], scores[places[found]])):
                            column.append(values)
        return pa.table([pa.array(np.concatenate(c)) for c in out], ["anchor", "slot", "id", "score"])

    cell = "a", "c", "width"
    asking, asked = dealt(anchors, "a", blocks[0], "c", blocks[1]), dealt(rows, "c", blocks[1], "a", blocks[0])
    found = asking.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(search, "anchor long, slot long, id long, score long")
    return top(found, k, "anchor", "slot")


def top(rows: DataFrame, k: int, *group: str) -> DataFrame:
    """The ``k`` rows with the highest scores of every group, with their ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, vec_id: str, vector: str, label: str, is_anchor: str,
    positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, ranks from 1 for each positive.

    ``vector`` is an array of longs, a row's score its inner product with the anchor, which must fit 64 bits.
    An anchor's positives are its best ``positives`` other rows of the same label; each gets the best
    ``negatives`` rows of other labels that score from ``low`` to ``high`` hundredths of it.  Ties go to the
    smaller id.  Rows without a label, an id or a vector take no part, and rows meet only vectors of their
    own length.  An anchor is a row: others that repeat its id, or all of it, count as other rows.
    """
    tables = WorkTables(vectors.sparkSession, "negatives")
    rows = vectors.select(
        F.monotonically_increasing_id().alias("n"), F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"),
        F.col(vector).alias("v"), F.size(vector).alias("width"), F.col(is_anchor).alias("anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL AND width > 0")
    rows = tables.save(rows, "rows")
    largest = F.max(F.greatest(F.array_max("v").cast("double"), -F.array_min("v").cast("double")))
    count, asking, size, width = rows.agg(F.count("*"), F.expr("count_if(anchor)"), largest, F.max("width")).first()
    exact = (size or 0) ** 2 * (width or 0) < 2**53
    blocks = -(-asking // BLOCK) or 1, -(-count // BLOCK) or 1
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    every = F.array(F.lit(2**63 - 1)).alias("limits")
    near = scored(anchors.select("*", every), rows, blocks, exact, True, positives)
    most = F.expr(f"cast(floor(cast(score AS decimal(20, 0)) * {high} / 100) AS long)")  # decimals, as products may pass 64 bits
    near = near.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), most.alias("most"))
    near = tables.save(near, "positives")
    limits = near.groupBy("anchor").agg(F.sort_array(F.collect_set("most"), asc=False).alias("limits"))
    asking = anchors.join(limits.withColumnRenamed("anchor", "n"), "n")
    slots = scored(asking, rows, blocks, exact, False, negatives).drop("rank", "slot")
    # a positive's limit ends a slot: its window is that slot and all below, down to its least score
    least = f"ceil(cast(positive_score AS decimal(20, 0)) * {low} / 100)"
    windows = near.join(slots, "anchor").where(f"score <= most AND score >= {least}")
    names = anchors.select(F.col("n").alias("anchor"), F.col("id").alias("anchor_id"))
    return top(windows, negatives, "anchor", "place").join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
