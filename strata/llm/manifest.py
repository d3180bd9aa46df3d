"""Merkle manifest of a data set: one digest for all of it, and for every row the proof that it belongs.

Rows are leaves of one tree per group (a source, say), three children a node; the groups' roots are the
leaves of a tree above them.  Nodes are kept as content-addressed records, digest to children, each record
covering several levels.  Requests descend from the root: the digits of a leaf's rank select a child on
every level and the children not selected are collected.  Leaves with a common prefix descend together
until their last record.  The path found from the top down, reversed, is the proof.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.tasks import ship_with_tasks
from strata.operators.joins import broadcast_if_small
from strata.plans.workspace import WorkTables

ship_with_tasks(__name__)

#: Children of a node, levels in a record, and leaves below a record.
FAN, LEVELS = 3, 6
SPAN = FAN**LEVELS
#: Stands for the selected child among its siblings in a step of a path.
SELECTED = "*"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: every field as its length in bytes, a colon and its text, nulls as ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels_above(children: list[str], depth: int) -> list[list[str]]:
    """The nodes of a record level by level: its children first, its own digest last."""
    levels = [children]
    for _ in range(depth):
        below = levels[-1]
        levels.append([digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def steps_down(levels: list[list[str]], leaf: int) -> list[str]:
    """From a record's own digest down to child ``leaf``: on each level the siblings, with a mark in its place."""
    steps = []
    for level in levels[:-1]:
        first = leaf // FAN * FAN
        steps.append("".join(level[first:leaf]) + SELECTED + "".join(level[leaf + 1 : first + FAN]))
        leaf //= FAN
    return steps[::-1]


def ranked(tables: WorkTables, rows: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``place``, their rank from 0 within ``tree`` by ``order``, and ``n``, the tree's number of rows.

    Rows are sorted by range over all workers, so that a large tree spreads over many tasks; each stretch
    numbers its own rows, and the stretches before it are added.
    """
    dealt = rows.withColumn("place", F.monotonically_increasing_id())  # lets ranges end between equal rows
    in_order = dealt.repartitionByRange(tree, *order, "place").sortWithinPartitions(tree, *order, "place")
    stored = tables.save(in_order.withColumn("place", F.monotonically_increasing_id()), name)
    stretch = F.shiftright("place", 33)
    parts = stored.groupBy(F.col(tree).alias("part_tree"), stretch.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    parts = parts.selectExpr(
        "*", "sum(rows) OVER (PARTITION BY part_tree ORDER BY part) - rows AS before", "sum(rows) OVER (PARTITION BY part_tree) AS n"
    )
    parts = broadcast_if_small(tables.save(parts, f"{name}-parts"))
    return stored.join(parts, stored[tree].eqNullSafe(parts["part_tree"]) & (stretch == parts["part"])).select(
        *(stored[c] for c in rows.columns), (F.col("place") - F.col("first") + F.col("before")).alias("place"), "n"
    )


def built(tables: WorkTables, nodes: DataFrame, name: str) -> tuple[DataFrame, list[DataFrame]]:
    """The roots ``(tree, digest)`` over ``nodes (tree, place, digest, n)``, and the records of every tier from below.

    All trees have equally many tiers; a tree that is done already gets records of no levels.
    """
    kind = nodes.schema["tree"].dataType.simpleString()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, depths = [], []
            for children, n in zip(batch.column("children").to_pylist(), batch.column("n").to_pylist()):
                depth = LEVELS if n > SPAN else next(d for d in range(LEVELS + 1) if FAN**d >= len(children))
                depths.append(depth)
                digests.append(levels_above(children, depth)[-1][0])
            above = [-(-n // SPAN) for n in batch.column("n").to_pylist()]
            columns = {c: batch.column(c) for c in ("tree", "place", "children")}
            yield pa.RecordBatch.from_pydict(columns | {"n": pa.array(above, pa.int64()), "digest": pa.array(digests, pa.string()), "depth": pa.array(depths, pa.int32())})

    records = []
    while True:
        runs = nodes.groupBy("tree", F.expr(f"place div {SPAN}").alias("place")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest"))).getField("digest").alias("children"), F.max("n").alias("n")
        )
        tier = tables.save(
            runs.mapInArrow(summed, f"tree {kind}, place long, children array<string>, n long, digest string, depth int"), f"{name}-{len(records)}"
        )
        records.append(tier.select("digest", "depth", "children").dropDuplicates(["digest"]))
        nodes = tier.select("tree", "place", "digest", "n")
        if not tier.where("n > 1").limit(1).count():
            return nodes.select("tree", "digest"), records


def descended(requests: DataFrame, records: DataFrame) -> DataFrame:
    """One tier down: ``requests (tree, top, place, digest, path)`` for every child of the records that they name."""
    kind = requests.schema["tree"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [], [], [], [], []
            for row in batch.to_pylist():
                levels = levels_above(row["children"], row["depth"])
                for i, child in enumerate(row["children"]):
                    found = row["tree"], row["top"], row["place"] * SPAN + i, child, row["path"] + steps_down(levels, i)
                    for column, value in zip(out, found):
                        column.append(value)
            kinds = batch.schema.field("tree").type, pa.string(), pa.int64(), pa.string(), pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], ["tree", "top", "place", "digest", "path"])

    met = requests.join(records, "digest").select("tree", "top", "place", "path", "depth", "children")
    return met.mapInArrow(run, f"tree {kind}, top string, place long, digest string, path array<string>")


def answered(requests: DataFrame, kind: str, root: str) -> DataFrame:
    """The result rows of the leaves that ``requests`` (a last record each, with the path to it) lists in ``asked``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [], [], [], [], []
            for row in batch.to_pylist():
                levels, above = levels_above(row["children"], row["depth"]), row["path"][::-1]
                for leaf in row["asked"]:
                    path = steps_down(levels, leaf["slot"])[::-1] + above
                    folded = leaf["claim"]
                    for step in path:
                        folded = digest(step.replace(SELECTED, folded)) if folded else None
                    proof = digest("".join(path).replace(SELECTED, ""))
                    for column, value in zip(out, (leaf["id"], row["children"][leaf["slot"]], row["top"], proof, folded)):
                        column.append(value)
            kinds = batch.schema.field("asked").type.value_type.field("id").type, *[pa.string()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], ["id", "leaf", "subroot", "proof_sha256", "folded_root"])

    found = requests.mapInArrow(run, f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    verified = F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")
    return found.select("id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", verified)


def proven(rows: DataFrame, tree: str, row_id: str, leaf: str, claim: str) -> DataFrame:
    """The manifest of ``rows``, and whether each row's ``claim`` fits it.

    ``leaf`` is the row's digest in the manifest, ``claim`` the digest of the copy that is checked.  Returns
    ``(id, leaf, subroot, root, proof_sha256, folded_root, verified)``: the roots of the row's tree and of
    all, the digest of its proof (siblings from the leaf up), and the root that the claim leads to.  Trees
    are ordered by ``tree``, null first; leaves by ``row_id``, then digest, so repeated rows each have a leaf.
    A null claim is never verified.  A table without rows has no root and gives no rows.
    """
    tables = WorkTables(rows.sparkSession, "manifest")
    kind = rows.select(row_id).schema[0].dataType.simpleString()
    given = rows.select(F.col(tree).cast("string").alias("tree"), F.col(row_id).alias("id"), F.col(leaf).alias("digest"), F.col(claim).alias("claim"))
    leaves = tables.save(ranked(tables, given, "tree", ["id", "digest"], "sorted"), "leaves")
    subroots, below = built(tables, leaves.select("tree", "place", "digest", "n"), "group")
    subroots = tables.save(ranked(tables, subroots.withColumn("all", F.lit(0)), "all", ["tree"], "subroots"), "ranked")
    top, above = built(tables, subroots.select(F.col("all").alias("tree"), "place", "digest", "n"), "top")
    root = top.select("digest").first()

    start = F.lit(0).cast("long").alias("place")
    requests = top.select("tree", F.col("digest").alias("top"), start, "digest", F.array().cast("array<string>").alias("path"))
    for records in reversed(above):
        requests = descended(requests, records)
    names = subroots.select("place", F.col("tree").alias("name"))
    requests = requests.join(names, "place").select(F.col("name").alias("tree"), F.col("digest").alias("top"), start, "digest", "path")
    for records in reversed(below[1:]):
        requests = descended(requests, records)
    leaf_of = F.struct(F.expr(f"cast(place % {SPAN} AS int)").alias("slot"), "id", "claim")
    asked = leaves.groupBy(F.col("tree").alias("of"), F.expr(f"place div {SPAN}").alias("run")).agg(F.collect_list(leaf_of).alias("asked"))
    last = requests.join(below[0], "digest").join(asked, F.col("tree").eqNullSafe(F.col("of")) & (F.col("place") == F.col("run")))
    return answered(last.select("top", "path", "depth", "children", "asked"), kind, root["digest"] if root else "")
