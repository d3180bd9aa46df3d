"""Grouping near-duplicate documents: SuperMinHash bands, verification on full sets, union-find.

Every document becomes a set of word shingles.  Documents with equal sets are one
class from there on, so copies cost no more than one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.tasks import ship_with_tasks
from strata.llm.shingles import band_keys, set_digests, shingle_sets, super_minhash
from strata.llm.similar import similar_texts
from strata.llm.texts import by_size, unused
from strata.operators.joins import broadcast_if_small
from strata.plans.workspace import WorkTables
from strata.sources.tables import read_table

ship_with_tasks(__name__)

#: Documents are linked from this Jaccard similarity on, in hundredths.
SIMILAR = 85
#: Slots in a band, and how often a pair at the similarity asked for may agree in none of its bands.
BAND_SLOTS, MISSED = 6, 1 / 3_000_000


def bands_for(similar: int) -> int:
    """How many bands find pairs from ``similar`` hundredths on: 32 at 85, 50 at 80."""
    agree = (min(similar, 99) / 100) ** BAND_SLOTS
    return math.ceil(math.log(MISSED) / math.log(1 - agree))


def signed(docs: DataFrame, doc_id: str, text: str, n_bands: int) -> DataFrame:
    """``(doc_id, version, n_shingles, class, bands)`` of every row; no class without words or without an id.

    ``version`` is a hash of the text, which tells rows apart that share an id.
    """
    kind = docs.select(doc_id).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            elements, offsets = shingle_sets(batch.column("text"))
            keys = band_keys(super_minhash(elements, offsets, n_bands * BAND_SLOTS), BAND_SLOTS)
            columns = {
                "doc_id": batch.column("doc_id"),
                "version": batch.column("version"),
                "n_shingles": pa.array(np.diff(offsets).astype(np.int64)),
                "class": pa.array(set_digests(elements, offsets), pa.binary()),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * n_bands), pa.array(keys.reshape(-1))),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, version long, n_shingles long, class binary, bands array<long>"
    )
    return rows.withColumn("class", F.when(F.col("doc_id").isNotNull(), F.col("class")))


def classed(texts: DataFrame) -> DataFrame:
    """``(class, text)`` of every row of ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            names = pa.array(set_digests(*shingle_sets(batch.column("text"))), pa.binary())
            yield pa.RecordBatch.from_pydict({"class": names, "text": batch.column("text")})

    return texts.select("text").mapInArrow(run, "class binary, text string")


def grouped(docs: DataFrame, doc_id: str, text: str, similar: int) -> DataFrame:
    """``(doc_id, version, n_shingles, group, component_id)`` for every row; ``group`` is null where ``class`` is."""
    tables = WorkTables(docs.sparkSession, "near-duplicates")
    made = tables.save(signed(docs, doc_id, text, bands_for(similar)), "made")
    rows = tables.save(made.drop("bands"), "rows")
    classes = made.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
    bands = tables.save(classes, "signed")
    tables.drop("made")
    classes = tables.save(bands.select("class", "first_id"), "classes")

    def texts_of(groups: DataFrame) -> DataFrame:
        # ids narrow the documents down, the text itself tells its class
        wanted = broadcast_if_small(classes.join(groups, "class", "left_semi").select("first_id").distinct())
        return classed(docs.select(F.col(doc_id).alias("first_id"), F.col(text).alias("text")).join(wanted, "first_id", "left_semi"))

    found = similar_texts(tables, bands.select("class", "bands"), texts_of, shingle_sets, similar)
    placed = classes.join(found, "class", "left").withColumn("component", F.coalesce("component", "class"))
    placed = tables.save(placed, "placed")
    least = tables.save(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "least")
    named = tables.save(placed.join(least, "component").select("class", F.col("component").alias("group"), "component_id"), "named")
    return rows.join(named, "class", "left").select("doc_id", "version", "n_shingles", "group", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(docs: DataFrame, doc_id: str, text: str, similar: int = SIMILAR) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked where their shingle sets have at least ``similar`` hundredths in common;
    ``component_id`` is the smallest id reachable.  Texts without words are linked with nothing, nor are
    rows without an id, whose component is null.
    """
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")
    return grouped(docs, doc_id, text, similar).select("doc_id", "n_shingles", "component_id", kept)


def without_near_duplicates(docs: DataFrame, doc_id: str, text: str, similar: int = SIMILAR) -> DataFrame:
    """One document of each group, the one with the smallest id, and every document without words or without an id.

    Rows that share an id but not their text are documents of their own; of rows that repeat both, one stays.
    """
    tables = WorkTables(docs.sparkSession, "leaders")
    id_, version = unused(docs, "_id", "_version")
    members = grouped(docs, doc_id, text, similar).where("group IS NOT NULL").groupBy("group", "doc_id", "version").agg(F.count("*").alias("rows"))
    members = tables.save(members, "members")
    leaders = members.groupBy("group").agg(F.min(F.struct("doc_id", "version")).alias("leader"))
    marked = members.join(leaders, "group").withColumn("leads", F.col("leader") == F.struct("doc_id", "version"))
    marked = tables.save(marked.select(F.col("doc_id").alias(id_), F.col("version").alias(version), "leads", "rows"), "marked")
    same = (docs[doc_id] == F.col(id_)) & (F.xxhash64(docs[text]) == F.col(version))
    # the texts stay where they are unless very many documents go
    kept = docs.join(broadcast_if_small(marked.where("NOT leads OR rows > 1").select(id_, version)), same, "left_anti")
    repeated = docs.join(broadcast_if_small(marked.where("leads AND rows > 1").select(id_, version)), same)
    return kept.unionByName(repeated.dropDuplicates([id_, version]).select(*(docs[f"`{c}`"] for c in docs.columns)))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text")
