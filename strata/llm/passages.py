"""Removing passages that an earlier document already has.

A byte goes when it lies in a string of 50 bytes that also starts in a document with a smaller id.
Equal strings have to meet without sending every string of the corpus anywhere:

1. Of the 20-byte pieces in a string, the one with the smallest hash is its anchor.  Neighbouring strings
   mostly share it, so a document is a sequence of stretches with one anchor each.
2. Stretches whose anchor only one document has are unique and go no further.
3. The others meet in buckets of anchors, equal stretches as one.  A suffix array of the bucket brings equal
   strings together, wherever in a stretch they start; the smallest id among them owns the string.
4. Documents lose the strings that another one owns.

Anchors that are very common would fill their bucket.  Their strings are dealt by a hash of the whole
string instead, which leaves only equal ones together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.tasks import ship_with_tasks
from strata.llm.shingles import PLACE, scramble
from strata.llm.suffixes import reach, suffix_array
from strata.llm.texts import by_size, text_bytes
from strata.plans.workspace import WorkTables
from strata.sources.tables import read_table

ship_with_tasks(__name__)

#: Bytes of a string that is removed where it repeats, and of an anchor.
LENGTH, ANCHOR = 50, 20
#: An anchor of more stretches than this is common.
COMMON = 10_000
#: Bytes of text whose anchors are found, and in a bucket: so few that the arrays over them stay in a processor's cache.
ANCHORED_BYTES, BUCKET_BYTES = 1 << 18, 1 << 19


def hashes_at(data: np.ndarray, places: np.ndarray | slice, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes (8 or more) from each place on; they may reach beyond the end."""
    words = np.ndarray((len(data) + length - 7,), "<u8", np.concatenate([data, np.zeros(length, np.uint8)]), strides=(1,))
    parts = [*range(0, length - 8, 8), length - 8]
    return scramble(sum(words[at:][places] * np.uint64(pow(PLACE, i, 1 << 64)) for i, at in enumerate(parts, 1)))


def smallest_near(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on; windows that reach beyond the end are left out."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def by_anchor(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Batches that are sorted by ``anchor``, as tables of whole anchors with some ``most`` bytes each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= most:
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


class Stretches:
    """The strings of some texts, and the stretches of neighbouring ones with one anchor."""

    def __init__(self, texts: pa.Array, common: np.ndarray | None = None):
        self.data, offsets = text_bytes(texts)
        sizes = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        self.places = np.arange(len(owner)) + np.repeat(offsets[:-1] - (ends - sizes), sizes)
        anchors = smallest_near(hashes_at(self.data, slice(len(self.data)), ANCHOR), LENGTH - ANCHOR + 1)[self.places]
        if common is not None and len(common):
            often = np.isin(anchors, common)
            anchors[often] = hashes_at(self.data, self.places[often], LENGTH)
        fresh = np.ones(len(anchors), bool)
        fresh[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
        heads = np.flatnonzero(fresh)
        along = np.arange(len(anchors)) - np.repeat(heads, np.diff(np.append(heads, len(anchors))))
        self.firsts = np.flatnonzero(along % LENGTH == 0)  # so that the first and the last string cover all
        self.counts = np.diff(np.append(self.firsts, len(anchors)))
        self.anchors, self.owners = anchors[self.firsts], owner[self.firsts]
        self.starts = self.places[self.firsts] - offsets[self.owners]

    def names(self, which: np.ndarray) -> np.ndarray:
        """A hash of the bytes that some stretches cover; with the anchor, it stands for them."""
        first = self.places[self.firsts[which]]
        ends = hashes_at(self.data, first + self.counts[which] - 1, LENGTH)
        return scramble(hashes_at(self.data, first, LENGTH) * np.uint64(PLACE) + ends + self.counts[which].astype(np.uint64))

    def contents(self, which: np.ndarray) -> pa.Array:
        """The bytes that the strings of some stretches cover."""
        sizes = self.counts[which] + LENGTH - 1
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) + np.repeat(self.places[self.firsts[which]] - offsets[:-1], sizes)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[at])]).cast(pa.binary())


def anchors_of(docs: DataFrame) -> DataFrame:
    """``(id, version, anchors)`` of every document, an anchor for each stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", ANCHORED_BYTES):
            found = Stretches(batch.column("text"))
            ends = np.searchsorted(found.owners, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("id", "version")} | {"anchors": pa.ListArray.from_arrays(pa.array(ends), pa.array(found.anchors.view(np.int64)))})

    return docs.mapInArrow(run, "id long, version long, anchors array<long>")


def shared_stretches(docs: DataFrame) -> DataFrame:
    """``(id, version, start, anchor, name, copies, content)``: the stretches whose anchor is ``shared`` or ``common``.

    Of equal stretches that a task meets together, the one with the smallest id has their number and the
    content, so a passage that very many documents have does not arrive in one place as often.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            # an anchor is shared or common in all of the corpus, so one list serves all texts at hand
            shared, common = (np.unique(batch.column(c).flatten().to_numpy(zero_copy_only=False)).view(np.uint64) for c in ("shared", "common"))
            plain = Stretches(batch.column("text"))
            which = np.flatnonzero(np.isin(plain.anchors, shared))
            yield from pieces(batch, plain, which)
            if len(common):
                split = Stretches(batch.column("text"), common)
                # strings of common anchors are stretches that the first look did not have
                often = np.isin(plain.anchors, common)
                covered = np.repeat(often, plain.counts)
                yield from pieces(batch, split, np.flatnonzero(covered[split.firsts]))

    def pieces(batch: pa.RecordBatch, found: Stretches, which: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(which):
            return
        documents = pa.array(found.owners[which])
        ids, anchors, names = batch.column("id").take(documents).to_numpy(), found.anchors[which], found.names(which)
        order = np.lexsort((ids, names, anchors))
        heads = np.flatnonzero(np.concatenate([[True], (np.diff(anchors[order]) != 0) | (np.diff(names[order]) != 0)]))
        copies = np.zeros(len(which), np.int64)
        copies[order[heads]] = np.diff(np.append(heads, len(which)))
        for some in np.array_split(np.arange(len(which)), len(which) // 50_000 + 1):
            one = np.where(copies[some] > 0, np.cumsum(copies[some] > 0) - 1, -1)
            columns = {
                "id": pa.array(ids[some]),
                "version": batch.column("version").take(documents.take(pa.array(some))),
                "start": pa.array(found.starts[which[some]]),
                "anchor": pa.array(anchors[some].view(np.int64)),
                "name": pa.array(names[some].view(np.int64)),
                "copies": pa.array(copies[some]),
                "content": found.contents(which[some[copies[some] > 0]]).take(pa.array(one, mask=one < 0)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, "id long, version long, start long, anchor long, name long, copies long, content binary")


def owned(contents: pa.Table) -> pa.Table:
    """``(anchor, name, at, strings, owner)``: for stretches of strings in each content, the smallest id that has them.

    ``contents`` has ``(anchor, name, content, first, copies)``.  Strings that only one document has are left out.
    """
    texts, first = contents.column("content").combine_chunks(), contents.column("first").to_numpy()
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] + np.uint8(1)  # UTF-8 never has the byte 255
    offsets = offsets - offsets[0]
    piece = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = suffix_array(data, LENGTH)
    order = order[order + LENGTH <= offsets[piece[order] + 1]]
    runs = np.flatnonzero(np.concatenate([[True], ~reach(data, order, LENGTH)]))
    least = np.minimum.reduceat(first[piece[order]], runs)
    owner = np.full(len(data), -1)
    owner[order] = np.repeat(least, np.diff(np.append(runs, len(order))))
    starts = np.zeros(len(data), bool)
    starts[order] = True
    places = np.flatnonzero(starts)
    fresh = np.ones(len(places), bool)
    fresh[1:] = (owner[places[1:]] != owner[places[:-1]]) | (piece[places[1:]] != piece[places[:-1]])
    heads = np.flatnonzero(fresh)
    sizes = np.diff(np.append(heads, len(places)))
    at = places[heads]
    useful = (contents.column("copies").to_numpy()[piece[at]] > 1) | (owner[at] < first[piece[at]])
    at, sizes = at[useful], sizes[useful]
    named = contents.select(["anchor", "name"]).take(pa.array(piece[at]))
    return pa.table(
        {"anchor": named.column(0), "name": named.column(1), "at": pa.array(at - offsets[piece[at]]), "strings": pa.array(sizes), "owner": pa.array(owner[at])}
    )


def repeated_passages(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(id, version, passages)``: stretches ``(begin, end)`` in bytes of each document that smaller ids have too.

    They may overlap, and documents without any are left out.  ``id`` must be a whole number; rows without one,
    or without text, neither lose anything nor count as earlier.  ``version`` is a hash of the text, which
    tells rows apart that share an id; such rows take nothing from one another.
    """
    tables = WorkTables(docs.sparkSession, "passages")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    texts = texts.where(F.col("id").isNotNull() & (F.octet_length("text") >= LENGTH))
    anchors = tables.save(anchors_of(texts), "anchors").select("id", "version", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("n")).where("least < most")
    shared = tables.save(shared.select("anchor", (F.col("n") > COMMON).alias("often")), "shared")
    lists = [F.collect_set(F.when(F.col("often") == often, F.col("anchor"))).alias(name) for name, often in (("shared", False), ("common", True))]
    wanted = tables.save(anchors.join(shared, "anchor").groupBy("id", "version").agg(*lists), "wanted")
    tables.drop("anchors", "shared")

    pieces = tables.save(shared_stretches(texts.join(wanted, ["id", "version"]).select("id", "version", "text", "shared", "common")), "pieces")
    tables.drop("wanted")
    contents = pieces.where("copies > 0").repartition("anchor").groupBy("anchor", "name").agg(
        F.any_value("content").alias("content"), F.min("id").alias("first"), F.sum("copies").alias("copies")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in by_anchor(batches, BUCKET_BYTES):
            yield from owned(bucket).to_batches()

    owners = contents.sortWithinPartitions("anchor").mapInArrow(run, "anchor long, name long, at long, strings long, owner long")
    owners = tables.save(owners, "owners")
    begin = F.col("start") + F.col("at")
    passage = F.struct(begin.alias("begin"), (begin + F.col("strings") + (LENGTH - 1)).alias("end"))
    found = pieces.drop("content", "copies").join(owners, ["anchor", "name"]).where("owner < id").groupBy("id", "version").agg(F.collect_list(passage).alias("passages"))
    found = tables.save(found, "found")
    tables.drop("pieces", "owners")
    return found


def without_repeats(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(id, n_bytes, removed, kept)`` of every row: the stretches of bytes that go, as ``(begin, end)``, and the bytes that stay.

    What stays may begin or end within a character.  Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            passages = batch.column("passages")
            owner = np.repeat(np.arange(len(batch)), np.diff(passages.offsets.to_numpy()))
            begin, end = (passages.flatten().field(i).to_numpy() + offsets[owner] for i in (0, 1))
            depth = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
            gone = np.cumsum(depth)[: len(data)] > 0
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            before, after = np.concatenate([[False], gone]), np.concatenate([gone, [False]])
            begins, ends = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
            whose = np.searchsorted(offsets, begins, "right") - 1
            removed = pa.StructArray.from_arrays([pa.array(begins - offsets[whose]), pa.array(ends - offsets[whose])], ["begin", "end"])
            left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(whose, np.arange(len(batch) + 1)).astype(np.int32)), removed)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "n_bytes": pa.array(np.diff(offsets)), "removed": lists, "kept": kept.cast(pa.binary())})

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    marked = rows.join(repeated_passages(docs, doc_id, text), ["id", "version"], "left")
    none = F.array().cast("array<struct<begin: long, end: long>>")
    marked = marked.select("id", "text", F.coalesce("passages", none).alias("passages"))
    return marked.mapInArrow(run, "id long, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one already has, and the checksum of what stays."""
    found = without_repeats(read_table(spark, data_dir, "documents"), "doc_id", "text")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"])
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
