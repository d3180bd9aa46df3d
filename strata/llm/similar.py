"""Grouping similar texts: candidates from signature bands, comparison of full sets, union-find.

Texts with one name (their ``class``) are the same, and are compared once.

1. Texts that agree in a band of their signatures are candidates.  Bands are sorted
   over all workers, so even a band that a third of all texts share is cut over many tasks.
2. Where few texts share a band, each two of them are a pair to compare.  Where many do,
   neighbours are linked, and the components of these links are groups.  Only such
   bands make groups: chains of chance agreements would join most of a large corpus.
3. Pairs are compared one by one.  Groups are cut into chunks of bounded size, and each
   pair of chunks is compared in full.  A comparison reports each text with one other
   of its component, not every similar pair.
4. The components of these links are the groups of similar texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.tasks import ship_with_tasks
from strata.llm.texts import by_size, sorted_groups
from strata.operators.components import connected_components
from strata.plans.workspace import WorkTables

ship_with_tasks(__name__)

#: Bounds of a chunk of a candidate group: texts, and bytes of text.
CHUNK_TEXTS, CHUNK_BYTES = 1024, 8 << 20
#: Elements in more texts of a comparison than this are counted by multiplying matrices.
COMMON = 48
#: Bytes of texts whose pairs are compared at once: their sets take some sixty times as much memory.
COMPARED_BYTES = 1 << 19
#: Each two of the texts in a band are a pair to compare if it has no more than this.
FEW = 8
#: Parts in which the bands are sorted, one after the other, so that only one part's rows are on disk.
PARTS = 4

def shared_counts(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many elements each two of the sets share."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    runs = np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1]])) if len(elements) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(runs, len(elements)))
    shared = np.zeros(n * n, np.int64)
    rare = np.repeat((sizes > 1) & (sizes <= COMMON), sizes)
    run, who = np.repeat(np.arange(len(runs)), sizes)[rare], owner[rare]
    for apart in range(1, min(COMMON, len(who))):
        same = run[apart:] == run[:-apart]
        if not same.any():
            break
        shared += np.bincount(who[:-apart][same] * n + who[apart:][same], minlength=n * n)
    shared = shared.reshape(n, n)
    shared = shared + shared.T
    often = np.flatnonzero(sizes > COMMON)
    for some in np.array_split(often, len(often) // 2048 + 1):
        has = np.zeros((n, len(some)), np.float32)
        for column, at in enumerate(some):
            has[owner[runs[at] : runs[at] + sizes[at]], column] = 1
        shared += (has @ has.T).astype(np.int64)
    return shared


def linked_to(elements: np.ndarray, offsets: np.ndarray, similar: int) -> np.ndarray:
    """For each set the first set of its component, where sets of at least that similarity are linked."""
    sizes, shared = np.diff(offsets), shared_counts(elements, offsets)
    links = 100 * shared >= similar * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(links, True)
    a, b = np.nonzero(links)
    starts = np.searchsorted(a, np.arange(len(sizes)))
    first = np.arange(len(sizes))
    while True:
        nearer = np.minimum.reduceat(first[b], starts)
        nearer = nearer[nearer]
        if (nearer == first).all():
            return first
        first = nearer


def band_links(classes: DataFrame) -> DataFrame:
    """``(a, b, pair)``: each two classes in a band of few, and chains through the classes in a band of many.

    Bands are sorted by range, so a task sees a stretch of them.  A band at either end of a stretch may
    go on in the next one; its classes are linked to the band itself, which joins the stretches.
    """

    def links(names: pa.Array, a: np.ndarray, b: np.ndarray, pair: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "pair": pa.array([pair] * len(a), pa.bool_())})

    def to_band(names: pa.Array, band: int) -> pa.RecordBatch:
        node = b"band" + int(band).to_bytes(8, "big", signed=True)
        return pa.RecordBatch.from_pydict({"a": names, "b": pa.array([node] * len(names), pa.binary()), "pair": pa.array([False] * len(names))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, inside = [], False
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([*held, batch]).combine_chunks()
            bands, names = rows["band"].to_numpy(), rows["class"].combine_chunks()
            begins = np.flatnonzero(np.concatenate([[True], bands[1:] != bands[:-1]]))
            sizes = np.diff(np.append(begins, len(bands)))
            many = np.repeat(sizes > FEW, sizes)
            few = ~many
            few[begins[-1] :] = False  # the next batch may bring more of this band
            for apart in range(1, FEW):
                first = np.flatnonzero(few[:-apart] & (bands[apart:] == bands[:-apart]))
                yield links(names, first, first + apart, True)
            first = np.flatnonzero(many[:-1] & (bands[1:] == bands[:-1]))
            yield links(names, first, first + 1, False)
            if not inside and len(begins) > 1:
                yield to_band(names[: begins[1]], bands[0])
                inside = True
            # of a band of many, which is linked so far, just enough to know it by
            held = rows.slice(max(begins[-1], len(bands) - FEW - 1)).to_batches()
        for rest in held:
            yield to_band(rest.column("class"), rest.column("band")[0].as_py())

    bands = classes.select(F.explode("bands").alias("band"), "class")
    return bands.repartitionByRange("band", "class").sortWithinPartitions("band", "class").mapInArrow(run, "a binary, b binary, pair boolean")


def like_heads(
    elements: np.ndarray, offsets: np.ndarray, heads: np.ndarray, similar: int, head: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which sets are at least that similar to the last head before them, and the last head of all.

    The elements of a set are sorted; ``head`` is the one that came before these sets.
    """
    alike = np.zeros(len(heads), bool)
    for i, (is_head, a, b) in enumerate(zip(heads.tolist(), offsets[:-1].tolist(), offsets[1:].tolist())):
        own = elements[a:b]
        if is_head:
            head = own
        # sets of very different sizes can't be similar
        elif 100 * min(len(own), len(head)) >= similar * max(len(own), len(head), 1):
            shared = np.count_nonzero(head.take(np.searchsorted(head, own), mode="clip") == own)
            alike[i] = 100 * shared >= similar * (len(own) + len(head) - shared)
    return alike, head


def similar_pairs(
    batches: Iterator[pa.RecordBatch], sets: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], similar: int
) -> Iterator[pa.RecordBatch]:
    """``(a, b)`` of the similar pairs in rows ``(a, b, text)``; each ``a`` comes first with its own text, as its own ``b``."""
    head = np.zeros(0, np.uint64)
    for batch in by_size(batches, "text", COMPARED_BYTES):
        a, b = batch.column("a"), batch.column("b")
        alike, head = like_heads(*sets(batch.column("text")), pc.equal(a, b).to_numpy(zero_copy_only=False), similar, head)
        yield pa.RecordBatch.from_pydict({"a": a.filter(pa.array(alike)), "b": b.filter(pa.array(alike))})


def linked_pairs(pairs: DataFrame, texts: DataFrame, sets: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], similar: int) -> DataFrame:
    """Those of ``pairs`` (``a`` before ``b``) that are similar; ``texts`` has ``(class, text)``.

    The pairs of one ``a`` are compared together: its own text comes first, then those of its ``b``.
    """
    dealt = pairs.unionByName(pairs.select("a", F.col("a").alias("b")).distinct()).join(texts.withColumnRenamed("class", "b"), "b").select("a", "b", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return similar_pairs(batches, sets, similar)

    return dealt.repartition("a").sortWithinPartitions("a", "b").mapInArrow(run, "a binary, b binary")


def verified_links(members: DataFrame, sets: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], similar: int) -> DataFrame:
    """``(a, b)`` links between classes of one group; ``members`` has ``(group, class, text, chunks)``."""
    mine = F.pmod(F.xxhash64("class"), F.col("chunks"))
    others = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: F.struct(F.least(k, mine).alias("i"), F.greatest(k, mine).alias("j")))
    dealt = members.select("group", "class", "text", F.explode(others).alias("cell")).select("group", "cell.i", "cell.j", "class", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(by_size(batches, "text"), ["group", "i", "j"]):
            names = group.column("class").to_pylist()
            elements, offsets = sets(group.column("text").combine_chunks())
            first = linked_to(elements, offsets, similar)
            linked = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_pydict(
                {"a": pa.array([names[i] for i in linked], pa.binary()), "b": pa.array([names[first[i]] for i in linked], pa.binary())}
            )

    return dealt.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j").mapInArrow(run, "a binary, b binary")


def similar_texts(
    tables: WorkTables,
    signed: DataFrame,
    texts_of: Callable[[DataFrame], DataFrame],
    sets: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    similar: int,
) -> DataFrame:
    """``(class, component)`` for the texts that are linked with any other.

    ``signed`` has ``(class, bands)``; the table of that name in ``tables``, the largest of all, goes as soon as the
    bands are linked.  ``texts_of`` is given the names of candidates in a column ``class``
    and returns their ``(class, text)``, in one or more rows each.  ``sets`` makes the sets of texts, which are
    linked where they have at least ``similar`` hundredths in common.
    """
    parts = [signed.select("class", F.expr(f"filter(bands, (band, i) -> i % {PARTS} = {part})").alias("bands")) for part in range(PARTS)]
    links = [tables.save(band_links(part).where("a <> b").distinct(), f"bands-{i}") for i, part in enumerate(parts)]
    tables.drop("signed")
    links = reduce(DataFrame.unionByName, links)
    pairs = tables.save(links.where("pair").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    groups = connected_components(links.where("NOT pair"), "a", "b").select(F.col("node").alias("class"), F.col("component").alias("group"))
    groups = tables.save(groups, "groups")
    candidates = pairs.select(F.explode(F.array("a", "b")).alias("class")).unionByName(groups.select("class")).distinct()
    texts = texts_of(tables.save(candidates, "candidates")).groupBy("class").agg(F.any_value("text").alias("text"))
    texts = tables.save(texts, "texts")
    members = texts.join(groups, "class")
    sizes = members.groupBy("group").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size")).where("n > 1")
    chunks = F.greatest(F.ceil(F.col("n") / CHUNK_TEXTS), F.ceil(F.col("size") / CHUNK_BYTES)).alias("chunks")
    sizes = tables.save(sizes.select("group", chunks), "sizes")
    found = [
        tables.save(linked_pairs(pairs, texts, sets, similar), "linked-pairs"),
        tables.save(verified_links(members.join(sizes, "group"), sets, similar), "linked-groups"),
    ]
    tables.drop(*(f"bands-{i}" for i in range(PARTS)), "pairs", "groups", "candidates", "texts", "sizes")
    return connected_components(found[0].unionByName(found[1]), "a", "b").select(F.col("node").alias("class"), "component")
