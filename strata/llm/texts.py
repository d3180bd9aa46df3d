"""Arrow helpers for jobs that work on whole texts inside Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)

#: Text handled at once in a task; longer texts are handled one at a time.
SLICE_BYTES = 4 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its values; nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def by_size(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``most`` bytes of text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at, done = 0, 0
        while at < len(ends):
            upto = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(at, upto - at)
            at, done = upto, ends[upto - 1]


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores put before those that ``df`` has a column of."""
    taken = {c.lower() for c in df.columns}
    longest = max((len(c) - len(c.lstrip("_")) for c in taken), default=0)
    return [name if name.lower() not in taken else "_" * (longest + 1) + name.lstrip("_") for name in names]


def with_columns(
    df: DataFrame, text: str, added: dict[str, T.DataType], compute: Callable[[pa.Array], dict[str, pa.Array]]
) -> DataFrame:
    """``df`` without ``text`` and with the columns that ``compute`` makes from slices of it.

    Columns of ``df`` that already have one of the new names are replaced.
    """
    source = unused(df, "_text")[0]
    kept = df.drop(*added, text)
    schema = T.StructType([*kept.schema, *(T.StructField(name, kind) for name, kind in added.items())])
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in by_size(batches, source):
            made = compute(batch.column(source))
            columns = [batch.column(i) for i in range(len(names))] + [made[name] for name in added]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.select(*(df[f"`{c}`"] for c in names), df[text].alias(source)).mapInArrow(run, schema)


#: The bytes that separate words: space and the controls from tab to carriage return.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def text_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The white-space separated words of all texts in one array, and the n + 1 offsets of each text's words."""
    data, offsets = text_bytes(column)
    white = WHITE[data]
    begins = ~white
    begins[1:] &= white[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = ~white[heads]
    starts = np.flatnonzero(begins)
    visible = data[~white]
    places = np.append((np.cumsum(~white) - 1)[starts], len(visible))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(visible))
    return words, np.searchsorted(starts, offsets)


def join_runs(values: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` (run i ends before ``ends[i]``) named by ``picks``, end to end, and their n + 1 offsets."""
    starts = np.concatenate([[0], ends[:-1]])
    sizes = (ends - starts)[picks]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(offsets[-1]) + np.repeat(starts[picks] - offsets[:-1], sizes)], offsets


def run_automaton(
    step: np.ndarray, emitted: np.ndarray, state: int, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Feed many byte strings through one automaton side by side; what each emitted in all, and its last state.

    ``step[s, b]`` is the state after byte ``b`` in state ``s``, ``emitted[s, b]`` what that move adds.
    """
    order = np.argsort(-sizes, kind="stable")
    at, left = starts[order], -sizes[order]
    states, total = np.full(len(order), state, np.int64), np.zeros(len(order), np.int64)
    flat_step, flat_emitted, width = step.reshape(-1), emitted.reshape(-1), step.shape[1]
    for j in range(-left[0] if len(left) else 0):
        live = np.searchsorted(left, -j, "left")  # the strings longer than j
        cells = states[:live] * width + data[at[:live] + j]
        total[:live] += flat_emitted[cells]
        states[:live] = flat_step[cells]
    out = np.empty_like(total), np.empty_like(states)
    out[0][order], out[1][order] = total, states
    return out


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal ``keys`` in batches that are sorted by them, one after the other."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        change = np.zeros(len(batch) - 1, bool)
        for key in keys:
            column = batch.column(key)
            change |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            now = [batch.column(key)[a].as_py() for key in keys]
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield pa.Table.from_batches(held)
