"""Keyed store maintenance as whole-table transforms.

A wide-column store is kept as a long table of cells ``(rowkey, family,
qualifier, value, version)`` and a key-value store as ``(key, value, set_at,
expires_at)``.  Instead of one store call per key, a whole table of changes is
applied at once:

* upserts are a single aggregation (newest version wins), which combines
  map-side, so hot row keys are reduced before they are shuffled;
* replays that depend on event order (deletes that uncover older versions,
  expiries that depend on whether a key is still alive) run as chunked
  parallel scans: ordered windows per (cell or key, time chunk) plus a small
  per-chunk carry table, after the change log has been cut down to the events
  that can still matter, so no single hot key is sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


CELL = ["rowkey", "family", "qualifier"]


def with_table_order(df: DataFrame) -> DataFrame:
    """Add ``_order``: the row's position in the table (file path, then row index in the file)."""
    return df.withColumn("_order", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def latest_cells(puts: DataFrame) -> DataFrame:
    """Per cell, the value and version of the newest put; equal versions go to the later row.

    ``puts`` has the cell columns, ``value``, ``version`` and an ``_order`` column.
    """
    best = F.max(F.struct(F.col("version"), F.col("_order"), F.col("value"))).alias("_best")
    return puts.groupBy(*CELL).agg(best).select(
        *CELL, F.col("_best.value").alias("value"), F.col("_best.version").alias("version")
    )


def cell_upsert(cell_log: DataFrame) -> DataFrame:
    """Apply the log's puts to an empty store; puts with a null value are rejected."""
    ordered = with_table_order(cell_log)
    puts = ordered.where((F.col("op") == "put") & F.col("value").isNotNull())
    return latest_cells(puts)


def rejected_puts(cell_log: DataFrame) -> DataFrame:
    """Puts that carry no value and are therefore ignored."""
    return cell_log.where((F.col("op") == "put") & F.col("value").isNull())


def row_upsert(row_puts: DataFrame, family: str = "info") -> DataFrame:
    """Apply row puts ``(rowkey, version, cells map<qualifier, value>)`` to an empty store.

    A row put holding any null value is rejected whole.  Each accepted entry is a
    cell of ``family``; per cell the highest version wins.
    """
    accepted = row_puts.where(~F.exists(F.map_values("cells"), lambda v: v.isNull()))
    cells = accepted.select(
        "rowkey", F.lit(family).alias("family"), "version", F.explode("cells").alias("qualifier", "value")
    )
    return latest_cells(cells.withColumn("_order", F.struct(F.lit(0))))


def cell_lookup(store: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per requested cell: its stored value, or the empty string when absent."""
    found = requests.join(store.select(*CELL, "value"), CELL, "left")
    return found.select(*CELL, F.coalesce(F.col("value"), F.lit("")).alias("value"))


def replay_with_deletes(cell_log: DataFrame, **split) -> DataFrame:
    """Replay puts and deletes on an empty store; per cell the newest version that is left.

    ``split`` passes the bounds of a chunk on to :func:`surviving_versions`.
    """
    return newest_versions(surviving_versions(with_table_order(cell_log), **split))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Value and version of each cell's newest version."""
    top = F.max(F.struct("version", "value")).alias("_top")
    return versions.groupBy(*CELL).agg(top).select(*CELL, F.col("_top.value").alias("value"), F.col("_top.version").alias("version"))


def versions_after(stored: DataFrame, cell_log: DataFrame) -> DataFrame:
    """All versions ``(cell, version, value)`` that a store holds once ``cell_log`` is applied to its ``stored`` ones.

    The log must not reach back before the stored versions.  Cells that it doesn't name are passed on as they are.
    """
    columns = [*CELL, "version", "value"]
    named = cell_log.select(*CELL).distinct()
    first = F.struct(F.lit("").alias("file_path"), F.lit(0).cast("long").alias("row_index")).alias("_order")
    held = stored.join(named, CELL, "left_semi").select(*columns, F.lit("put").alias("op"), first)
    events = held.unionByName(with_table_order(cell_log).select(*columns, "op", "_order"))
    return surviving_versions(events).unionByName(stored.join(named, CELL, "left_anti").select(*columns))


def cell_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(cell, change, value, version)`` of the cells that show something else in ``after`` than in ``before``.

    ``change`` is added, changed or removed; a removed cell shows a null value and version.
    """
    shown = [newest_versions(side).select(*CELL, F.struct("value", "version").alias(name)) for side, name in ((before, "_old"), (after, "_new"))]
    both = shown[0].join(shown[1], CELL, "full_outer").where("NOT _old <=> _new")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return both.select(*CELL, change.alias("change"), "_new.value", "_new.version")


def surviving_versions(
    cell_log: DataFrame, chunk_ms: int = 60_000, hot_rows: int = 1_000_000, block_rows: int = 100_000
) -> DataFrame:
    """Replay puts and deletes in version order (ties by ``_order``); a delete pops the newest version.

    Returns every version that is left, as ``(cell, version, value)``.

    Per cell the versions form a stack: consecutive puts of one version are a
    single push holding the last value, and each delete pops.  With ``S`` the
    running count of pushes minus deletes, a push survives when ``S`` never
    drops below its own level afterwards.

    The running count is a parallel scan, so no cell is ever sorted by one
    task: events are cut into chunks of ``chunk_ms`` of version time, and a
    chunk holding more than ``hot_rows`` events (a burst, or masses of copies
    of one row) is cut further into blocks of ``block_rows`` in table order.
    Each chunk runs its own window; small tables with one row per chunk carry
    the neighbouring events across chunk edges, the running-count offsets and
    the lowest level of later chunks.
    """
    is_put = F.col("op") == "put"
    events = cell_log.where(
        (F.col("op") == "delete") | (is_put & F.col("value").isNotNull())
    ).select(*CELL, "version", "value", "_order", is_put.alias("_put"), F.floor(F.col("version") / chunk_ms).alias("_vb"))
    hot = (
        events.groupBy(*CELL, "_vb")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > hot_rows)
        .select(*CELL, "_vb", F.lit(True).alias("_hot"))
    )
    fine = F.struct(
        F.col("_vb"), F.col("version").alias("v"), F.col("_order.file_path").alias("f"),
        F.floor(F.col("_order.row_index") / block_rows).alias("b"),
    )
    coarse = F.struct(
        F.col("_vb"), F.lit(None).cast("long").alias("v"), F.lit(None).cast("string").alias("f"),
        F.lit(None).cast("long").alias("b"),
    )
    chunked = events.join(hot, [*CELL, "_vb"], "left").withColumn(
        "_chunk", F.when(F.col("_hot"), fine).otherwise(coarse)
    ).drop("_hot", "_vb")
    part = [*CELL, "_chunk"]
    w = Window.partitionBy(*part).orderBy("version", "_order")
    per_cell = Window.partitionBy(*CELL).orderBy("_chunk")

    # events just before and after each chunk, so runs are seen across chunk edges
    edge = F.struct("version", "_order", "_put")
    edges = chunked.groupBy(*part).agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"))
    edges = edges.select(
        *part,
        F.lag("_last").over(per_cell).alias("_before"),
        F.lead("_first").over(per_cell).alias("_after"),
    )
    marked = chunked.join(edges, part).select(
        *part,
        "version",
        "value",
        "_order",
        "_put",
        F.coalesce(F.lag("_put").over(w), F.col("_before._put")).alias("_prev_put"),
        F.coalesce(F.lag("version").over(w), F.col("_before.version")).alias("_prev_version"),
        F.coalesce(F.lead("_put").over(w), F.col("_after._put")).alias("_next_put"),
        F.coalesce(F.lead("version").over(w), F.col("_after.version")).alias("_next_version"),
    )
    # a push is the last put of a run of same-version puts with no delete between them
    closes_run = F.col("_put") & ~(
        F.coalesce(F.col("_next_put"), F.lit(False)) & (F.col("_next_version") == F.col("version"))
    )
    opens_run = F.col("_put") & ~(
        F.coalesce(F.col("_prev_put"), F.lit(False)) & (F.col("_prev_version") == F.col("version"))
    )
    steps = marked.select(
        *part,
        "version",
        "value",
        "_order",
        closes_run.alias("_push_here"),
        F.when(opens_run, 1).when(~F.col("_put"), -1).otherwise(0).alias("_step"),
    )
    local = steps.select(
        "*", F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local")
    ).select("*", F.min("_local").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("_local_after"))
    # one row per chunk: its net change and its lowest running level
    chunks = local.groupBy(*part).agg(F.sum("_step").alias("_total"), F.min("_local").alias("_low"))
    carries = chunks.select(
        *part,
        F.coalesce(F.sum("_total").over(per_cell.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        "_low",
    ).select(
        *part,
        "_offset",
        F.min(F.col("_offset") + F.col("_low")).over(per_cell.rowsBetween(1, Window.unboundedFollowing)).alias("_later_low"),
    )
    levels = local.where("_push_here").join(carries, part)
    level = F.col("_offset") + F.col("_local")
    after = F.least(F.col("_offset") + F.col("_local_after"), F.col("_later_low"))
    survivors = levels.where(after.isNull() | (after >= level))
    return survivors.select(*CELL, "version", "value")


def _expiry(ts: Column, seconds: Column) -> Column:
    return F.when(seconds > 0, ts + F.make_interval(secs=seconds))


def deciding_changes(changes: DataFrame) -> DataFrame:
    """The changes that can still matter once later ones come: each key's last set or delete, and the expiries after it."""
    last = changes.where(F.col("op").isin("set", "del")).groupBy("key").agg(F.max(F.struct("ts", "seq")).alias("_last"))
    kept = changes.join(last, "key", "left").where(F.col("_last").isNull() | (F.struct("ts", "seq") >= F.col("_last")))
    return kept.select(*changes.columns)


def keys_alive_at(
    changes: DataFrame, as_of, chunk_seconds: int = 3600, hot_rows: int = 1_000_000, block_rows: int = 100_000
) -> DataFrame:
    """Keys alive at ``as_of`` after replaying sets, deletes and expiries in (ts, seq) order.

    Only the last set or delete of a key decides its base state, so the log is
    first cut (by one aggregation) to each key's last set/delete and the
    expiries after it; only those trailing expiries are replayed in order,
    chunk by chunk of ``chunk_seconds`` (a chunk with more than ``hot_rows``
    expiries is cut further into blocks of ``block_rows`` sequence numbers).
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    upto = changes.where(F.col("ts") <= as_of_col)
    base = (
        upto.where(F.col("op").isin("set", "del"))
        .groupBy("key")
        .agg(F.max(F.struct("ts", "seq", "op", "value", "expire_seconds")).alias("_b"))
        .where(F.col("_b.op") == "set")
        .select(
            "key",
            F.col("_b.ts").alias("set_at"),
            F.col("_b.seq").alias("_set_seq"),
            F.col("_b.value").alias("value"),
            _expiry(F.col("_b.ts"), F.col("_b.expire_seconds")).alias("_set_expiry"),
        )
    )
    # an expiry without a number of seconds cannot set a time and changes nothing
    exp = upto.where((F.col("op") == "expire") & F.col("expire_seconds").isNotNull()).select(
        "key", F.col("ts").alias("_ets"), F.col("seq").alias("_eseq"), F.col("expire_seconds").alias("_esec")
    )
    trailing = exp.join(base.select("key", "set_at", "_set_seq", "_set_expiry"), "key").where(
        F.struct(F.col("_ets"), F.col("_eseq")) > F.struct(F.col("set_at"), F.col("_set_seq"))
    ).select(
        "key",
        "_ets",
        "_eseq",
        "_set_expiry",
        (F.col("_ets") + F.make_interval(secs=F.col("_esec"))).alias("_new"),
        F.floor(F.unix_seconds("_ets") / chunk_seconds).alias("_tb"),
    )
    # a chunk with more than hot_rows expiries is cut further, in (ts, seq) order
    hot = (
        trailing.groupBy("key", "_tb").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
        .select("key", "_tb", F.lit(True).alias("_hot"))
    )
    fine = F.struct(F.col("_tb"), F.unix_micros("_ets").alias("t"), F.floor(F.col("_eseq") / block_rows).alias("b"))
    coarse = F.struct(F.col("_tb"), F.lit(None).cast("long").alias("t"), F.lit(None).cast("long").alias("b"))
    trailing = trailing.join(hot, ["key", "_tb"], "left").withColumn(
        "_chunk", F.when(F.col("_hot"), fine).otherwise(coarse)
    ).drop("_hot", "_tb")
    # Each expiry needs the expiry in force just before it.  Within a (key, chunk) that is the
    # previous row; the first row of a chunk takes the last expiry of the key's previous chunk
    # from a small table with one row per (key, chunk), so a hot key is never one window.
    w = Window.partitionBy("key", "_chunk").orderBy("_ets", "_eseq")
    chunk_last = trailing.groupBy("key", "_chunk").agg(F.max(F.struct("_ets", "_eseq", "_new")).alias("_l"))
    before_chunk = chunk_last.select(
        "key", "_chunk", F.lag("_l._new").over(Window.partitionBy("key").orderBy("_chunk")).alias("_carry")
    )
    prev = F.coalesce(F.lag("_new").over(w), F.col("_carry"), F.col("_set_expiry"))
    first_of_key = F.lag("_new").over(w).isNull() & F.col("_is_first_chunk")
    with_carry = trailing.join(before_chunk, ["key", "_chunk"]).withColumn(
        "_is_first_chunk", F.col("_carry").isNull()
    )
    # an expiry applies only while the key is alive; a missed one means the key had already expired
    chain = with_carry.select(
        "key",
        "_ets",
        "_eseq",
        "_new",
        F.when(first_of_key, F.col("_set_expiry")).otherwise(prev).alias("_prev"),
    ).select("key", "_ets", "_eseq", "_new", (F.col("_prev").isNull() | (F.col("_prev") > F.col("_ets"))).alias("_ok"))
    last_exp = chain.groupBy("key").agg(
        F.min(F.col("_ok").cast("int")).alias("_all_ok"), F.max(F.struct("_ets", "_eseq", "_new")).alias("_last")
    )
    state = base.join(last_exp, "key", "left").select(
        "key",
        "value",
        "set_at",
        F.when(F.col("_last").isNull(), F.col("_set_expiry")).otherwise(F.col("_last._new")).alias("expires_at"),
        F.coalesce(F.col("_all_ok"), F.lit(1)).alias("_all_ok"),
    )
    return state.where(
        (F.col("_all_ok") == 1) & (F.col("expires_at").isNull() | (F.col("expires_at") > as_of_col))
    ).select("key", "value", "set_at", "expires_at")
