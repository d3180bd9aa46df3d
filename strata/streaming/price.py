"""The price window job: per company and 3-second window the best on-time tick, late ticks aside.

Spark's built-in watermark advances once per micro-batch and drops late rows
silently, so the job tags every tick itself: within a micro-batch each tick's
watermark comes from the ticks that arrived before it, and across batches a
carry (the largest time of all earlier batches) is read back from the
per-batch progress the job writes.  On-time ticks update per-window maxima,
which leave when the watermark closes the window, late ticks go to a side
output, and everything a batch writes is keyed by its batch id, so a replayed
batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_date, utc_text
from strata.plans.workspace import WorkTables, path_exists
from strata.streaming import ticks
from strata.streaming.batches import batch_path, read_batches, read_compacted, run_until_caught_up, write_batch

_RANK = ["price", "_t", "_p", "_o"]


def price_windows(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole-table form: ``(best per company and window, late ticks)`` of price-tick messages."""
    valid = ticks.parse_ticks(messages).where("valid")
    tagged = ticks.tag_ticks(valid)
    best = ticks.window_best(tagged.where(~F.col("late"))).select(*ticks.BEST_COLUMNS)
    late = tagged.where(F.col("late")).select(*ticks.LATE_COLUMNS)
    return best, late


def window_corrections(messages: DataFrame) -> DataFrame:
    """The windows whose published best is missing or lower than a late tick's price, with the right tick."""
    tagged = ticks.tag_ticks(ticks.parse_ticks(messages).where("valid"))
    published = F.max(F.when(~F.col("late"), F.col("price"))).alias("published_price")
    best = tagged.groupBy("company", "window_start_ms").agg(F.max(_rank()).alias("_b"), published)
    return best.where("published_price IS NULL OR _b.price > published_price").select(
        "company", F.timestamp_millis("window_start_ms").alias("window_start"), "_b.time", "_b.product", "_b.price", "published_price"
    )


def _rank() -> Column:
    """Orders a window's ticks: the higher price, then the earlier arrival."""
    return F.struct(
        F.col("price"),
        (-F.unix_micros("ts")).alias("_t"),
        (-F.col("partition")).alias("_p"),
        (-F.col("offset")).alias("_o"),
        F.col("time"),
        F.col("product"),
    )


def _partials(on_time: DataFrame) -> DataFrame:
    return on_time.groupBy("company", "window_start_ms").agg(F.max(_rank()).alias("_b")).select(
        "company", "window_start_ms", "_b.*"
    )


@contextmanager
def tagged_batch(batch: DataFrame, root: str, batch_id: int) -> Iterator[tuple[DataFrame, DataFrame, int | None]]:
    """``(parsed, tagged, latest)``: a batch's ticks, the valid ones tagged, and the largest time seen up to its end.

    That time is the batch's progress, written after its output.  The next batch takes the watermark from there,
    also after a restart.
    """
    spark, tables = batch.sparkSession, WorkTables(batch.sparkSession, "ticks")
    before = batch_path(f"{root}/progress", batch_id - 1)
    # one number: the progress of the batch before
    prior = spark.read.schema("latest long").parquet(before).first()[0] if path_exists(spark, before) else None
    parsed = ticks.parse_ticks(batch).persist()
    tagged = ticks.tag_ticks(parsed.where("valid"), F.lit(prior).cast("long"), tables).persist()
    try:
        latest = tagged.agg(F.greatest(F.max("time"), F.lit(prior).cast("long"))).first()[0]
        yield parsed, tagged, latest
        write_batch(spark.createDataFrame([(latest,)], "latest long"), f"{root}/progress", batch_id)
    finally:
        tagged.unpersist()
        parsed.unpersist()
        tables.drop("ranges")


def _best_of(partials: DataFrame) -> DataFrame:
    best = partials.groupBy("company", "window_start_ms").agg(F.max(F.struct(*_RANK, "time", "product")).alias("_b"))
    return best.select("company", "window_start_ms", "_b.*")


def _result(best: DataFrame) -> DataFrame:
    return best.select(
        "company",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + ticks.WINDOW_MS).alias("window_end"),
        "time",
        "product",
        "price",
    )


def _labelled(rows: DataFrame, label: str, time: Column) -> DataFrame:
    """``(label, batch_time, row)``: the fields of each row joined by commas."""
    fields = [utc_text(F.col(c)) if kind == "timestamp" else F.col(c).cast("string") for c, kind in rows.dtypes]
    return rows.select(F.lit(label).alias("label"), time.alias("batch_time"), F.concat_ws(",", *fields).alias("row"))


def run_price_windows(stream: DataFrame, root: str, checkpoint: str, debug: bool = False):
    """Run the job over everything available on ``stream`` (topic-log columns), resuming from ``checkpoint``.

    A window's result leaves once, with the batch whose watermark closes the window; later ticks of it are late.
    Windows that are still open are handed on from batch to batch.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        now = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        with tagged_batch(batch, root, batch_id) as (parsed, tagged, latest):
            write_batch(parsed.where(~F.col("valid")).select("partition", "offset"), f"{root}/rejected", batch_id)
            late = tagged.where("late").select(*ticks.LATE_COLUMNS)
            write_batch(late, f"{root}/late", batch_id)
            windows = _partials(tagged.where(~F.col("late")))
            before = batch_path(f"{root}/open", batch_id - 1)
            if path_exists(spark, before):
                windows = _best_of(windows.unionByName(spark.read.schema(windows.schema).parquet(before)))
            closes = F.coalesce(F.col("window_start_ms") + ticks.WINDOW_MS - 1 <= F.lit(latest).cast("long") - ticks.DELAY_MS, F.lit(False))
            windows = windows.persist()
            closed = _result(windows.where(closes))
            write_batch(windows.where(~closes), f"{root}/open", batch_id)
            write_batch(closed, f"{root}/best", batch_id)
            if debug:
                time = F.date_format(now, "yyyy/MM/dd HH:mm:ss")
                write_batch(_labelled(late, "late", time).unionByName(_labelled(closed, "on-time", time)), f"{root}/debug", batch_id)
                write_batch(spark.range(1).select(time.alias("batch_time")), f"{root}/batch_times", batch_id)
            windows.unpersist()

    return run_until_caught_up(stream, process, checkpoint)


def _last_batch(spark: SparkSession, root: str, name: str) -> DataFrame:
    """What the last batch wrote to ``name``."""
    rows = read_batches(spark, f"{root}/{name}")
    return rows.where(F.col("batch_id") == rows.agg(F.max("batch_id")).first()[0]).drop("batch_id")


def best_windows(spark: SparkSession, root: str) -> DataFrame:
    """Best tick per company and window: the closed windows, and the open ones as they stand."""
    closed = read_batches(spark, f"{root}/best").select(*ticks.BEST_COLUMNS)
    return closed.unionByName(_result(_last_batch(spark, root, "open")))


def late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every late tick routed aside so far."""
    return read_batches(spark, f"{root}/late").select(*ticks.LATE_COLUMNS)


def debug_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows for inspection, each with the time of the batch that it left with.

    The end of the stream closes the windows that are still open; they leave with the last batch.
    """
    emitted = read_batches(spark, f"{root}/debug").select("label", "batch_time", "row")
    time = _last_batch(spark, root, "batch_times").first()[0]
    return emitted.unionByName(_labelled(_result(_last_batch(spark, root, "open")), "on-time", F.lit(time)))


def run_late_share(stream: DataFrame, root: str, checkpoint: str, every_seconds: int | None = None):
    """Count valid and late ticks per company and day of arrival, batch by batch, resuming from ``checkpoint``.

    With ``every_seconds`` the job keeps running on that trigger.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        with tagged_batch(batch, root, batch_id) as (_, tagged, _):
            counts = tagged.groupBy("company", utc_date(F.col("ts")).alias("day")).agg(F.count("*").alias("ticks"), F.expr("count_if(late)").alias("late"))
            write_batch(counts, f"{root}/shares", batch_id)

    return run_until_caught_up(stream, process, checkpoint, every_seconds=every_seconds)


def late_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per company and day the valid ticks so far, the late ones, and their share."""
    counts = read_compacted(spark, f"{root}/shares", "company string, day date, ticks long, late long")
    sums = counts.groupBy("company", "day").agg(F.sum("ticks").alias("ticks"), F.sum("late").alias("late"))
    return sums.withColumn("late_share", F.col("late") / F.col("ticks"))
