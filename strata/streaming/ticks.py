"""Price ticks: parsing, per-tick watermarks, window maxima and late ticks.

A tick is ``time,company,product,price`` (epoch milliseconds).  Ticks are
taken in arrival order (``ts``, then partition, then offset).  A tick's
watermark is the largest event time among valid ticks that arrived before it,
minus the delay; a tick is late when its 3-second window has already closed
under that watermark (``window_end - 1 <= watermark``), which is stricter
than merely being behind the watermark.

``tag_ticks`` works on any batch of ticks given the largest time seen before
the batch, so the same code serves a whole table and each micro-batch of a
stream (which carries that maximum from batch to batch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import split_fields
from strata.plans.workspace import WorkTables
from strata.streaming.batches import exclusive_running_max

WINDOW_MS = 3000
DELAY_MS = 2000
_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ARRIVAL = ["ts", "partition", "offset"]


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Messages to ticks with ``valid``; a valid tick has exactly four fields, integer time, decimal price."""
    f = split_fields(F.col("value"))
    ok = (
        F.col("value").isNotNull()
        & (F.size(f) == 4)
        & f[0].rlike(_INT)
        & f[3].rlike(_DECIMAL)
    )
    return messages.select(
        "partition",
        "offset",
        "ts",
        ok.alias("valid"),
        F.when(ok, f[0].try_cast("bigint")).alias("time"),
        F.when(ok, f[1]).alias("company"),
        F.when(ok, f[2]).alias("product"),
        F.when(ok, f[3].try_cast("double")).alias("price"),
    ).withColumn("valid", F.col("valid") & F.col("time").isNotNull() & F.col("price").isNotNull())


def _window_start(time: Column) -> Column:
    return F.floor(time / WINDOW_MS) * WINDOW_MS


def tag_ticks(valid: DataFrame, prior_max: Column | None = None, tables: WorkTables | None = None, parts: int | None = None) -> DataFrame:
    """Add ``watermark``, ``window_start_ms`` and ``late`` to valid ticks of one batch.

    ``prior_max`` is the largest time seen before this batch (null when none).  ``tables`` holds the ticks by
    arrival while the result is in use; ``parts`` is the number of ranges they are cut into.
    """
    ranked = exclusive_running_max(valid, "time", ARRIVAL, tables or WorkTables(valid.sparkSession, "ticks"), parts)
    seen = F.greatest("_prior_max", prior_max) if prior_max is not None else F.col("_prior_max")
    start = _window_start(F.col("time"))
    return ranked.select(
        "*",
        (seen - DELAY_MS).alias("watermark"),
        start.alias("window_start_ms"),
    ).withColumn(
        "late", F.coalesce((F.col("window_start_ms") + WINDOW_MS - 1) <= F.col("watermark"), F.lit(False))
    ).drop("_prior_max")


def window_best(on_time: DataFrame) -> DataFrame:
    """Per company and window, the highest-priced tick; ties go to the earliest arrival."""
    rank = F.struct(
        F.col("price"),
        (-F.unix_micros("ts")).alias("_t"),
        (-F.col("partition")).alias("_p"),
        (-F.col("offset")).alias("_o"),
        F.col("time"),
        F.col("product"),
    )
    best = on_time.groupBy("company", "window_start_ms").agg(F.max(rank).alias("_b"))
    return best.select(
        "company",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + WINDOW_MS).alias("window_end"),
        F.col("_b.time").alias("time"),
        F.col("_b.product").alias("product"),
        F.col("_b.price").alias("price"),
        F.col("_b._t").alias("_neg_arrival"),
    )


LATE_COLUMNS = ["partition", "offset", "time", "company", "product", "price"]
BEST_COLUMNS = ["company", "window_start", "window_end", "time", "product", "price"]
