"""Exactly-once micro-batch plumbing for streaming jobs.

Each job processes its micro-batches in ``foreachBatch`` and writes what a
batch produces to a folder partition named by the batch id, replacing that
partition when a batch is replayed after a failure.  Readers combine the
partitions (latest row per key, or a sum of per-batch partials), so a replay
never duplicates and a restart on the same checkpoint never skips: the
checkpoint records which input files each batch id covered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.workspace import WorkTables, path_exists


def batch_path(root: str, batch_id: int) -> str:
    """Folder holding the output of one micro-batch."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as the output of ``batch_id`` under ``root``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batch outputs under ``root``, with their ``batch_id``; empty when nothing was written."""
    if schema is not None and not path_exists(spark, root):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.option("basePath", root).parquet(root)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "batch_id") -> DataFrame:
    """The row with the highest ``order`` per key (each batch writes a key at most once)."""
    cols = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in cols if c != order])).alias("_b")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def run_until_caught_up(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Run ``process`` on each micro-batch; resumes from ``checkpoint``.

    By default everything available now is processed and the query stops.
    With ``every_seconds`` it keeps running with a processing-time trigger and
    the running query is returned.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=f"{every_seconds} seconds") if every_seconds else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if every_seconds:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def exclusive_running_max(df: DataFrame, value: str, order: Sequence[str], tables: WorkTables, parts: int | None = None) -> DataFrame:
    """Add ``_prior_max``: the largest ``value`` among rows strictly before each row in ``order``.

    Rows are dealt by range of ``order`` and written as table ``ranges`` of ``tables``, so no task gets more than
    its share, however many rows one moment has.  Each range runs its own window, and takes over the largest
    value of the ranges before it: one number a range.
    """
    ranges = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    ranges = tables.save(ranges.withColumn("_range", F.spark_partition_id()), "ranges")
    largest = ranges.groupBy("_range").agg(F.max(value).alias("_most"))
    before = largest.selectExpr("_range", "max(_most) OVER (ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _carry")
    earlier = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = ranges.withColumn("_own", F.max(value).over(earlier))
    # as many rows as the shuffle has partitions
    return own.join(F.broadcast(before), "_range").withColumn("_prior_max", F.greatest("_own", "_carry")).drop("_range", "_own", "_carry")


_SNAPSHOTS = "_snapshots"


def _latest_snapshot(spark: SparkSession, root: str) -> int | None:
    marks = f"{root.rstrip('/')}/{_SNAPSHOTS}"
    if not path_exists(spark, marks):
        return None
    # one scalar: the newest snapshot
    return spark.read.parquet(marks).agg(F.max("upto")).collect()[0][0]


def read_compacted(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Batch outputs under ``root`` as readers need them: the newest snapshot plus the batches after it.

    Snapshot rows carry the snapshot's batch id, so "latest per key" and "sum"
    readers work unchanged; batches folded into the snapshot are not read.
    """
    batches = read_batches(spark, root, schema)
    upto = _latest_snapshot(spark, root)
    if upto is None:
        return batches
    snap = spark.read.parquet(f"{root.rstrip('/')}/{_SNAPSHOTS}/upto={upto}").withColumn(
        "batch_id", F.lit(upto).cast(batches.schema["batch_id"].dataType)
    )
    return snap.unionByName(batches.where(F.col("batch_id") > upto))


def compact(spark: SparkSession, root: str, fold: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold everything readable under ``root`` into a snapshot; returns the last batch id it covers.

    ``fold`` turns the readable rows (with ``batch_id``) into rows of the batch
    output's shape: the latest row per key for upserted stores, summed
    partials for running totals.  Old batch folders stay where they are; they
    are simply no longer read.  Safe while the stream runs: batches written
    later have higher ids and are read on top of the snapshot.
    """
    current = read_compacted(spark, root)
    upto = current.agg(F.max("batch_id")).collect()[0][0]
    if upto is None:
        return None
    folded = fold(current.where(F.col("batch_id") <= upto))
    folded.drop("batch_id").write.mode("overwrite").parquet(f"{root.rstrip('/')}/{_SNAPSHOTS}/upto={upto}")
    return upto
