"""The order stream: resume from stored offsets, running totals per province, offsets committed after output.

A stored offset is the next message to read for (topic, partition, group).
Partitions with a stored offset are read from it on; partitions without one
start at the latest position, so none of their existing messages are read.
Per micro-batch the job writes the batch's province partials, its rejected
messages, each keyed by batch id, so a replay replaces rather than repeats.
Last, it commits the next offset per partition to the offset table, from which
a new run resumes.  Totals are the sum of all batch partials.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import java_trim, split_fields
from strata.operators.joins import broadcast_if_small
from strata.plans.workspace import path_exists
from strata.streaming.batches import read_compacted, run_until_caught_up, write_batch
from strata.streaming.offsets import OFFSET_KEY, OffsetTable, positions

_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_orders(messages: DataFrame) -> DataFrame:
    """``orderId,provinceId,orderPrice`` to ``(province_id, price)``; ``valid`` marks the usable ones."""
    f = split_fields(F.col("value"))
    ok = F.col("value").isNotNull() & (F.size(f) == 3) & f[1].rlike(_INT) & f[2].rlike(_DECIMAL)
    return messages.select(
        "*",
        F.when(ok, f[1].try_cast("bigint")).alias("province_id"),
        F.when(ok, f[2].try_cast("double")).alias("price"),
    ).withColumn("valid", ok & F.col("province_id").isNotNull() & F.col("price").isNotNull())


def rejects_by_reason(messages: DataFrame) -> DataFrame:
    """``(partition, reason, rejected)``: the order messages that :func:`parse_orders` marks unusable, by what is wrong first."""
    f = split_fields(F.col("value"))
    reason = (
        F.when(F.col("value").isNull() | (java_trim(F.col("value")) == ""), "blank")
        .when(F.size(f) != 3, "field_count")
        .when(~f[1].rlike(_INT) | f[1].try_cast("bigint").isNull(), "bad_province_id")
        .otherwise("bad_price")
    )
    rejected = parse_orders(messages).where(~F.coalesce("valid", F.lit(False)))
    return rejected.groupBy("partition", reason.alias("reason")).agg(F.count("*").alias("rejected"))


def resume_filter(messages: DataFrame, stored: DataFrame, topic: str, group: str) -> DataFrame:
    """Messages at or after the stored offset of their partition; partitions without one read nothing yet."""
    starts = stored.where(
        (F.col("topic") == topic) & (F.col("groupid") == group) & F.col("offset").isNotNull()
    ).select(F.col("partition").alias("_p"), F.col("offset").alias("_start"))
    starts = broadcast_if_small(starts.groupBy("_p").agg(F.max("_start").alias("_start")))
    mine = messages.where(F.col("topic") == topic)
    return mine.join(starts, (mine["partition"] == starts["_p"]) & (mine["offset"] >= starts["_start"])).drop("_p", "_start")


def run_order_totals(
    stream: DataFrame,
    offsets: OffsetTable,
    topic: str,
    group: str,
    root: str,
    checkpoint: str,
    every_seconds: int | None = None,
    found: DataFrame | None = None,
):
    """Run the order stream from the group's offsets in the table, and commit to it after every batch's output.

    Without ``every_seconds`` it processes what is available and stops; with it
    (3 seconds in the original job) it keeps running on that trigger.
    ``found`` holds the messages that are there at the start: partitions without a stored offset then
    start after the last of them, and all partitions are committed, read or not.

    The places where a run starts are written down under ``root``, as a restart from ``checkpoint`` has to
    take the same messages for a batch that was cut off, although its offsets may be committed by now.
    """
    spark = stream.sparkSession
    if not path_exists(spark, f"{root}/starts/_SUCCESS"):
        starts = offsets.rows().where((F.col("topic") == topic) & (F.col("groupid") == group))
        if found is not None:
            asked = starts.select("topic", "partition", "groupid", "offset").unionByName(
                spark.createDataFrame([(topic, group)], "topic string, groupid string"), allowMissingColumns=True
            )
            starts = positions(found.where(F.col("topic") == topic), asked).withColumnRenamed("start_offset", "offset")
        starts.select(*OFFSET_KEY, "offset").write.mode("overwrite").parquet(f"{root}/starts")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_orders(batch).persist()
        try:
            partials = parsed.where("valid").groupBy("partition", "province_id").agg(
                F.sum("price").alias("total_price"), F.count(F.lit(1)).alias("orders")
            )
            write_batch(partials, f"{root}/totals", batch_id)
            write_batch(parsed.where(~F.col("valid")).select("topic", "partition", "offset", "value"), f"{root}/rejected", batch_id)
            # offsets last, after the output: the next offset to read per partition seen in this batch
            offsets.commit(group, parsed.select("topic", "partition", (F.col("offset") + 1).alias("offset")))
        finally:
            parsed.unpersist()

    starts = spark.read.parquet(f"{root}/starts")
    query = run_until_caught_up(resume_filter(stream, starts, topic, group), process, checkpoint, every_seconds=every_seconds)
    if found is not None and not every_seconds:
        offsets.commit(group, found.where(F.col("topic") == topic).select("topic", "partition", (F.col("offset") + 1).alias("offset")))
    return query


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running order total and count per province, over every batch written so far."""
    parts = read_compacted(spark, f"{root}/totals", "partition int, province_id long, total_price double, orders long")
    return parts.groupBy("province_id").agg(
        F.sum("total_price").alias("total_price"), F.sum("orders").cast("bigint").alias("orders")
    )


def partition_totals(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Orders and their summed price per topic partition, over all batches of one or more runs."""
    schema = "partition int, province_id long, total_price double, orders long"
    parts = [read_compacted(spark, f"{root}/totals", schema).select("partition", "total_price", "orders") for root in roots]
    return reduce(DataFrame.unionByName, parts).groupBy("partition").agg(F.sum("orders").alias("orders"), F.sum("total_price").alias("total_price"))
