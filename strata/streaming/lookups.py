"""Lookups against a live count: each request gets the word's count as of the moment the request arrived.

Text lines and requests come in one stream of messages, in order of arrival.  A batch adds what its own lines
had counted up to a request to the totals of the batches before.  A request of the latest moment waits for
the next batch, because lines of the same moment may still come; so the cut between batches never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import split_fields, word_char_tokens
from strata.operators.joins import broadcast_if_small
from strata.operators.words import MALFORMED_MARK
from strata.plans.workspace import path_exists
from strata.streaming.batches import batch_path, read_batches, read_compacted, run_until_caught_up, write_batch

#: Arrivals of so many seconds are added up together before they are added one by one.
BLOCK_SECONDS = 60


def counted_upto(counts: DataFrame, asked: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``(word, ts, upto)``: the sum of ``n`` over the ``counts (word, ts, n)`` at or before each ``asked (word, ts)``.

    Prefix sums over the blocks of a word, and within each block: a common word is spread over its blocks.
    """
    events = counts.select("word", "ts", "n", F.lit(False).alias("asks")).unionByName(asked.select("word", "ts", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asks")))
    moments = events.groupBy("word", "ts").agg(F.sum("n").alias("n"), F.max("asks").alias("asks"))
    moments = moments.withColumn("block", F.floor(F.unix_seconds("ts") / block_seconds))
    blocks = moments.groupBy("word", "block").agg(F.sum("n").alias("whole")).selectExpr(
        "word", "block", "sum(whole) OVER (PARTITION BY word ORDER BY block) - whole AS before"
    )
    within = moments.selectExpr("*", "sum(n) OVER (PARTITION BY word, block ORDER BY ts) AS own").where("asks")
    return within.join(blocks, ["word", "block"]).select("word", "ts", (F.col("own") + F.col("before")).alias("upto"))


def _answer(word: Column, count: Column) -> Column:
    """The count as text, null for a word that was never seen, and a mark for a malformed request."""
    return F.when(word.isNull(), F.lit(MALFORMED_MARK)).when(count > 0, count.cast("string"))


def _requests(messages: DataFrame) -> DataFrame:
    fields = split_fields(F.col("value"))
    return messages.select("partition", "offset", "value", "ts", F.when(F.size(fields) == 2, fields[1]).alias("word"))


def run_live_lookups(stream: DataFrame, lines_topic: str, requests_topic: str, root: str, checkpoint: str, every_seconds: int | None = None):
    """Count the words of one topic and answer the requests of another, resuming from ``checkpoint``.

    With ``every_seconds`` the job keeps running on that trigger.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            lines = batch.where(F.col("topic") == lines_topic)
            counts = lines.select("ts", F.explode(word_char_tokens(F.col("value"))).alias("word")).groupBy("word", "ts").agg(F.count("*").alias("n"))
            requests = _requests(batch.where(F.col("topic") == requests_topic))
            waiting = batch_path(f"{root}/waiting", batch_id - 1)
            if path_exists(spark, waiting):
                requests = requests.unionByName(spark.read.schema(requests.schema).parquet(waiting))
            latest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
            waits = F.unix_micros("ts") >= F.lit(latest).cast("long")
            requests = requests.persist()
            ready = requests.where(~waits)
            asked = ready.where("word IS NOT NULL").select("word", "ts").distinct()
            words = broadcast_if_small(asked.select("word").distinct())
            earlier = word_totals(spark, root, batch_id).join(words, "word", "left_semi")
            upto = counted_upto(counts.join(words, "word", "left_semi"), asked)
            found = ready.join(upto, ["word", "ts"], "left").join(earlier, "word", "left")
            count = F.coalesce("upto", F.lit(0)) + F.coalesce("total", F.lit(0))
            write_batch(found.select("partition", "offset", "value", _answer(F.col("word"), count).alias("result")), f"{root}/answers", batch_id)
            write_batch(requests.where(waits), f"{root}/waiting", batch_id)
            write_batch(counts.groupBy("word").agg(F.sum("n").alias("n")), f"{root}/counts", batch_id)
            requests.unpersist()
        finally:
            batch.unpersist()

    return run_until_caught_up(stream, process, checkpoint, every_seconds=every_seconds)


def word_totals(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """``(word, total)`` over all batches, or those before one."""
    counts = read_compacted(spark, f"{root}/counts", "word string, n long")
    counts = counts if before is None else counts.where(F.col("batch_id") < before)
    return counts.groupBy("word").agg(F.sum("n").alias("total"))


def live_answers(spark: SparkSession, root: str) -> DataFrame:
    """``(partition, offset, value, result)`` of every request; those still waiting get the count as it stands."""
    answered = read_batches(spark, f"{root}/answers").select("partition", "offset", "value", "result")
    waiting = read_batches(spark, f"{root}/waiting")
    waiting = waiting.where(F.col("batch_id") == answered_upto(spark, root)).join(word_totals(spark, root), "word", "left")
    return answered.unionByName(waiting.select("partition", "offset", "value", _answer(F.col("word"), F.col("total")).alias("result")))


def answered_upto(spark: SparkSession, root: str) -> int:
    """The last batch that was finished: its counts are written last."""
    return read_batches(spark, f"{root}/counts").agg(F.max("batch_id")).first()[0]
