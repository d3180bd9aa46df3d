"""Message topics: write text messages to a Kafka topic, or land them in a folder.

With a broker address the messages go through Spark's Kafka sink; otherwise
they are appended to a folder with the columns of a message log
(``topic, key, value``), partitioned by topic, which the batch and streaming
file sources read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_messages(messages: DataFrame, topic: str, target: str, kafka_options: dict | None = None) -> None:
    """Write ``value`` (and ``key`` when present) of ``messages`` to ``topic``."""
    key = F.col("key").cast("string") if "key" in messages.columns else F.lit(None).cast("string")
    out = messages.select(key.alias("key"), F.col("value").cast("string").alias("value"))
    if kafka_options:
        out.write.format("kafka").options(**kafka_options).option("topic", topic).save()
        return
    out.withColumn("topic", F.lit(topic)).write.mode("append").partitionBy("topic").parquet(target)


def read_messages(spark, target: str, topic: str) -> DataFrame:
    """Messages landed in ``target`` for ``topic``."""
    return spark.read.parquet(target).where(F.col("topic") == topic)
