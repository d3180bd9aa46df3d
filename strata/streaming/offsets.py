"""Where consumer groups resume in message topics, and how much waits for them there.

An offset table has one row per topic, partition and group with the next offset to read.  A group without a
stored offset for a partition starts at the latest position: after the last message that is there.
"""

from __future__ import annotations

import json
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OFFSET_KEY = ["topic", "partition", "groupid"]
#: Messages in a block of neighbouring offsets, which are counted together.
BLOCK = 1024


class OffsetTable:
    """An offset table on shared storage that consumer groups update.

    The table starts with the rows it is created with.  A group's commit writes all rows of that group as their
    next version; readers take the newest complete version of every group, so they see all of a commit or none
    of it, and groups never touch one another's rows.  A group commits from one place at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")

    def create(self, rows: DataFrame) -> OffsetTable:
        """Write the stored ``rows`` that the table starts with."""
        rows.select(*OFFSET_KEY, "offset").write.parquet(f"{self._folder}/start")
        return self

    def _versions(self, pattern: str) -> dict[str, int]:
        """The newest version by group folder, of those in which ``pattern`` finds something."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/group-*/version-*{pattern}")
        newest: dict[str, int] = {}
        for status in path.getFileSystem(self._spark._jsc.hadoopConfiguration()).globStatus(path) or []:
            *_, group, version = status.getPath().toString().removesuffix(pattern).split("/")
            newest[group] = max(newest.get(group, 0), int(version.removeprefix("version-")))
        return newest

    def rows(self) -> DataFrame:
        """The table as it is now."""
        start = self._spark.read.parquet(f"{self._folder}/start")
        paths = [f"{self._folder}/{group}/version-{n}" for group, n in self._versions("/_SUCCESS").items()]
        if not paths:
            return start
        committed = self._spark.read.schema(start.schema).parquet(*paths)
        return start.join(committed.select("groupid").distinct(), "groupid", "left_anti").select(*start.columns).unionByName(committed)

    def commit(self, group: str, reached: DataFrame) -> None:
        """Store the next offsets ``(topic, partition, offset)`` of ``group``; none of them moves back."""
        new = reached.groupBy("topic", "partition").agg(F.max("offset").alias("new"))
        stored = self.rows().where(F.col("groupid") == group).groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
        merged = stored.join(new, ["topic", "partition"], "full_outer").withColumn("groupid", F.lit(group))
        folder = f"group-{sha256(group.encode()).hexdigest()[:32]}"
        version = self._versions("").get(folder, 0) + 1  # after a commit that was cut off, too
        merged.select(*OFFSET_KEY, F.greatest("offset", "new").alias("offset")).coalesce(1).write.parquet(f"{self._folder}/{folder}/version-{version}")


def positions(log: DataFrame, stored: DataFrame) -> DataFrame:
    """``(groupid, topic, partition, start_offset)`` for every partition of the topics that a group has a row for.

    A stored offset is taken as it is, even outside the messages that are there.
    """
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    saved = stored.groupBy(*OFFSET_KEY).agg(F.max("offset").alias("saved"))
    read = stored.select("groupid", "topic").distinct().join(ends, "topic")
    return read.join(saved, OFFSET_KEY, "left").select("groupid", "topic", "partition", F.coalesce("saved", "end").alias("start_offset"))


def starting_offsets_json(places: DataFrame) -> str:
    """The positions of one group as the ``startingOffsets`` option of a topic source, every partition listed."""
    found: dict[str, dict[str, int]] = {}
    for row in places.collect():  # a row for each partition of the group's topics
        found.setdefault(row["topic"], {})[str(row["partition"])] = row["start_offset"]
    return json.dumps(found, sort_keys=True)


def backlog(log: DataFrame, places: DataFrame, block: int = BLOCK) -> DataFrame:
    """``places`` with ``backlog``: the messages of the partition from the start offset on.

    Messages are counted once per block of neighbouring offsets.  A position needs the sum of the later blocks,
    and only the messages of its own block one by one; groups with one position share the answer.
    """
    key = ["topic", "partition", "block"]
    at = places.select("topic", "partition", "start_offset").distinct().withColumn("block", F.floor(F.col("start_offset") / block))
    messages = log.select("topic", "partition", "offset", F.floor(F.col("offset") / block).alias("block"))
    counts = messages.groupBy(*key).agg(F.count("*").alias("n")).unionByName(at.select(*key, F.lit(0).cast("long").alias("n")))
    later = counts.groupBy(*key).agg(F.sum("n").alias("n")).selectExpr(
        *key, "sum(n) OVER (PARTITION BY topic, partition ORDER BY block DESC) - n AS later"
    )
    own = at.join(messages, key).where("offset >= start_offset").groupBy("topic", "partition", "start_offset").agg(F.count("*").alias("own"))
    answers = at.join(later, key).join(own, ["topic", "partition", "start_offset"], "left")
    answers = answers.select("topic", "partition", "start_offset", (F.col("later") + F.coalesce("own", F.lit(0))).alias("backlog"))
    return places.join(answers, ["topic", "partition", "start_offset"])
