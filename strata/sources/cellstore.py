"""A stored table of versioned cells; a merge writes only the buckets of row keys that its log names.

All versions lie in one catalog table, partitioned by the bucket of the row key and by the load that wrote them.
A state of the store is a view that names the load which counts for each bucket.  A merge writes the touched
buckets anew and then creates the next view, or replaces the one it started from.  Readers therefore see all of a
merge or nothing of it, and as long as the view of the day before exists, a day can be merged again.

Loads that no view names any more can be dropped as partitions; the merge itself deletes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keyed import CELL, cell_changes, versions_after

COLUMNS = [*CELL, "version", "value"]


def create_store(spark: SparkSession, table: str, state: str, buckets: int) -> None:
    """Create the store ``table`` and the view ``state`` of it, which is empty.

    The number of ``buckets`` stays as it is.  A few hundred megabytes a bucket are a good size.
    """
    spark.sql(
        f"CREATE TABLE {table} (rowkey STRING, family STRING, qualifier STRING, version BIGINT, value STRING, bucket INT, load STRING) "
        "USING parquet PARTITIONED BY (bucket, load)"
    )
    _show(spark, table, state, ["none"] * buckets)


def _show(spark: SparkSession, table: str, state: str, loads: list[str]) -> None:
    """Let the view ``state`` show, of each bucket, the load at its place in ``loads``."""
    names = ",".join(loads)
    spark.sql(
        f"CREATE OR REPLACE VIEW {state} TBLPROPERTIES ('loads' = '{names}') AS "
        f"SELECT {', '.join(COLUMNS)}, bucket FROM {table} WHERE load = split('{names}', ',')[bucket]"
    )


def merge_cells(cell_log: DataFrame, table: str, before: str, after: str) -> DataFrame:
    """Apply puts and deletes to the state ``before`` and show the result as the state ``after``; returns the changes.

    Both names may be the same.  Puts may come late; a log with deletes must not reach back before the stored
    versions.  One merge of a store runs at a time.  The changes are those of :func:`cell_changes`; they
    stay as they are when later merges follow.  Rows that lack a part of the cell's name change nothing.
    """
    spark = cell_log.sparkSession
    cell_log = cell_log.dropna(subset=CELL)
    loads = spark.sql(f"SHOW TBLPROPERTIES {before} ('loads')").first()["value"].split(",")
    bucket = F.pmod(F.xxhash64("rowkey"), F.lit(len(loads))).cast("int")
    touched = [b for (b,) in cell_log.select(bucket).distinct().collect()]  # at most one row a bucket
    old = spark.table(before).where(F.col("bucket").isin(touched)).drop("bucket")
    load = uuid.uuid4().hex[:12]
    merged = versions_after(old, cell_log).select(*COLUMNS, bucket.alias("bucket"), F.lit(load).alias("load"))
    merged.hint("rebalance", "bucket").write.insertInto(table)
    _show(spark, table, after, [load if b in touched else current for b, current in enumerate(loads)])
    return cell_changes(old, spark.table(after).where(F.col("bucket").isin(touched)))


def stored_cells(spark: SparkSession, state: str) -> DataFrame:
    """All versions that a state holds."""
    return spark.table(state).select(*COLUMNS)
