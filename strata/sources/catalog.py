"""Warehouse (catalog) table reads and writes.

Writes are explicit about their mode: ``create`` replaces a table, ``insert``
appends by column position, ``auto`` creates or aligns by name, and
``partition_overwrite`` replaces only the partitions present in the input.
Unknown modes raise instead of silently writing nothing.
"""

from __future__ import annotations

import uuid
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, name: str, parent: str | None = None) -> str:
    """Create database ``name`` unless the catalog has it.

    With ``parent`` the new database gets a folder of its own below it, named
    afresh each time: a catalog that forgets its databases between sessions
    then never meets table folders left by an earlier run.
    """
    if not spark.catalog.databaseExists(name):
        where = f" LOCATION '{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}.db'" if parent else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    return name


def catalog_sql(spark: SparkSession, statement: str, args: dict | None = None) -> DataFrame:
    """Run a SQL statement over catalog tables, with named parameters when given."""
    return spark.sql(statement, args=args) if args else spark.sql(statement)


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set session settings for the duration of a block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def table_create(
    df: DataFrame, table: str, fmt: str = "parquet", partition_by: Sequence[str] = (), bucket_by: Sequence[str] = ()
) -> None:
    """Save ``df`` as a new catalog table, replacing one of the same name.

    With ``bucket_by`` the rows are stored by hash of the first of these columns, in as many buckets as a shuffle has
    partitions, and sorted by all of them: later joins and groupings need no shuffle, and repeated values little room.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer = writer.bucketBy(buckets, bucket_by[0]).sortBy(*bucket_by).option("compression", "zstd")
    writer.saveAsTable(table)


def table_insert(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or overwrite) into an existing table by column position, not by name."""
    df.write.insertInto(table, overwrite=overwrite)


def partition_overwrite(df: DataFrame, table: str) -> None:
    """Overwrite only the partitions of ``table`` that occur in ``df`` (by position).

    Dynamic overwrite is a session setting for ``insertInto``; it is switched on
    for this write only and the previous value restored afterwards.
    """
    spark = df.sparkSession
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        df.write.insertInto(table, overwrite=True)


def replace_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Replace the partition ``column = value`` of ``table`` by ``df``, also by no rows; creates an absent table."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        table_create(df, table, partition_by=[column])
        return
    view = f"replacing_{uuid.uuid4().hex}"
    df.select(*[f"`{c}`" for c in spark.table(table).columns if c != column]).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = '{value}') SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


_AUTO_MODES = {"append", "overwrite"}


def table_auto_write(
    df: DataFrame,
    table: str,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Create ``table`` from ``df`` when absent; otherwise align to it by name and write.

    Columns are matched by name and reordered to the target; extra columns are
    dropped and a target column missing from ``df`` raises ``ValueError``.
    ``mode`` is ``append`` or ``overwrite``; an overwrite of a partitioned table
    replaces only the partitions present in ``df``.
    """
    if mode not in _AUTO_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {sorted(_AUTO_MODES)}")
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        table_create(df, table, fmt=fmt, partition_by=partition_by)
        return
    target = spark.table(table).columns
    missing = [c for c in target if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} of {table} are missing from the frame")
    aligned = df.select(*[f"`{c}`" for c in target])
    if mode == "overwrite":
        partition_overwrite(aligned, table)
    else:
        table_insert(aligned, table)
