"""Keyed store jobs: a versioned wide-column store and an expiring key-value store."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import keyed
from strata.plans.workspace import work_root
from strata.sources.catalog import ensure_database, replace_partition, table_auto_write
from strata.sources.cellstore import create_store, merge_cells
from strata.sources.tables import read_table

DATABASE = "cellstore"
# Instant at which the key-value store is read.
AS_OF = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)


def store_database(spark: SparkSession) -> str:
    """The catalog database holding the cell store, created on first use."""
    return ensure_database(spark, DATABASE, work_root(spark))


def write_store(cells: DataFrame, table: str) -> DataFrame:
    """Write a store state into ``table`` (created when missing, replaced otherwise) and read it back."""
    table_auto_write(cells, table, mode="overwrite")
    return cells.sparkSession.table(table)


def cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cell puts to an empty store table; the newest version of each cell wins.

    Every run has a table of its own, so a later run doesn't change what an earlier one returned.
    """
    cells = keyed.cell_upsert(read_table(spark, data_dir, "cell_log"))
    return write_store(cells, f"{store_database(spark)}.cells_{uuid.uuid4().hex[:12]}")


def cell_delete_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay puts and deletes; a delete uncovers the previous version of a cell."""
    return keyed.replay_with_deletes(read_table(spark, data_dir, "cell_log"))


def cell_daily_changes(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Apply each day's puts and deletes to the stored cells, and list what the day added, changed or removed.

    A day writes only the buckets of row keys that it touches.  Every day has a state of its own, older versions
    included, built on the one of the day before; so a day can be run again.  A day is the UTC date of a row's version.
    """
    store = f"{store_database(spark)}.versions_{uuid.uuid4().hex[:12]}"
    day = F.date_from_unix_date(F.floor(F.col("version") / 86_400_000).cast("int"))
    log = read_table(spark, data_dir, "cell_log")
    before = f"{store}_none"
    create_store(spark, store, before, buckets)
    spark.sql(
        f"CREATE TABLE {store}_changes (rowkey STRING, family STRING, qualifier STRING, change STRING, value STRING, version BIGINT, day STRING) "
        "USING parquet PARTITIONED BY (day)"
    )
    for (date,) in sorted(log.select(day).distinct().collect()):  # one row a day
        after = f"{store}_{date:%Y%m%d}"
        changes = merge_cells(log.where(day == F.lit(date)), store, before, after)
        replace_partition(changes.withColumn("day", F.lit(str(date))), f"{store}_changes", "day", str(date))
        before = after
    return spark.table(f"{store}_changes").select(F.col("day").cast("date").alias("day"), *keyed.CELL, "change", "value", "version")


def latest_state_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys alive at ``AS_OF`` with their values, set times and expiries."""
    return keyed.keys_alive_at(read_table(spark, data_dir, "key_changes"), AS_OF)


def keys_alive_sql(as_of: str) -> str:
    """The keys alive at ``as_of`` (a UTC 'yyyy-MM-dd HH:mm:ss' text) in plain SQL (DuckDB dialect)."""
    at = f"TIMESTAMPTZ '{as_of}+00'"
    return f"""
WITH upto AS (SELECT * FROM key_changes WHERE ts <= {at}),
last_sd AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn
  FROM upto WHERE op IN ('set', 'del')
),
live AS (
  SELECT key, value, ts AS set_at, seq AS set_seq,
         CASE WHEN expire_seconds > 0 THEN ts + to_seconds(expire_seconds) END AS set_exp
  FROM last_sd WHERE rn = 1 AND op = 'set'
),
trail AS (
  SELECT u.key, u.ts, u.seq, u.ts + to_seconds(u.expire_seconds) AS new_exp, l.set_exp
  FROM upto u JOIN live l ON u.key = l.key
  WHERE u.op = 'expire' AND u.expire_seconds IS NOT NULL
    AND (u.ts > l.set_at OR (u.ts = l.set_at AND u.seq > l.set_seq))
),
chain AS (
  SELECT key, ts, new_exp,
         coalesce(lag(new_exp) OVER (PARTITION BY key ORDER BY ts, seq), set_exp) AS prev,
         row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn_desc
  FROM trail
),
agg AS (
  SELECT key, bool_and(prev IS NULL OR prev > ts) AS all_ok, max(new_exp) FILTER (WHERE rn_desc = 1) AS last_exp
  FROM chain GROUP BY key
),
state AS (
  SELECT l.key, l.value, l.set_at, CASE WHEN a.key IS NULL THEN l.set_exp ELSE a.last_exp END AS expires_at,
         coalesce(a.all_ok, true) AS ok
  FROM live l LEFT JOIN agg a ON l.key = a.key
)
SELECT key, value, set_at, expires_at FROM state WHERE ok AND (expires_at IS NULL OR expires_at > {at})
"""


LATEST_STATE_WITH_EXPIRY_SQL = keys_alive_sql("2026-03-06 00:00:00")


# ---- the cell store in plain SQL (DuckDB dialect); table order is the scan order ----

ORDERED_LOG = "ordered AS (SELECT *, row_number() OVER () AS rn FROM cell_log)"

CELL_UPSERT_SQL = f"""
WITH {ORDERED_LOG},
ranked AS (
  SELECT rowkey, family, qualifier, value, version,
         row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY version DESC, rn DESC) AS k
  FROM ordered WHERE op = 'put' AND value IS NOT NULL
)
SELECT rowkey, family, qualifier, value, version FROM ranked WHERE k = 1
"""

CELL_DELETE_LATEST_SQL = f"""
WITH {ORDERED_LOG},
ev AS (
  SELECT rowkey, family, qualifier, value, version, rn, op = 'put' AS is_put
  FROM ordered WHERE op = 'delete' OR (op = 'put' AND value IS NOT NULL)
),
marked AS (
  SELECT *,
    lag(is_put) OVER w AS prev_put, lag(version) OVER w AS prev_version,
    lead(is_put) OVER w AS next_put, lead(version) OVER w AS next_version
  FROM ev WINDOW w AS (PARTITION BY rowkey, family, qualifier ORDER BY version, rn)
),
steps AS (
  SELECT *,
    is_put AND NOT (coalesce(next_put, false) AND next_version = version) AS push_here,
    CASE WHEN is_put AND NOT (coalesce(prev_put, false) AND prev_version = version) THEN 1
         WHEN NOT is_put THEN -1 ELSE 0 END AS step
  FROM marked
),
levels AS (
  SELECT *, sum(step) OVER (PARTITION BY rowkey, family, qualifier ORDER BY version, rn
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lvl
  FROM steps
),
after AS (
  SELECT *, min(lvl) OVER (PARTITION BY rowkey, family, qualifier ORDER BY version, rn
                           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS low_after
  FROM levels
),
survivors AS (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY version DESC, rn DESC) AS k
  FROM after WHERE push_here AND (low_after IS NULL OR low_after >= lvl)
)
SELECT rowkey, family, qualifier, value, version FROM survivors WHERE k = 1
"""
