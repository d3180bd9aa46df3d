"""Column-shaping jobs: select by name pattern, rename, and cast for export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions import columns as C
from strata.plans.adprofile import RUN_DATE
from strata.operators import adlog
from strata.sources.tables import read_table
from pyspark.sql import functions as F


def select_regex_columns(spark: SparkSession, data_dir: str, pattern: str = ".*(md5|sha1)") -> DataFrame:
    """The hashed-identifier columns of one day's loaded requests."""
    day = adlog.loaded(read_table(spark, data_dir, "ad_log").where(F.col("file_day") == RUN_DATE), [])
    return C.select_regex_columns(day, pattern)


def suffix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """store_orders with its actual and forecast columns renamed with the ``hist`` suffix."""
    return C.suffix_columns(read_table(spark, data_dir, "store_orders"), ["target_value", "pred"], "hist")


def stringify_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """store_orders with decimal and timestamp columns as text."""
    return C.stringify_by_type(read_table(spark, data_dir, "store_orders"), ["decimal(12,2)", "timestamp"])


def stringify_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """offset_store with 32-bit integer columns as text."""
    return C.stringify_ints(read_table(spark, data_dir, "offset_store"))


def normalize_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """key_changes with column types normalised for export to a local data-frame tool."""
    return C.normalize_export_types(read_table(spark, data_dir, "key_changes"))


# ---- the same results in plain SQL (DuckDB dialect), used to test the jobs ----

_HASHED = ", ".join(c for c in adlog.IDENTIFIERS if c.endswith(("md5", "sha1")))

SELECT_REGEX_COLUMNS_SQL = f"""
WITH good AS (
  SELECT file_day, j FROM (SELECT file_day, try(json(line)) AS j FROM ad_log) WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), loaded AS (
  SELECT {", ".join(f"j->>'{c}' AS {c}" for c in adlog.IDENTIFIERS)} FROM good
  WHERE file_day = '20260304' AND ({" OR ".join(f"(j->>'{c}') IS NOT NULL" for c in adlog.IDENTIFIERS)})
)
SELECT {_HASHED} FROM loaded
"""

SUFFIX_COLUMNS_SQL = """
SELECT store_id, slot, target_value AS target_value_hist, pred AS pred_hist, attrs FROM store_orders
"""

STRINGIFY_BY_TYPE_SQL = """
SELECT store_id, strftime(timezone('UTC', slot), '%Y-%m-%d %H:%M:%S') AS slot,
       CAST(target_value AS VARCHAR) AS target_value, CAST(pred AS VARCHAR) AS pred, attrs
FROM store_orders
"""

STRINGIFY_INTS_SQL = """
SELECT topic, CAST("partition" AS VARCHAR) AS "partition", groupid, "offset" FROM offset_store
"""

NORMALIZE_EXPORT_TYPES_SQL = """
SELECT CAST(seq AS BIGINT) AS seq, key, op, value, CAST(expire_seconds AS BIGINT) AS expire_seconds,
       strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS ts
FROM key_changes
"""
