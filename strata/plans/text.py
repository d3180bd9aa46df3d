"""Text and JSON jobs over message and landed-response tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import jsontext, text
from strata.operators import adlog
from strata.plans.adprofile import RUN_DATE
from strata.sources.tables import read_table


def _topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_log").where(F.col("topic") == topic)


def regex_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse every run of whitespace in word lines to one space."""
    lines = _topic(spark, data_dir, "word_lines")
    return lines.select("partition", "offset", text.replace_all(F.col("value"), r"\s+", " ").alias("value"))


def regex_find_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number in each landed request path, left to right."""
    landed = read_table(spark, data_dir, "landed_json")
    return landed.select("source", "request", text.find_all(F.col("request"), "[0-9]+").alias("numbers"))


def normalize_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lines with CRLF and lone CR turned into LF."""
    lines = _topic(spark, data_dir, "word_lines")
    return lines.select("partition", "offset", text.normalize_newlines(F.col("value")).alias("value"))


def repair_json_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct attrs text with single-quoted dictionary syntax rewritten toward JSON."""
    attrs = read_table(spark, data_dir, "store_orders").select("attrs").where(F.col("attrs").isNotNull()).distinct()
    return attrs.select("attrs", jsontext.repair_json_quotes(F.col("attrs")).alias("repaired"))


def recase_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased keys of the ``ext`` object of one day's loaded requests."""
    day = adlog.loaded(read_table(spark, data_dir, "ad_log").where(F.col("file_day") == RUN_DATE), ["session_id", "ext"])
    return day.select("session_id", jsontext.recase_keys(F.col("ext")).alias("ext_lower"))


_FLOW = "struct<status string, nodes string>"
_NODES = "array<struct<id string, status string>>"


def flatten_flow_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per job node of each landed workflow status object, with the flow's status."""
    landed = read_table(spark, data_dir, "landed_json").where(F.col("source") == "flow_status")
    parsed = landed.select(
        "request",
        "fetched_at",
        "body",
        jsontext.whole_json("body", _FLOW).alias("b"),
    )
    objects = parsed.where(
        F.col("b").isNotNull() & adlog.looks_like_object(F.col("body"))
    )
    nodes = F.from_json(F.col("b.nodes"), _NODES)
    return objects.select(
        "request", "fetched_at", F.col("b.status").alias("flow_status"), F.posexplode_outer(nodes).alias("pos", "node")
    ).select(
        "request",
        "fetched_at",
        "flow_status",
        "pos",
        F.col("node.id").alias("node_id"),
        F.col("node.status").alias("node_status"),
    )


# ---- the same results in plain SQL (DuckDB dialect), used to test the jobs ----

REGEX_REPLACE_SQL = """
SELECT "partition", "offset", regexp_replace(value, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS value
FROM topic_log WHERE topic = 'word_lines'
"""

REGEX_FIND_ALL_SQL = """
SELECT source, request, regexp_extract_all(request, '[0-9]+') AS numbers FROM landed_json
"""

NORMALIZE_NEWLINES_SQL = """
SELECT "partition", "offset", regexp_replace(value, '\\r\\n?', chr(10), 'g') AS value
FROM topic_log WHERE topic = 'word_lines'
"""

REPAIR_JSON_QUOTES_SQL = (
    "SELECT attrs, "
    + "".join("replace(" for _ in jsontext.QUOTE_REPAIRS)
    + "attrs"
    + "".join(
        ", '{}', '{}')".format(old.replace("'", "''"), new.replace("'", "''")) for old, new in jsontext.QUOTE_REPAIRS
    )
    + " AS repaired FROM (SELECT DISTINCT attrs FROM store_orders WHERE attrs IS NOT NULL)"
)

FLATTEN_FLOW_STATUS_SQL = """
WITH f AS (
  SELECT request, fetched_at, try(json(body)) AS j FROM landed_json WHERE source = 'flow_status'
), o AS (
  SELECT request, fetched_at, j, j->>'status' AS flow_status,
         CASE WHEN json_type(j->'nodes') = 'ARRAY' THEN json_array_length(j->'nodes') ELSE 0 END AS len
  FROM f WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), expanded AS (
  SELECT request, fetched_at, flow_status, CAST(unnest(range(CAST(len AS BIGINT))) AS INTEGER) AS pos, j FROM o WHERE len > 0
)
SELECT request, fetched_at, flow_status, pos,
       json_extract_string(j, '$.nodes[' || pos || '].id') AS node_id,
       json_extract_string(j, '$.nodes[' || pos || '].status') AS node_status
FROM expanded
UNION ALL
SELECT request, fetched_at, flow_status, NULL, NULL, NULL FROM o WHERE len = 0
"""
