"""The price window job over a whole landed topic: the same tagging the stream applies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table
from strata.streaming.offsets import backlog, positions
from strata.streaming.orders import rejects_by_reason
from strata.streaming.price import price_windows, window_corrections


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_log").where(F.col("topic") == "price_ticks")


def price_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and 3-second window the highest-priced on-time tick."""
    best, _ = price_windows(_ticks(spark, data_dir))
    return best


def late_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks whose window had already closed under the 2-second watermark."""
    _, late = price_windows(_ticks(spark, data_dir))
    return late


def price_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published window maxima that late ticks correct or complete."""
    return window_corrections(_ticks(spark, data_dir))


def order_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected order messages per topic partition and reason, to monitor the order feed."""
    return rejects_by_reason(read_table(spark, data_dir, "topic_log").where(F.col("topic") == "orders"))


def consumer_group_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each consumer group resumes in every partition of its topics, and how many messages wait there."""
    log = read_table(spark, data_dir, "topic_log").select("topic", "partition", "offset")
    found = backlog(log, positions(log, read_table(spark, data_dir, "offset_store")))
    return found.select("groupid", "topic", "partition", "start_offset", "backlog")


CONSUMER_GROUP_BACKLOG_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM topic_log GROUP BY ALL),
saved AS (SELECT topic, "partition", groupid, max("offset") AS s FROM offset_store GROUP BY ALL),
places AS (
  SELECT groupid, topic, "partition", coalesce(s, e) AS start_offset
  FROM (SELECT DISTINCT groupid, topic FROM offset_store) JOIN ends USING (topic) LEFT JOIN saved USING (topic, "partition", groupid)
)
SELECT p.*, (SELECT count(*) FROM topic_log t WHERE t.topic = p.topic AND t."partition" = p."partition" AND t."offset" >= p.start_offset) AS backlog
FROM places p
"""

ORDER_REJECTS_BY_REASON_SQL = """
WITH t AS (
  SELECT "partition", regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS v
  FROM topic_log WHERE topic = 'orders'
), f AS (SELECT "partition", v, string_split(regexp_replace(v, ',+$', ''), ',') AS f FROM t),
r AS (
  SELECT "partition", CASE
    WHEN v IS NULL OR v = '' THEN 'blank'
    WHEN len(f) <> 3 THEN 'field_count'
    WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') THEN 'bad_province_id'
    WHEN NOT regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 'bad_price' END AS reason
  FROM f
)
SELECT "partition", reason, count(*) AS rejected FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

TAGGED_TICKS_SQL = """
WITH t AS (
  SELECT "partition", "offset", ts,
         string_split(regexp_replace(regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ',+$', ''), ',') AS f
  FROM topic_log WHERE topic = 'price_ticks' AND value IS NOT NULL
), v AS (
  SELECT "partition", "offset", ts, CAST(f[1] AS BIGINT) AS time, f[2] AS company, f[3] AS product,
         CAST(f[4] AS DOUBLE) AS price
  FROM t
  WHERE len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
), w AS (
  SELECT *, max(time) OVER (ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm,
         CAST(floor(time / 3000) * 3000 AS BIGINT) AS ws
  FROM v
), tagged AS (
  SELECT *, coalesce(ws + 3000 - 1 <= wm, false) AS late FROM w
)"""

PRICE_WINDOW_MAX_SQL = TAGGED_TICKS_SQL + """
SELECT company, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       arg_max(time, (price, -epoch_us(ts), -"partition", -"offset")) AS time,
       arg_max(product, (price, -epoch_us(ts), -"partition", -"offset")) AS product,
       max(price) AS price
FROM tagged WHERE NOT late GROUP BY company, ws
"""

LATE_PRICE_ROWS_SQL = TAGGED_TICKS_SQL + """
SELECT "partition", "offset", time, company, product, price FROM tagged WHERE late
"""

PRICE_WINDOW_CORRECTIONS_SQL = TAGGED_TICKS_SQL + """
SELECT company, make_timestamp(ws * 1000) AS window_start,
       arg_max(time, (price, -epoch_us(ts), -"partition", -"offset")) AS time,
       arg_max(product, (price, -epoch_us(ts), -"partition", -"offset")) AS product,
       max(price) AS price, max(price) FILTER (WHERE NOT late) AS published_price
FROM tagged GROUP BY company, ws HAVING published_price IS NULL OR max(price) > published_price
"""
