"""Calendar jobs: parsing dates, period bounds and cutting ranges into periods.

Each works on whole columns of the raw tables: the distinct date texts of a
table, or per-key date ranges.  Date texts are parsed with their own format,
and results are written back in the format each job promises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import dates as D
from strata.operators import adlog
from strata.sources.tables import read_table

INPUT_FORMAT = "yyyy-MM-dd"


def _slot_day_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct UTC dates of ``store_orders.slot`` as ``yyyy-MM-dd`` text ``s``."""
    orders = read_table(spark, data_dir, "store_orders")
    return orders.select(D.utc_date(F.col("slot")).cast("string").alias("s")).where(F.col("s").isNotNull()).distinct()


def _parsed(s: str = "s"):
    return F.try_to_date(F.col(s), INPUT_FORMAT)


def parse_compact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct tag day parsed as ``yyyyMMdd``; invalid dates give null."""
    days = read_table(spark, data_dir, "tag_history").select("tag_day").distinct()
    return days.select("tag_day", D.parse_compact_date(F.col("tag_day")).alias("day"))


def local_date_to_utc(spark: SparkSession, data_dir: str, zone: str = "CST") -> DataFrame:
    """Per distinct request time text: its local date and the UTC instant of that local midnight."""
    parsed = adlog.parse(read_table(spark, data_dir, "ad_log"), ["req_time"])
    times = parsed.where(~F.col("malformed") & F.col("req_time").isNotNull()).select("req_time").distinct()
    day = D.parse_date_prefix(F.col("req_time"), INPUT_FORMAT)
    return times.select("req_time", day.alias("local_day")).select(
        "req_time", "local_day", D.local_midnight_utc(F.col("local_day"), zone).alias("utc_midnight")
    )


def infer_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guess the format of every date text found in tag_history and ad_log file days."""
    tag_days = read_table(spark, data_dir, "tag_history").select(F.col("tag_day").alias("text"))
    d = read_table(spark, data_dir, "ad_log").select("file_day").distinct()
    fd = F.col("file_day")
    variants = d.select(
        F.explode(
            F.array(
                fd,
                F.substring(fd, 1, 4),
                F.substring(fd, 1, 6),
                F.concat_ws("-", F.substring(fd, 1, 4), F.substring(fd, 5, 2)),
                F.concat_ws("-", F.substring(fd, 1, 4), F.substring(fd, 5, 2), F.substring(fd, 7, 2)),
            )
        ).alias("text")
    )
    texts = tag_days.unionByName(variants).where(F.col("text").isNotNull()).distinct()
    return texts.select("text", D.infer_date_format(F.col("text")).alias("format"))


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day of the month of each slot date, as ``yyyyMMdd``."""
    s = _slot_day_texts(spark, data_dir)
    return s.select(
        "s", D.compact(D.month_start(_parsed())).alias("month_start"), D.compact(D.month_end(_parsed())).alias("month_end")
    )


def week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday and Sunday of the week of each slot date, in the input format."""
    s = _slot_day_texts(spark, data_dir)
    return s.select(
        "s",
        F.date_format(D.week_start(_parsed()), INPUT_FORMAT).alias("week_start"),
        F.date_format(D.week_end(_parsed()), INPUT_FORMAT).alias("week_end"),
    )


def shift_days(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each slot date plus ``n`` days, in the input format."""
    s = _slot_day_texts(spark, data_dir)
    return s.select("s", F.date_format(D.shift_days(_parsed(), n), INPUT_FORMAT).alias("shifted"))


def trailing_weeks_start(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Start of the ``n``-week period ending on each slot date."""
    s = _slot_day_texts(spark, data_dir)
    return s.select("s", F.date_format(D.trailing_weeks_start(_parsed(), n), INPUT_FORMAT).alias("start"))


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, its first and last slot dates and the signed days between them."""
    orders = read_table(spark, data_dir, "store_orders")
    spans = orders.groupBy("store_id").agg(
        F.min(D.utc_date(F.col("slot"))).alias("first_day"), F.max(D.utc_date(F.col("slot"))).alias("last_day")
    )
    return spans.select(
        "store_id",
        "first_day",
        "last_day",
        D.days_between(F.col("first_day"), F.col("last_day")).alias("days_back"),
        D.days_between(F.col("last_day"), F.col("first_day")).alias("days_fwd"),
    )


def _request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app id: smallest and largest date of valid request times on well-formed lines."""
    parsed = adlog.parse(read_table(spark, data_dir, "ad_log"), ["app_id", "req_time"])
    ok = parsed.where(~F.col("malformed") & adlog.valid_req_time(F.col("req_time")))
    day = F.try_to_date(F.substring("req_time", 1, 10), INPUT_FORMAT)
    return ok.groupBy("app_id").agg(F.min(day).alias("lo"), F.max(day).alias("hi"))


def split_range_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's request-date range cut into calendar-month pieces."""
    r = _request_ranges(spark, data_dir)
    lo, hi = F.col("lo"), F.col("hi")
    pieces = r.select("app_id", "lo", "hi", F.explode(D.month_pieces(lo, hi)).alias("m"))
    return pieces.select(
        "app_id",
        D.compact(F.greatest(lo, F.col("m"))).alias("piece_start"),
        D.compact(F.least(hi, F.last_day("m"))).alias("piece_end"),
    )


def split_range_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's request-date range cut into Monday-to-Sunday pieces."""
    r = _request_ranges(spark, data_dir)
    lo, hi = F.col("lo"), F.col("hi")
    pieces = r.select("app_id", "lo", "hi", F.explode(D.week_pieces(lo, hi)).alias("w"))
    return pieces.select(
        "app_id",
        D.compact(F.greatest(lo, F.col("w"))).alias("piece_start"),
        D.compact(F.least(hi, F.date_add("w", 6))).alias("piece_end"),
    )


# ---- the same results in plain SQL (DuckDB dialect), used to test the jobs ----

_SLOT_DAYS = "(SELECT DISTINCT CAST(timezone('UTC', slot) AS DATE) AS d FROM store_orders WHERE slot IS NOT NULL)"

PARSE_COMPACT_DATES_SQL = """
SELECT tag_day, CAST(try_strptime(substr(tag_day, 1, 8), '%Y%m%d') AS DATE) AS day
FROM (SELECT DISTINCT tag_day FROM tag_history)
"""

MONTH_BOUNDS_SQL = f"""
SELECT strftime(d, '%Y-%m-%d') AS s, strftime(date_trunc('month', d), '%Y%m%d') AS month_start,
       strftime(last_day(d), '%Y%m%d') AS month_end
FROM {_SLOT_DAYS}
"""

WEEK_BOUNDS_SQL = f"""
SELECT strftime(d, '%Y-%m-%d') AS s, strftime(date_trunc('week', d), '%Y-%m-%d') AS week_start,
       strftime(date_trunc('week', d) + INTERVAL 6 DAY, '%Y-%m-%d') AS week_end
FROM {_SLOT_DAYS}
"""

SHIFT_DAYS_SQL = f"""
SELECT strftime(d, '%Y-%m-%d') AS s, strftime(d + INTERVAL 2 DAY, '%Y-%m-%d') AS shifted FROM {_SLOT_DAYS}
"""

TRAILING_WEEKS_START_SQL = f"""
SELECT strftime(d, '%Y-%m-%d') AS s, strftime(d - INTERVAL 13 DAY, '%Y-%m-%d') AS start FROM {_SLOT_DAYS}
"""

DAYS_BETWEEN_SQL = """
WITH spans AS (
  SELECT store_id, min(CAST(timezone('UTC', slot) AS DATE)) AS first_day, max(CAST(timezone('UTC', slot) AS DATE)) AS last_day
  FROM store_orders GROUP BY store_id
)
SELECT store_id, first_day, last_day, CAST(last_day - first_day AS INTEGER) AS days_back,
       CAST(first_day - last_day AS INTEGER) AS days_fwd
FROM spans
"""

_GOOD_LINES = """
good AS (
  SELECT j FROM (SELECT try(json(line)) AS j FROM ad_log) WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)"""

LOCAL_DATE_TO_UTC_SQL = f"""
WITH {_GOOD_LINES},
t AS (SELECT DISTINCT j->>'req_time' AS req_time FROM good WHERE j->>'req_time' IS NOT NULL),
d AS (SELECT req_time, CAST(try_strptime(substr(req_time, 1, 10), '%Y-%m-%d') AS DATE) AS local_day FROM t)
SELECT req_time, local_day, timezone('America/Chicago', CAST(local_day AS TIMESTAMP)) AS utc_midnight FROM d
"""

INFER_DATE_FORMAT_SQL = """
WITH days AS (SELECT DISTINCT file_day AS d FROM ad_log),
texts AS (
  SELECT tag_day AS text FROM tag_history
  UNION SELECT d FROM days UNION SELECT substr(d, 1, 4) FROM days UNION SELECT substr(d, 1, 6) FROM days
  UNION SELECT substr(d, 1, 4) || '-' || substr(d, 5, 2) FROM days
  UNION SELECT substr(d, 1, 4) || '-' || substr(d, 5, 2) || '-' || substr(d, 7, 2) FROM days
), n AS (SELECT DISTINCT text, length(regexp_replace(text, '[^0-9]', '', 'g')) AS k FROM texts WHERE text IS NOT NULL)
SELECT text, CASE WHEN k <= 4 THEN '%Y' WHEN k <= 6 THEN '%Y%m' WHEN k <= 8 THEN '%Y%m%d' ELSE '' END AS format FROM n
"""

_RANGES = f"""
WITH {_GOOD_LINES},
ranges AS (
  SELECT j->>'app_id' AS app_id, min(CAST(strptime(j->>'req_time', '%Y-%m-%d %H:%M:%S') AS DATE)) AS lo,
         max(CAST(strptime(j->>'req_time', '%Y-%m-%d %H:%M:%S') AS DATE)) AS hi
  FROM good
  WHERE regexp_full_match(j->>'req_time', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(j->>'req_time', '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1
)"""

SPLIT_RANGE_BY_MONTH_SQL = f"""{_RANGES},
pieces AS (
  SELECT app_id, lo, hi, CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM ranges WHERE lo <= hi
)
SELECT app_id, strftime(greatest(lo, m), '%Y%m%d') AS piece_start, strftime(least(hi, last_day(m)), '%Y%m%d') AS piece_end
FROM pieces
"""

SPLIT_RANGE_BY_WEEK_SQL = f"""{_RANGES},
pieces AS (
  SELECT app_id, lo, hi, CAST(unnest(generate_series(date_trunc('week', lo), date_trunc('week', hi), INTERVAL 7 DAY)) AS DATE) AS w
  FROM ranges WHERE lo <= hi
)
SELECT app_id, strftime(greatest(lo, w), '%Y%m%d') AS piece_start,
       strftime(least(hi, CAST(w + INTERVAL 6 DAY AS DATE)), '%Y%m%d') AS piece_end
FROM pieces
"""
