"""Forecast reporting jobs over the ``store_orders`` table.

Each job takes a session and the folder holding the data set, and returns a
lazy DataFrame.  The SQL constants state the same results in plain SQL over
tables registered under their own names; the test-suite checks the jobs
against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import forecast
from strata.sources.tables import read_table


def daily_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and UTC day: actual and absolute-error sums and 1 - WMAPE."""
    return forecast.daily_accuracy(read_table(spark, data_dir, "store_orders"))


def forecast_store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stores of each day by forecast accuracy, lowest first, to direct reviews to the worst forecasts."""
    return forecast.ranked_by_accuracy(daily_forecast_accuracy(spark, data_dir))


def forecast_accuracy_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per store condition, such as weather or promotions, to see where the forecast fails."""
    return forecast.accuracy_by_attribute(read_table(spark, data_dir, "store_orders"))


def point_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecast row: absolute error and unclamped point accuracy."""
    return forecast.with_point_accuracy(read_table(spark, data_dir, "store_orders"))


# Exact half-up rounding of n/d to hundredths with integers: sign(n) * ((200|n| + d) // (2d)).
DAILY_FORECAST_ACCURACY_SQL = """
WITH rows AS (
  SELECT DISTINCT store_id, slot, target_value, pred, attrs FROM store_orders
  WHERE target_value IS NOT NULL AND pred IS NOT NULL
), sums AS (
  SELECT store_id, CAST(timezone('UTC', slot) AS DATE) AS day,
         CAST(sum(target_value) AS DECIMAL(22,2)) AS actual_sum,
         CAST(sum(abs(target_value - pred)) AS DECIMAL(22,2)) AS abs_error_sum
  FROM rows GROUP BY 1, 2
), parts AS (
  SELECT *, CAST((actual_sum - abs_error_sum) * 100 AS HUGEINT) * (CASE WHEN actual_sum < 0 THEN -1 ELSE 1 END) AS n,
            CAST(abs(actual_sum) * 100 AS HUGEINT) AS d
  FROM sums
)
SELECT store_id, day, actual_sum, abs_error_sum,
       CASE WHEN d = 0 THEN NULL
            ELSE CAST(CAST(sign(n) * ((200 * abs(n) + d) // (2 * d)) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) END AS accuracy
FROM parts
"""

FORECAST_STORE_RANKING_SQL = f"""
SELECT day, CAST(rank() OVER (PARTITION BY day ORDER BY accuracy) AS INTEGER) AS rank, store_id, accuracy
FROM ({DAILY_FORECAST_ACCURACY_SQL}) WHERE accuracy IS NOT NULL
"""

POINT_ACCURACY_SQL = """
WITH parts AS (
  SELECT store_id, slot, CAST(abs(target_value - pred) AS DECIMAL(13,2)) AS abs_error,
         CAST((target_value - abs(target_value - pred)) * 100 AS HUGEINT) * (CASE WHEN target_value < 0 THEN -1 ELSE 1 END) AS n,
         CAST(abs(target_value) * 100 AS HUGEINT) AS d
  FROM store_orders
)
SELECT store_id, slot, abs_error,
       CASE WHEN d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * ((200 * abs(n) + d) // (2 * d)) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) END AS accuracy
FROM parts
"""


# First instant of the forecast day; training uses only slots before it.
FORECAST_DAY = "2026-03-08 00:00:00+00:00"


def store_slot_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every half hour of ``FORECAST_DAY`` per store from earlier slots."""
    import datetime as dt

    start = dt.datetime.fromisoformat(FORECAST_DAY)
    return forecast.seasonal_slot_forecast(read_table(spark, data_dir, "store_orders"), start)
