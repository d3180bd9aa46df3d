"""Forecast accuracy over the store order table.

The table holds actual and forecast orders per store and half-hour slot.
Rows repeated in every column are one observation.  Copies are removed with
a map-side combine before anything is shuffled, so even a mass of copies of
one row never reaches a single reducer; the daily sums then combine
map-side again before the shuffle on ``(store_id, day)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.functions.dicttext import dictionary_pairs
from strata.functions.forecast import absolute_error, point_accuracy, weighted_accuracy

ORDER_COLUMNS = ["store_id", "slot", "target_value", "pred", "attrs"]


def with_point_accuracy(orders: DataFrame) -> DataFrame:
    """Per row: ``abs_error = |actual - pred|`` and unclamped ``accuracy``."""
    return orders.select(
        "store_id",
        "slot",
        absolute_error(F.col("target_value"), F.col("pred")).alias("abs_error"),
        point_accuracy(F.col("target_value"), F.col("pred")).alias("accuracy"),
    )


def accuracy_by_attribute(orders: DataFrame) -> DataFrame:
    """Per attribute and value of the rows' ``attrs``: slots, summed actuals and absolute errors, and 1 - WMAPE.

    A row counts for each of its pairs once, and for attribute null when it has none or its text is malformed.
    The attributes are read once for each distinct text.
    """
    rows = orders.select(*ORDER_COLUMNS).where("target_value IS NOT NULL AND pred IS NOT NULL").dropDuplicates()
    sums = F.count("*").alias("slots"), F.sum("target_value").alias("actual"), F.sum(absolute_error(F.col("target_value"), F.col("pred"))).alias("error")
    texts = rows.groupBy("attrs").agg(*sums)
    pairs = texts.select("slots", "actual", "error", F.explode_outer(dictionary_pairs(F.col("attrs"))).alias("pair"))
    totals = pairs.groupBy("pair.attribute", "pair.value").agg(
        F.sum("slots").alias("slots"), F.sum("actual").cast("decimal(22,2)").alias("actual_sum"), F.sum("error").cast("decimal(22,2)").alias("abs_error_sum")
    )
    return totals.withColumn("accuracy", weighted_accuracy(F.col("abs_error_sum"), F.col("actual_sum")))


def daily_accuracy(orders: DataFrame) -> DataFrame:
    """Per store and UTC day: summed actuals, summed absolute error, and 1 - WMAPE."""
    rows = (
        orders.select(*ORDER_COLUMNS)
        .where(F.col("target_value").isNotNull() & F.col("pred").isNotNull())
        .dropDuplicates()
        .withColumn("day", utc_date(F.col("slot")))
    )
    sums = rows.groupBy("store_id", "day").agg(
        F.sum("target_value").cast("decimal(22,2)").alias("actual_sum"),
        F.sum(absolute_error(F.col("target_value"), F.col("pred"))).cast("decimal(22,2)").alias("abs_error_sum"),
    )
    return sums.select(
        "store_id",
        "day",
        "actual_sum",
        "abs_error_sum",
        weighted_accuracy(F.col("abs_error_sum"), F.col("actual_sum")).alias("accuracy"),
    )


def ranked_by_accuracy(daily: DataFrame) -> DataFrame:
    """``(day, rank, store_id, accuracy)``: rank 1 is a day's least accurate forecast, ties share a rank.

    Stores are counted per accuracy first.  Only those counts are put in order, so a day with very many stores
    is never sorted by one task.
    """
    known = daily.where("accuracy IS NOT NULL")
    counts = known.groupBy("day", "accuracy").agg(F.count("*").alias("stores"))
    ranks = counts.selectExpr("day", "accuracy", "cast(sum(stores) OVER (PARTITION BY day ORDER BY accuracy) - stores + 1 AS int) AS rank")
    return known.join(ranks, ["day", "accuracy"]).select("day", "rank", "store_id", "accuracy")


_SLOT_SECONDS = 1800
_SLOTS_PER_DAY = 48


def slot_of_day(slot):
    """Index 0..47 of the half hour within its UTC day."""
    return (F.pmod(F.unix_seconds(slot), F.lit(86_400)) / _SLOT_SECONDS).cast("int")


def seasonal_slot_forecast(orders: DataFrame, day_start, accuracy: int = 10_000) -> DataFrame:
    """Forecast every half hour of the day starting at ``day_start`` from earlier slots only.

    Per store and half hour of the day the forecast is the median of the actual
    orders seen in that half hour on earlier days; the median minimises summed
    absolute error, which is what weighted accuracy scores.  A store's slot
    with no history falls back to the store's median over all its past slots,
    then to 0.  Medians come from mergeable quantile summaries, so the
    per-group work combines map-side.
    """
    start = F.lit(day_start).cast("timestamp")
    past = orders.where((F.col("slot") < start) & F.col("target_value").isNotNull()).select(
        "store_id", slot_of_day(F.col("slot")).alias("k"), F.col("target_value").cast("double").alias("y")
    )
    by_slot = past.groupBy("store_id", "k").agg(F.percentile_approx("y", 0.5, accuracy).alias("slot_median"))
    by_store = past.groupBy("store_id").agg(F.percentile_approx("y", 0.5, accuracy).alias("store_median"))
    grid = orders.select("store_id").distinct().select(
        "store_id", F.explode(F.sequence(F.lit(0), F.lit(_SLOTS_PER_DAY - 1))).alias("k")
    )
    out = grid.join(by_slot, ["store_id", "k"], "left").join(by_store, "store_id", "left")
    forecast = F.greatest(F.coalesce("slot_median", "store_median", F.lit(0.0)), F.lit(0.0))
    return out.select(
        "store_id",
        (start + F.make_interval(mins=F.col("k") * 30)).alias("slot"),
        forecast.alias("forecast"),
    )
