"""Advertising reports over loaded ad requests.

All six dimension reports come out of one scan: each request is fanned out to
one row per report with its dimension values, and a single aggregation (which
combines map-side, so a hot app or channel never reaches one reducer whole)
produces every report at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report name -> SQL expressions of its dimension values (dim1, dim2).
REPORTS: list[tuple[str, str, str]] = [
    ("region", "province", "city"),
    ("app", "app_id", "CAST(NULL AS STRING)"),
    ("device", "CAST(client AS STRING)", "CAST(NULL AS STRING)"),
    ("network", "network_name", "CAST(NULL AS STRING)"),
    ("isp", "carrier", "CAST(NULL AS STRING)"),
    ("channel", "channel_id", "CAST(NULL AS STRING)"),
]

# Record fields the six reports read.
REPORT_FIELDS = [
    "province", "city", "app_id", "client", "network_name", "carrier", "channel_id",
    "is_effective", "is_billing", "is_bid", "is_win", "win_price", "payment",
]

REPORT_COLUMNS = [
    "file_day", "report", "dim1", "dim2", "requests", "effective", "billed", "bids", "wins", "win_price", "payment",
]


def region_distribution(requests: DataFrame) -> DataFrame:
    """Loaded requests per file day, province and city (nulls and empty names are groups)."""
    return requests.groupBy("file_day", "province", "city").agg(F.count(F.lit(1)).alias("requests"))


def _flag(name: str) -> Column:
    return F.count(F.when(F.col(name) == 1, F.lit(1)))


def dimension_reports(requests: DataFrame) -> DataFrame:
    """The six reports (region, app, device, network, isp, channel) with request, bid, win and spend measures."""
    fanned = requests.select(
        "file_day",
        "is_effective",
        "is_billing",
        "is_bid",
        "is_win",
        "win_price",
        "payment",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("report"), F.expr(d1).alias("dim1"), F.expr(d2).alias("dim2"))
                    for name, d1, d2 in REPORTS
                ]
            )
        ),
    )
    won = F.col("is_win") == 1
    return fanned.groupBy("file_day", "report", "dim1", "dim2").agg(
        F.count(F.lit(1)).alias("requests"),
        _flag("is_effective").alias("effective"),
        _flag("is_billing").alias("billed"),
        _flag("is_bid").alias("bids"),
        _flag("is_win").alias("wins"),
        F.coalesce(F.sum(F.when(won, F.col("win_price"))), F.lit(0.0)).alias("win_price"),
        F.coalesce(F.sum(F.when(won, F.col("payment"))), F.lit(0.0)).alias("payment"),
    ).select(*REPORT_COLUMNS)


def app_report(requests: DataFrame) -> DataFrame:
    """Requests, bids, wins and winning spend per file day and app."""
    won = F.col("is_win") == 1
    return requests.groupBy("file_day", "app_id").agg(
        F.count(F.lit(1)).alias("requests"),
        _flag("is_bid").alias("bids"),
        _flag("is_win").alias("wins"),
        F.coalesce(F.sum(F.when(won, F.col("win_price"))), F.lit(0.0)).alias("win_price"),
    )


def app_daily_reach(requests: DataFrame, user: Column, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per file day and app from mergeable HLL sketches.

    The sketch keeps small groups as exact coupon lists, so small counts come
    out exact; with ``lg_k = 14`` the relative error of large counts is about 0.8%.
    """
    return (
        requests.select("file_day", "app_id", user.alias("_user"))
        .where(F.col("_user").isNotNull())
        .groupBy("file_day", "app_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("_user", lg_k)).alias("users"))
    )


def win_price_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact win counts and approximate p50, p90, p99 of winning prices per file day and channel.

    ``percentile_approx`` merges partial summaries; its rank error is at most
    ``wins / accuracy``.
    """
    wins = requests.where((F.col("is_win") == 1) & F.col("win_price").isNotNull())
    q = F.percentile_approx("win_price", [0.5, 0.9, 0.99], accuracy)
    return wins.groupBy("file_day", "channel_id").agg(F.count(F.lit(1)).alias("wins"), q.alias("_q")).select(
        "file_day",
        "channel_id",
        "wins",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
