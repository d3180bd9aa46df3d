"""User tags: one unit of weight per request and tag, merged with decayed history.

A tag is ``prefix@value``.  Tags are built per request as an array column and
exploded; the per-(user, tag) sums combine map-side, so a very active user
never lands on one reducer whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.adlog import first_identifier

# Decay applied to yesterday's weights before today's are added.
DECAY = 0.92
TAG_DELIMITER = "@"


def _scalar_tag(prefix: str, value: Column) -> Column:
    text = value.cast("string")
    # null text makes the condition null, so null and empty values both give no tag
    return F.when(text != "", F.concat(F.lit(prefix + TAG_DELIMITER), text))


def _list_tags(prefix: str, value: Column, sep: str) -> Column:
    parts = F.split(F.coalesce(value, F.lit("")), sep, -1)
    return F.transform(
        F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(prefix + TAG_DELIMITER), p)
    )


def request_tags(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(user_id, tag)`` per request and tag; requests without a usable identifier give nothing.

    ``enriched`` holds the loaded columns plus ``decoded_name``, ``client_code``,
    ``network_code``, ``isp_code`` and ``areas``; ``keep`` names columns carried
    along (such as ``file_day``).
    """
    scalars = F.array(
        _scalar_tag("adtype", F.col("slot_type")),
        _scalar_tag("channel", F.col("channel_id")),
        _scalar_tag("appname", F.col("decoded_name")),
        _scalar_tag("sex", F.col("sex")),
        _scalar_tag("province", F.col("province")),
        _scalar_tag("city", F.col("city")),
        _scalar_tag("client", F.col("client_code")),
        _scalar_tag("network", F.col("network_code")),
        _scalar_tag("isp", F.col("isp_code")),
        _scalar_tag("age", F.col("age")),
    )
    all_tags = F.concat(
        F.filter(scalars, lambda t: t.isNotNull()),
        _list_tags("keyword", F.col("keywords"), r"\|"),
        _list_tags("tradingarea", F.col("areas"), ","),
    )
    # explode_outer, then a filter on the generated column: a plain explode adds an inferred
    # non-empty filter that evaluates the whole tag array a second time
    return (
        enriched.select(*keep, first_identifier().alias("user_id"), all_tags.alias("_tags"))
        .where(F.col("user_id").isNotNull())
        .select(*keep, "user_id", F.explode_outer("_tags").alias("tag"))
        .where(F.col("tag").isNotNull())
    )


def user_tags(enriched: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Weight per user and tag (and per ``by`` columns) = number of (request, tag) occurrences."""
    return (
        request_tags(enriched, by)
        .groupBy(*by, "user_id", "tag")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def decay_merge(today: DataFrame, history: DataFrame, decay: float = DECAY) -> DataFrame:
    """``today + decay * sum(history)`` per (user, tag); a missing side counts 0, null weights 0.

    Both sides are summed first and then joined, so tables stored in buckets by user can be merged without a shuffle.
    ``today`` has no null users or tags, as ``user_tags`` gives it.
    """
    t = today.groupBy("user_id", "tag").agg(F.sum("weight").alias("_t"))
    h = history.groupBy("user_id", "tag").agg(F.sum("weight").alias("_h"))
    weight = F.coalesce("_t", F.lit(0.0)) + F.lit(decay) * F.coalesce("_h", F.lit(0.0))
    return t.join(h, ["user_id", "tag"], "full").select("user_id", "tag", weight.alias("weight"))


def top_users(weights: DataFrame, k: int) -> DataFrame:
    """Per tag prefix the ``k`` users with the highest summed weight, ties by user id."""
    per_user = weights.groupBy(F.substring_index("tag", "@", 1).alias("prefix"), "user_id").agg(F.round(F.sum("weight"), 6).alias("weight"))
    ranked = Window.partitionBy("prefix").orderBy(F.desc("weight"), "user_id")
    return per_user.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("prefix", "rank", "user_id", "weight")
