"""Dictionary, address-range and position lookups for loaded ad requests.

Every lookup is a left join that keeps each request as exactly one output row:
dictionary sides are de-duplicated on their key first, so that holds even on
dirty dictionaries.  Reference tables are broadcast only when their measured
size is under the broadcast limit; otherwise Spark shuffles both sides on the
join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import geohash, ipv4_to_long
from strata.functions.text import java_trim
from strata.operators.joins import broadcast_if_small


def code_dictionary(code_dicts: DataFrame, name: str) -> DataFrame:
    """Lines ``left##right`` of dictionary ``name`` as trimmed ``(left, right)`` pairs.

    Lines are cut at the first ``##``; lines without one are ignored.  A left
    side that repeats keeps its smallest right side, so lookups never fan out.
    """
    lines = code_dicts.where((F.col("dict") == name) & F.col("line").contains("##"))
    cut = lines.select(
        java_trim(F.substring_index(F.col("line"), "##", 1)).alias("left"),
        java_trim(F.expr("substr(line, instr(line, '##') + 2)")).alias("right"),
    )
    return cut.groupBy("left").agg(F.min("right").alias("right"))


def decode_app_name(requests: DataFrame, code_dicts: DataFrame) -> DataFrame:
    """The request's own app name when it has one, else the dictionary name of its app id."""
    apps = code_dictionary(code_dicts, "app")
    own = F.col("app_name")
    usable = own.isNotNull() & (java_trim(own) != "")
    dim = broadcast_if_small(apps.select(F.col("left").alias("_code"), F.col("right").alias("_dict_name")))
    joined = requests.join(dim, requests["app_id"] == dim["_code"], "left")
    return joined.withColumn("decoded_name", F.when(usable, own).otherwise(F.col("_dict_name"))).drop(
        "_code", "_dict_name"
    )


def decode_device_codes(requests: DataFrame, code_dicts: DataFrame) -> DataFrame:
    """Client, network and carrier values replaced by dictionary codes.

    Unknown or missing network names take the ``NETWORKOTHER`` code and unknown
    carriers the ``OPERATOROTHER`` code; an unknown client gives null.
    """
    dev = code_dictionary(code_dicts, "device")
    small = broadcast_if_small(dev)
    # The two catch-all codes: at most two rows, read once on the driver.
    other = dict(dev.where(F.col("left").isin("NETWORKOTHER", "OPERATOROTHER")).select("left", "right").collect())
    c = small.select(F.col("left").alias("_c_val"), F.col("right").alias("_c_code"))
    n = small.select(F.col("left").alias("_n_val"), F.col("right").alias("_n_code"))
    i = small.select(F.col("left").alias("_i_val"), F.col("right").alias("_i_code"))
    out = (
        requests.join(c, requests["client"].cast("string") == c["_c_val"], "left")
        .join(n, requests["network_name"] == n["_n_val"], "left")
        .join(i, requests["carrier"] == i["_i_val"], "left")
    )
    return out.select(
        *[requests[c_] for c_ in requests.columns],
        F.col("_c_code").alias("client_code"),
        F.coalesce(F.col("_n_code"), F.lit(other.get("NETWORKOTHER"))).alias("network_code"),
        F.coalesce(F.col("_i_code"), F.lit(other.get("OPERATOROTHER"))).alias("isp_code"),
    )


# Range lookups are bucketed on the top 16 bits of the address; a block is
# listed once per bucket it touches, at most blocks + 65,536 entries in all.
_BUCKET_SHIFT = 16


def enrich_ip_region(requests: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Attach province, city and coordinates of the address block holding each request's IPv4."""
    blocks = ip_blocks.select(
        "start_ip",
        "end_ip",
        F.col("province").alias("ip_province"),
        F.col("city").alias("ip_city"),
        F.col("longitude").alias("ip_longitude"),
        F.col("latitude").alias("ip_latitude"),
        F.explode(
            F.sequence(F.shiftright("start_ip", _BUCKET_SHIFT), F.shiftright("end_ip", _BUCKET_SHIFT))
        ).alias("_bucket"),
    )
    blocks = broadcast_if_small(blocks)
    keyed = requests.withColumn("ip_num", ipv4_to_long(F.col("ip"))).withColumn(
        "_req_bucket", F.shiftright("ip_num", _BUCKET_SHIFT)
    )
    cond = (
        (keyed["_req_bucket"] == blocks["_bucket"])
        & (keyed["ip_num"] >= blocks["start_ip"])
        & (keyed["ip_num"] <= blocks["end_ip"])
    )
    return keyed.join(blocks, cond, "left").drop("_req_bucket", "_bucket", "start_ip", "end_ip")


def has_position(lat_col: str = "latitude", lon_col: str = "longitude"):
    """Both coordinates present and not both zero (0,0 marks a missing position)."""
    lat, lon = F.col(lat_col), F.col(lon_col)
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def enrich_business_area(requests: DataFrame, trade_areas: DataFrame, length: int = 10) -> DataFrame:
    """Geohash each positioned request and attach the business areas of that cell."""
    # geohash is the area table's key (unique), so the join never fans out
    areas = broadcast_if_small(trade_areas.select(F.col("geohash").alias("_gh"), F.col("areas")))
    keyed = requests.withColumn(
        "geohash", F.when(has_position(), geohash(F.col("latitude"), F.col("longitude"), length))
    )
    return keyed.join(areas, keyed["geohash"] == areas["_gh"], "left").drop("_gh")
