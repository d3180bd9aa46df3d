"""The advertising profile: daily load, reports, enrichment, tags and identity.

``run_daily_profile`` is the production entry point for one day: it parses
the day's log once, writes the ODS table and the quarantine of malformed
lines, the region and six dimension reports, and the day's decayed tag table,
and returns a manifest of what it wrote.  Rerunning a day replaces that day's
rows.  The other functions here are the individual jobs, each taking a
session and the folder holding the raw tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import adlog, adreports, enrich, identity, tags
from strata.plans.workspace import WorkTables, work_root
from strata.sources.catalog import ensure_database, replace_partition, session_conf, table_create
from strata.sources.tables import read_table

DATABASE = "adprofile"
RUN_DATE = "20260304"

REPORT_TABLES = {
    "region": "ads_region_analysis",
    "app": "ads_app_analysis",
    "device": "ads_device_analysis",
    "network": "ads_network_analysis",
    "isp": "ads_isp_analysis",
    "channel": "ads_channel_analysis",
}


# Tables stored by user are joined on user and tag as they lie.
_MERGE_BUCKETS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def profile_database(spark: SparkSession, name: str = DATABASE) -> str:
    """The catalog database the ad profile writes into, created on first use."""
    return ensure_database(spark, name, work_root(spark))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_log")


# Record fields the tag jobs read.
TAG_FIELDS = [
    "slot_type", "channel_id", "app_id", "app_name", "sex", "province", "city", "client",
    "network_name", "carrier", "age", "keywords", "longitude", "latitude",
]


def loaded_requests(spark: SparkSession, data_dir: str, fields=None) -> DataFrame:
    """Every loaded request of every file day (well-formed lines with an identifier).

    ``fields`` names the record fields a job needs; only those are parsed.
    """
    return adlog.loaded(_raw(spark, data_dir), fields)


def load_day(raw: DataFrame, run_date: str, database: str) -> tuple[str, str]:
    """Parse one file day once; write ``ods_adinfo_<run_date>`` and its quarantine table."""
    parsed = adlog.parse(raw.where(F.col("file_day") == run_date)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ods = f"{database}.ods_adinfo_{run_date}"
        bad = f"{database}.quarantine_adinfo_{run_date}"
        table_create(parsed.where(~F.col("malformed") & adlog.has_identifier()).select(*adlog.LOADED_COLUMNS), ods)
        table_create(parsed.where(F.col("malformed")).select("file_day", "line"), bad)
    finally:
        parsed.unpersist()
    return ods, bad


def enriched_for_tags(requests: DataFrame, code_dicts: DataFrame, trade_areas: DataFrame) -> DataFrame:
    """Requests with decoded app name, device codes and business areas, as the tags need them."""
    out = enrich.decode_app_name(requests, code_dicts)
    out = enrich.decode_device_codes(out, code_dicts)
    return enrich.enrich_business_area(out, trade_areas)


def write_reports(requests: DataFrame, database: str, run_date: str | None = None) -> list[str]:
    """Write region_stat_analysis and the six ads_*_analysis tables.

    With ``run_date`` exactly that day is replaced in each table, even if it has no rows any more; other
    days are not touched.  Without it the tables are replaced as a whole.  One scan and one aggregation
    produce all reports; each table is then cut from that small result.
    """
    staged = WorkTables(requests.sparkSession, "dimension-reports").save(adreports.dimension_reports(requests), "reports")
    region_rows = staged.where(F.col("report") == "region").select(
        F.col("dim1").alias("province"), F.col("dim2").alias("city"), "requests", "file_day"
    )
    tables = {f"{database}.region_stat_analysis": region_rows} | {
        f"{database}.{name}": staged.where(F.col("report") == report).select(*adreports.REPORT_COLUMNS)
        for report, name in REPORT_TABLES.items()
    }
    for table, rows in tables.items():
        if run_date is None:
            table_create(rows, table, partition_by=["file_day"])
        else:
            replace_partition(rows.where(F.col("file_day") == run_date), table, "file_day", run_date)
    return list(tables)


def run_daily_profile(
    spark: SparkSession,
    raw_log: DataFrame,
    code_dicts: DataFrame,
    trade_areas: DataFrame,
    tag_history: DataFrame,
    run_date: str,
    database: str,
) -> DataFrame:
    """One day of the profile.  Returns ``(table, rows)`` for every table written."""
    ods, bad = load_day(raw_log, run_date, database)
    requests = spark.table(ods)
    reports = write_reports(requests, database, run_date)
    tags_table = f"{database}.tags_{run_date}"
    today = tags.user_tags(enriched_for_tags(requests, code_dicts, trade_areas))
    table_create(tags.decay_merge(today, tag_history), tags_table)

    counts = [spark.table(ods).select(F.lit(ods.split(".")[1]).alias("table"))]
    for t in reports:
        counts.append(
            spark.table(t).where(F.col("file_day") == run_date).select(F.lit(t.split(".")[1]).alias("table"))
        )
    counts.append(spark.table(tags_table).select(F.lit(tags_table.split(".")[1]).alias("table")))
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    names = spark.createDataFrame([(t.split(".")[1],) for t in [ods, *reports, tags_table]], "table string")
    per_table = union.groupBy("table").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(per_table, "table", "left").select("table", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# ---- jobs over the raw tables -------------------------------------------------


def daily_ad_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole day for ``RUN_DATE`` and list the tables written with their rows."""
    return run_daily_profile(
        spark,
        _raw(spark, data_dir),
        read_table(spark, data_dir, "code_dicts"),
        read_table(spark, data_dir, "trade_areas"),
        read_table(spark, data_dir, "tag_history"),
        RUN_DATE,
        profile_database(spark),
    )


def ad_log_daily_load(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Load ``run_date`` into ``ods_adinfo_<date>`` (quarantining malformed lines) and read it back."""
    ods, _ = load_day(_raw(spark, data_dir), run_date, profile_database(spark))
    return spark.table(ods)


def ad_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file day: malformed, identifier-less, repeated, bad-time and late line counts."""
    return adlog.quality_report(_raw(spark, data_dir))


def region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``region_stat_analysis`` for every file day and read it back."""
    db = profile_database(spark)
    table = f"{db}.region_stat_analysis"
    rows = adreports.region_distribution(loaded_requests(spark, data_dir, ["province", "city"]))
    table_create(rows, table, partition_by=["file_day"])
    return spark.table(table).select("file_day", "province", "city", "requests")


def ad_dimension_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six report tables for every file day from one scan; return all report rows."""
    db = profile_database(spark)
    written = write_reports(loaded_requests(spark, data_dir, adreports.REPORT_FIELDS), db)
    parts = [spark.table(t).select(*adreports.REPORT_COLUMNS) for t in written[1:]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def app_name_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded request's app name, from the log or else from the app code dictionary."""
    out = enrich.decode_app_name(
        loaded_requests(spark, data_dir, ["session_id", "app_id", "app_name"]), read_table(spark, data_dir, "code_dicts")
    )
    return out.select("session_id", "app_id", "decoded_name")


def device_code_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded request's client, network and carrier as dictionary codes."""
    out = enrich.decode_device_codes(
        loaded_requests(spark, data_dir, ["session_id", "client", "network_name", "carrier"]),
        read_table(spark, data_dir, "code_dicts"),
    )
    return out.select("session_id", "client_code", "network_code", "isp_code")


def ip_region_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded request with the province, city and coordinates of its IPv4 block."""
    out = enrich.enrich_ip_region(
        loaded_requests(spark, data_dir, ["session_id", "ip"]), read_table(spark, data_dir, "ip_blocks")
    )
    return out.select("session_id", "ip", "ip_num", "ip_province", "ip_city", "ip_longitude", "ip_latitude")


def business_area_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded request with the geohash of its position and that cell's business areas."""
    out = enrich.enrich_business_area(
        loaded_requests(spark, data_dir, ["session_id", "longitude", "latitude"]), read_table(spark, data_dir, "trade_areas")
    )
    return out.select("session_id", "geohash", "areas")


def _tags_of_day(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    requests = adlog.loaded(_raw(spark, data_dir).where(F.col("file_day") == day), TAG_FIELDS)
    enriched = enriched_for_tags(
        requests, read_table(spark, data_dir, "code_dicts"), read_table(spark, data_dir, "trade_areas")
    )
    return tags.user_tags(enriched)


def user_tags(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The tags of ``run_date``: one unit of weight per request and tag."""
    return _tags_of_day(spark, data_dir, run_date)


def tag_decay_merge(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Write ``tags_<run_date>`` = today + 0.92 * all history, and read it back."""
    db = profile_database(spark)
    table = f"{db}.tags_{run_date}"
    merged = tags.decay_merge(_tags_of_day(spark, data_dir, run_date), read_table(spark, data_dir, "tag_history"))
    table_create(merged, table)
    return spark.table(table)


def tag_top_users(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, k: int = 100) -> DataFrame:
    """Per tag prefix the ``k`` users with the highest decayed weight on ``run_date``, for audience selection."""
    return tags.top_users(tag_decay_merge(spark, data_dir, run_date), k)


def person_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``person_ids_<day>``, the identifiers of every person as of the log's last day, and read it back.

    The days before are linked at once into the table of their last day.  The last day only adds its own links
    to that table, as every daily run does.
    """
    db = profile_database(spark, "adprofile_persons")
    days = sorted(r[0] for r in _raw(spark, data_dir).select("file_day").distinct().collect())
    requests, known = loaded_requests(spark, data_dir, []), None
    for day, span in [(max(days[:-1], default=None), F.col("file_day") < days[-1]), (days[-1], F.col("file_day") == days[-1])] if days else []:
        if day is not None:
            edges = identity.star_edges(requests.where(span), adlog.IDENTIFIERS)
            table_create(identity.linked_identifiers(edges) if known is None else identity.with_new_links(known, edges), f"{db}.person_ids_{day}")
            known = spark.table(f"{db}.person_ids_{day}")
    return known if known is not None else spark.createDataFrame([], "id_value string, component string")


def person_tag_profile(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """One tag profile per person: the decayed tags of ``run_date`` over all of the person's device identifiers."""
    return identity.person_tags(tag_decay_merge(spark, data_dir, run_date), person_identifiers(spark, data_dir))


def tag_decay_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll tags forward one file day at a time, writing one tags table per day.

    Every day's own tags come from a single pass over the log and are written
    partitioned by day; each day's fold then reads only its partition and the
    previous day's table, so lineage never grows with the number of days and a
    failed day can be rerun alone.  All these tables lie in buckets by user, so
    weights are shuffled once, not again for every day.
    """
    db = profile_database(spark, "adprofile_rollforward")
    history = read_table(spark, data_dir, "tag_history")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    previous = history.groupBy("user_id", "tag").agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("weight")).repartition(buckets, "user_id")
    enriched = enriched_for_tags(
        adlog.loaded(_raw(spark, data_dir), TAG_FIELDS),
        read_table(spark, data_dir, "code_dicts"),
        read_table(spark, data_dir, "trade_areas"),
    )
    daily = f"{db}.daily_tags"
    by_tag = tags.user_tags(enriched, by=("file_day",)).repartition(buckets, "user_id")
    table_create(by_tag, daily, partition_by=["file_day"], bucket_by=["user_id", "tag"])
    # every file day of the log decays the weights, even one without tags; the list is tiny
    days = sorted(r[0] for r in _raw(spark, data_dir).select("file_day").distinct().collect())
    for day in days:
        table = f"{db}.tags_{day}"
        today = spark.table(daily).where(F.col("file_day") == day).drop("file_day")
        with session_conf(spark, _MERGE_BUCKETS):
            table_create(tags.decay_merge(today, previous), table, bucket_by=["user_id", "tag"])
        previous = spark.table(table)
    return previous


def app_daily_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per file day and app."""
    return adreports.app_daily_reach(loaded_requests(spark, data_dir, ["app_id"]), adlog.first_identifier())


def win_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win counts and approximate winning-price quantiles per file day and channel."""
    return adreports.win_price_quantiles(loaded_requests(spark, data_dir, ["channel_id", "is_win", "win_price"]))


def user_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers linked through shared requests, labelled by their component's smallest id."""
    edges = identity.star_edges(loaded_requests(spark, data_dir, []), adlog.IDENTIFIERS)
    return identity.linked_identifiers(edges)


def ad_log_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file day, quarantined lines by reason: empty, the word null, not an object, invalid JSON."""
    return adlog.reject_reasons(_raw(spark, data_dir))


def ip_region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded requests per file day and the province and city of their IP block (null when none)."""
    located = enrich.enrich_ip_region(loaded_requests(spark, data_dir, ["ip"]), read_table(spark, data_dir, "ip_blocks"))
    return located.groupBy("file_day", "ip_province", "ip_city").agg(F.count(F.lit(1)).alias("requests"))
