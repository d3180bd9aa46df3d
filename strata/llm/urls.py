"""Allowing and blocking pages by URL rules.

A rule names a host and the start of a path, and fits its host and all
subdomains.  Each distinct URL is expanded into the host-suffix and path-prefix
expressions that a rule could have, these are matched to the rules by a short
hash prefix, the full digest confirms a match, and the longest rule wins.  The
rule list can grow to millions of entries without the pages being compared
with each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: Host, start of the path, and what becomes of the pages the rule fits.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Pages that no rule fits.
NO_RULE = "allow"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hex digits of a digest that the join compares first.
SHORT = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in small letters; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(urls: DataFrame, url: str, rules: DataFrame) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` added; columns with these names are replaced.

    ``rules`` has columns ``host``, ``path`` and ``verdict``.  The longest fitting rule wins, on a tie the
    one with the longer host.  Null URLs and URLs without ``://`` have no host, so no rule fits them.
    """
    ruled = rules.select(
        "verdict", F.concat("host", "path").alias("rule"), F.length("host").alias("on_host"),
        F.sha2(F.concat("host", "path"), 256).alias("digest"),
    ).withColumn("short", F.substring("digest", 1, SHORT))
    # expressions no rule has the shape of need not be made: few shapes cover any number of rules
    shapes = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)), F.collect_set(F.length("path"))
    ).first()
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parsed = urls.select(*(F.col(f"`{c}`") for c in kept), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    labels = F.slice(F.reverse(F.split("host", r"\.")), 1, max(shapes[0], 1))
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size("labels")), lambda n: F.array_join(F.reverse(F.slice("labels", F.lit(1), n)), ".")
    )
    expressions = (
        parsed.select("host", "path").where("host <> ''").distinct()
        .withColumn("labels", labels)
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("length", F.explode(F.array(*map(F.lit, sorted(shapes[1]))).cast("array<int>")))
        .where(F.length("path") >= F.col("length"))
        .withColumn("tried", F.sha2(F.expr("concat(suffix, substring(path, 1, length))"), 256))
        .withColumn("short", F.substring("tried", 1, SHORT))
    )
    best = (
        expressions.join(ruled, "short").where("tried = digest")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "on_host")).alias("found"))
    )
    return parsed.join(best, ["host", "path"], "left").select(
        *(parsed[f"`{c}`"] for c in kept), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(NO_RULE)).alias("verdict"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL under the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(read_table(spark, data_dir, "pages").select("page_id", "url"), "url", rules).drop("url")


JUDGED_PAGES_SQL = f"""
WITH parsed AS (
  SELECT page_id, translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), ''), '{CAPITALS}', '{SMALL}') AS host,
    coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages
), rules (rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, RULES))})
SELECT page_id, host, path,
  arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
  coalesce(arg_max(verdict, length(rule_host || rule_path)), '{NO_RULE}') AS verdict
FROM (SELECT row_number() OVER () AS n, * FROM parsed)
LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY n, page_id, host, path
"""
